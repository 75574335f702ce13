"""Tests that archives are unpacked for reuse with bounded memory. All files are synthetic."""

import pyarrow.parquet as pq

from gridsheaf import Landing
from tests.support.compare import assert_rows_equal
from tests.support.files import make_report_lines, make_zip_archive
from tests.support.messy_market import write_landing
from tests.support.work import watched_work


def test_unpacked_rows_are_partitioned_by_report_without_sorting_row_text(
    spark, tmp_path
):
    reports = ["OFFER,BIDPEROFFER,1", "OFFER,BIDDAYOFFER,1"] * 2
    sections = (
        [f"I,{report},X", *[f"D,{report},{'x' * 4000}"] * 2500] for report in reports
    )
    file_lines = make_report_lines(*(line for section in sections for line in section))
    landing_dir = write_landing(
        tmp_path, {"report_zips": [("a.zip", make_zip_archive("a.zip", file_lines))]}
    )
    with watched_work(spark) as metrics:
        source = Landing(spark, landing_dir).archives().reusable()
    assert metrics.most_bytes < 8 << 20
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    rows_df = source.rows("report_subtype")
    counts_df = rows_df.groupBy("report_subtype").count()
    assert_rows_equal(counts_df, [("BIDDAYOFFER", 5000), ("BIDPEROFFER", 5000)])
    subtypes_per_file = (
        pq.read_table(path)["report_subtype"].unique() for path in rows_df.inputFiles()
    )
    assert sorted(subtypes.to_pylist() for subtypes in subtypes_per_file) == [
        ["BIDDAYOFFER"],
        ["BIDPEROFFER"],
    ]
