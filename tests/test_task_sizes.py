"""Tests that task sizes and shuffle volume stay bounded. All files are synthetic."""

import pytest

from gridsheaf import Landing, current_rows
from gridsheaf.learning.queries import approx_output_quantiles, unit_profile_clusters
from gridsheaf.loading.queries import load_unit_solution_typed, quarantine_bad_lines
from gridsheaf.market.queries import final_offer_bands, unit_output_with_registration
from gridsheaf.plans.joins import BROADCAST_LIMIT_SETTING
from gridsheaf.plans.partitioning import TASK_BYTES_SETTING
from gridsheaf.reports.flatten import ReportKey
from gridsheaf.reports.model import UNIT_SOLUTION
from gridsheaf.reports.sorting import partition_by_report
from gridsheaf.sources.chunks import ChunkLimits, to_chunks
from tests.support.compare import assert_rows_equal
from tests.support.files import make_line_source, make_report_lines, make_zip_archive
from tests.support.messy_market import write_landing
from tests.support.plans import get_physical_plan
from tests.support.session import NO_BROADCAST_CONF, changed_settings
from tests.support.work import (
    SMALL_TASK_CONF,
    make_line_rows,
    make_unit_file,
    watched_work,
)


def test_chunking_avoids_python_udf_and_post_aggregation_shuffle(spark):
    rows = [f"D,T,S,1,{n}" for n in range(12_000)]
    file_lines = make_report_lines(
        "I,T,S,1,X", *rows[:10], "junk", "I,T,S,1,Y", *rows[10:]
    )
    with changed_settings(spark, NO_BROADCAST_CONF):
        chunks_df = to_chunks(
            make_line_source(spark, {"a.CSV": file_lines}),
            ChunkLimits(9000, 0),
            numbered=True,
        )
        plan = get_physical_plan(chunks_df)
        actual = chunks_df.select("chunk_no", "column_headers", "data").collect()
    expected = [
        (1, "X", range(10)),
        (2, "Y", range(10, 9000)),
        (3, "Y", range(9000, 12_000)),
    ]
    assert sorted(actual) == [
        (chunk_no, [name], [[str(n)] for n in values])
        for chunk_no, name, values in expected
    ]
    assert "MapInArrow" not in plan and "collect_list" in plan.partition("Exchange")[0]


def test_quarantine_avoids_full_shuffle_when_headers_exceed_broadcast_limit(
    spark, tmp_path
):
    section_header = "I,T,S,1," + ",".join(f"COLUMN_{n}" for n in range(100))
    files = {
        f"{n}.CSV": make_report_lines(section_header, *["D,T,S,1,1"] * 200)
        for n in range(100)
    }
    files["late.CSV"] = [
        *make_report_lines(section_header, "D,T,S,1,1"),
        section_header,
    ]
    files["bare.CSV"] = [section_header, "D,T,OTHER,1,1"]
    line_rows = [row for file in files.items() for row in make_line_rows(*file)]
    landing_dir = write_landing(tmp_path, {"report_lines": line_rows})
    with changed_settings(spark, {BROADCAST_LIMIT_SETTING: "50000"}), watched_work(
        spark
    ) as metrics:
        rejected_df = quarantine_bad_lines(
            spark, landing_dir, f"{landing_dir}/out"
        ).select("path", "reason")
    assert_rows_equal(
        rejected_df, [("late.CSV", "after_footer"), ("bare.CSV", "mislabelled")]
    )
    accepted_counts_df = (
        spark.read.parquet(f"{landing_dir}/out/accepted")
        .groupBy("column_names")
        .count()
    )
    assert_rows_equal(
        accepted_counts_df, [(section_header.removeprefix("I,T,S,1,"), 20_001)]
    )
    assert metrics.shuffled_rows < len(line_rows) / 2


def test_report_partitions_are_written_and_read_without_sorting_row_text(
    spark, tmp_path
):
    sections = ([f"I,T,S,{n},X", *[f"D,T,S,{n},{'x' * 4000}"] * 10_000] for n in (1, 2))
    line_rows = make_line_rows(
        "a.CSV", make_report_lines(*(line for section in sections for line in section))
    )
    source = Landing(
        spark, write_landing(tmp_path, {"report_lines": line_rows})
    ).plain_files()
    with watched_work(spark) as metrics:
        partitions = partition_by_report(
            source, [ReportKey("T", "S", 1), ReportKey("T", "S", 2)]
        )
    assert metrics.most_bytes < 8 << 20
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    with changed_settings(spark, NO_BROADCAST_CONF):
        for rows_df in (partition.rows() for partition in partitions.values()):
            assert (
                "Sort" not in get_physical_plan(rows_df) and rows_df.count() == 10_000
            )


@pytest.fixture(scope="module")
def thousand_units(tmp_path_factory):
    report = "PARTICIPANT_REGISTRATION,DUDETAILSUMMARY,4"
    registration_lines = [
        f"I,{report},DUID,START_DATE,REGIONID",
        f"D,{report},U7,2025/01/01 00:00:00,R1",
    ]
    line_rows = make_line_rows(
        "units.CSV", make_unit_file(range(1000))
    ) + make_line_rows("register.CSV", registration_lines)
    return write_landing(tmp_path_factory.mktemp("units"), {"report_lines": line_rows})


def run_in_small_tasks(spark, job, landing_dir, conf=SMALL_TASK_CONF):
    """Run a job over 48,000 rows and return its result, asserting each task gets under a quarter of them."""
    with changed_settings(spark, conf), watched_work(spark) as metrics:
        result = job(spark, landing_dir).toArrow()
    assert metrics.most_rows < 12_000
    return result


def test_unit_output_load_has_bounded_task_size(spark, thousand_units):
    conf = SMALL_TASK_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    actual = run_in_small_tasks(spark, load_unit_solution_typed, thousand_units, conf)
    expected = [(f"U{n}", float(n)) for n in range(1000)] * 48
    assert_rows_equal(actual.select(["duid", "totalcleared"]), expected)


def test_deduplication_of_skewed_key_is_distributed_across_tasks(spark, tmp_path):
    def get_latest_rows(spark, landing_dir):
        return current_rows(
            Landing(spark, landing_dir).plain_files(), UNIT_SOLUTION, "totalcleared"
        )

    _, section_header, row, *_ = make_unit_file(range(1))
    line_rows = make_line_rows(
        "a.CSV",
        make_report_lines(section_header, *(f"{row}{n}" for n in range(48_000))),
    )
    actual = run_in_small_tasks(
        spark, get_latest_rows, write_landing(tmp_path, {"report_lines": line_rows})
    )
    assert_rows_equal(actual.select(["duid", "totalcleared"]), [("U0", 47_999.0)])


def test_offer_resolution_has_bounded_task_size(spark, tmp_path):
    key_columns = "SETTLEMENTDATE,DUID,VERSIONNO"
    periods = range(1, 49)
    offers = [(f"2025/03/01 00:00:00,U{n % 10},{n // 10}", n) for n in range(1000)]
    file_lines = make_report_lines(
        f"I,OFFER,BIDDAYOFFER,1,{key_columns},PRICEBAND1",
        *(f"D,OFFER,BIDDAYOFFER,1,{offer},{n}" for offer, n in offers),
        f"I,OFFER,BIDPEROFFER,1,{key_columns},PERIODID,BANDAVAIL1",
        *(
            f"D,OFFER,BIDPEROFFER,1,{offer},{p},{n * p}"
            for offer, n in offers
            for p in periods
        ),
    )
    landing_dir = write_landing(
        tmp_path, {"report_zips": [("a.zip", make_zip_archive("a.zip", file_lines))]}
    )
    with changed_settings(spark, SMALL_TASK_CONF), watched_work(spark) as metrics:
        bands = (
            final_offer_bands(spark, landing_dir)
            .select("periodid", "price", "mw")
            .toArrow()
        )
    assert_rows_equal(
        bands, [(p, float(n), float(n * p)) for n in range(990, 1000) for p in periods]
    )
    assert metrics.most_bytes < 6 << 20


def test_quantile_estimation_has_bounded_task_size(spark, thousand_units):
    with changed_settings(spark, SMALL_TASK_CONF), watched_work(spark) as metrics:
        medians = (
            approx_output_quantiles(spark, thousand_units)
            .where("percentile = 50")
            .toArrow()
        )
    assert_rows_equal(medians, [(f"U{n}", 50, 48, float(n)) for n in range(1000)])
    assert metrics.most_bytes < 4 << 20


def test_quantile_sketch_merge_is_distributed_across_tasks(spark, thousand_units):
    quantiles = run_in_small_tasks(spark, approx_output_quantiles, thousand_units)
    percentiles = (5, 25, 50, 75, 95)
    assert_rows_equal(
        quantiles,
        [(f"U{n}", p, 48, float(n)) for n in range(1000) for p in percentiles],
    )


def test_registration_join_has_bounded_task_size(spark, thousand_units):
    actual = run_in_small_tasks(spark, unit_output_with_registration, thousand_units)
    expected = [(f"U{n}", "R1" if n == 7 else None) for n in range(1000)] * 48
    assert_rows_equal(actual.select(["duid", "regionid"]), expected)


def test_profile_averaging_has_bounded_task_size(spark, tmp_path):
    day_lines = make_unit_file(range(1, 3))
    files = {
        f"{y}.CSV": [line.replace("2025", str(y)) for line in day_lines]
        for y in range(2000, 2500)
    }
    line_rows = [row for file in files.items() for row in make_line_rows(*file)]
    landing_dir = write_landing(tmp_path, {"report_lines": line_rows})
    conf = SMALL_TASK_CONF | {TASK_BYTES_SETTING: "200000"}
    clusters = run_in_small_tasks(spark, unit_profile_clusters, landing_dir, conf)
    assert_rows_equal(clusters, [("U1", 1.0, 0), ("U2", 2.0, 0)])


def test_unit_mean_aggregation_is_distributed_across_tasks(spark, thousand_units):
    clusters = run_in_small_tasks(spark, unit_profile_clusters, thousand_units)
    assert_rows_equal(clusters, [(f"U{n}", float(n), 0) for n in range(1, 1000)])
