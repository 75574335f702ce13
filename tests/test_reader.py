"""Tests for reading files from disk: paths, glob patterns, options, the chunk schema and filters."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from gridsheaf import get_report, open_files, query_files, read_chunks, register_reports
from gridsheaf.quality.files import audit_files, check_archives, check_files
from gridsheaf.sources import listing
from gridsheaf.sources.byte_ranges import Store, UnreadableFileError
from gridsheaf.sources.chunks import CHUNK_SCHEMA, ChunkLimits, to_chunks
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.files import (
    archive,
    encode_lines,
    make_report_lines,
    write_files,
    make_zip_archive,
)
from tests.support.session import changed_settings

SINGLE_ROW_FILE = make_report_lines("I,T,S,1,X", "D,T,S,1,1")
FILE_TREE = [
    "top.CSV",
    "daily/a.CSV",
    "daily/a.zip",
    "daily/b [copy+1] 100%.csv",
    "daily/resent/a.CSV",
    "daily/folder.zip/c.CSV",
    "day=2/é{1}.zip",
]


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("tree") / "down [load] +1"
    return write_files(input_dir, dict.fromkeys(FILE_TREE, SINGLE_ROW_FILE))


@pytest.fixture(scope="module")
def two_feeds(spark, tmp_path_factory):
    files = {
        "a.CSV": make_report_lines(
            *["I,T,S,1,X", "D,T,S,1,a1", "I,T,S,2,X", "D,T,S,2,a2", "I,T,EMPTY,1,X"],
            header="C,LIVE,DAILY,OPERATOR,OPEN,2025/03/01,00:00:00,01,,03",
        ),
        "b.zip": make_report_lines(
            *["I,U,V,1,X", "D,U,V,1,b1"],
            header="C,STANDBY,BULK,BILLING,DESK,2025/03/02,00:00:00,1,R,3",
        ),
    }
    return read_chunks(
        spark, fileName=write_files(tmp_path_factory.mktemp("feeds"), files)
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("*", FILE_TREE[:1]),
        ("daily/*", FILE_TREE[1:4]),
        ("*/*.zip", [FILE_TREE[2], FILE_TREE[6]]),
        ("*/resent/*", FILE_TREE[4:5]),
        ("{daily,other}/a.{CSV,zip}", FILE_TREE[1:3]),
        ("daily/b \\[copy+1\\]*", FILE_TREE[3:4]),
        ("daily/a.zip", FILE_TREE[2:3]),
        ("daily", FILE_TREE[1:6]),
        ("**", FILE_TREE),
        ("daily/*.txt", []),
        ("x*/y/*", []),
    ],
)
def test_glob_selects_files_without_expanding_matched_directories(
    spark, tree, pattern, expected
):
    chunks_df = read_chunks(spark, basePath=tree, fileName=pattern)
    assert_rows_equal(
        chunks_df.select("original_filename"), [(path,) for path in expected]
    )


def test_glob_applies_to_large_files(spark, tree):
    source = open_files(spark, "daily/*", tree, split_bytes=4000)
    assert_rows_equal(
        source.rows().select("path"), [(path,) for path in FILE_TREE[1:4]]
    )


def test_chunk_has_expected_schema_and_full_path(spark, tmp_path):
    lines = make_report_lines("I,T,S,1,ID,TEXT,END", 'D,T,S,1,1,"a, b",', "D,T,S,1,,,z")
    chunks_df = read_chunks(
        spark, fileName=write_files(tmp_path, {"a b.CSV": lines}) + "/a b.CSV"
    )
    assert (
        chunks_df.schema.simpleString()
        == StructType.fromDDL(CHUNK_SCHEMA).simpleString()
    )
    header = ("GRID.LIVE", "FEED", "OPERATOR", "OPEN", datetime(2025, 3, 1, 4, 10, 59))
    section = ("T", "S", 1, ["ID", "TEXT", "END"], [["1", '"a, b"'], ["", "", "z"]])
    assert_rows_equal(
        chunks_df, [(f"file:{tmp_path}/a b.CSV", *header, "001", "", "003", *section)]
    )


def test_large_file_is_scanned_flattened_and_queried(spark, tmp_path):
    n_rows, note = 120_000, "x" * 140
    data_lines = (f'D,TRADING,OUTPUT,2,"{note}",U{number},' for number in range(n_rows))
    files = {
        "large.CSV": make_report_lines("I,TRADING,OUTPUT,2,NOTE,UNIT,CAP", *data_lines),
        "z.CSV": SINGLE_ROW_FILE,
    }
    chunks_df = read_chunks(spark, fileName=write_files(tmp_path, files) + "/*")
    chunk_starts_df = chunks_df.where("report_type = 'TRADING'").selectExpr(
        "data[0][1]", "size(data)"
    )
    assert_rows_equal(
        chunk_starts_df,
        [(f"U{n}", min(50_000, n_rows - n)) for n in range(0, n_rows, 50_000)],
    )
    register_reports(chunks_df)
    counts_df = spark.sql(
        "SELECT count(DISTINCT UNIT), count(CAP) FROM trading_output_2"
    )
    assert_rows_equal(counts_df, [(n_rows, 0)])


def test_options_are_case_insensitive_and_accept_strings(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.zip": make_report_lines("I,T,S,1,X", *["D,T,S,1,1"] * 5)}
    )
    size = (tmp_path / "a.zip").stat().st_size
    for min_split_size, expected in [(size, [2, 2, 1]), (size + 1, [5])]:
        chunks_df = read_chunks(
            spark,
            FILENAME=input_dir,
            maxrowsperpartition="2",
            minSplitFilesize=str(min_split_size),
        )
        assert_rows_equal(chunks_df.selectExpr("size(data)"), [(n,) for n in expected])


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({}, "fileName is required"),
        ({"fileName": "x", "maxRows": 1}, "unknown reader options: maxrows"),
        ({"fileName": "x", "maxRowsPerPartition": 0}, "at least one row"),
    ],
)
def test_invalid_options_are_rejected(spark, options, message):
    with pytest.raises(ValueError, match=message):
        read_chunks(spark, **options)


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ("true", "a1 a2 b1"),
        ("system = 'LIVE' AND report_from = 'OPERATOR' AND id2 = ''", "a1 a2"),
        ("report_to IN ('DESK', 'X') AND id1 IN ('1') AND id3 = '3'", "b1"),
        ("report_id = 'XXX'", ""),
        ("report_type = 'TX'", ""),
        ("report_type = 'T' AND report_subtype = 'S' AND report_version = '2'", "a2"),
        ("report_subtype IN ('S', 'V') AND report_version IN (1, 3)", "a1 b1"),
        ("publish_datetime = TIMESTAMP '2025-03-01 00:00:00Z'", "a1 a2"),
        ("publish_datetime > TIMESTAMP '2025-03-01 00:00:00Z'", "b1"),
        ("NOT system LIKE 'L%' OR data[0][0] = 'a2'", "a2 b1"),
    ],
)
def test_chunks_can_be_filtered_on_any_column(two_feeds, condition, expected):
    result_df = two_feeds.where(condition).selectExpr("explode(flatten(data))")
    assert sorted(value for (value,) in collect_rows(result_df)) == expected.split()


def test_selecting_only_metadata_keeps_one_row_per_chunk(two_feeds):
    assert_rows_equal(
        two_feeds.select("report_id"), [("DAILY",), ("DAILY",), ("BULK",)]
    )


def test_non_report_and_corrupt_files_are_skipped(spark, tmp_path):
    files = {
        "good.zip": SINGLE_ROW_FILE,
        "misnamed.zip": archive(("other.CSV", encode_lines(SINGLE_ROW_FILE))),
        "page.zip": b"<html>made up for the test</html>",
        "tiny.CSV": b"x",
        "binary.CSV": bytes(range(256)),
    }
    source = open_files(spark, "*", write_files(tmp_path, files))
    assert_rows_equal(
        get_report(source, "T", "S", 1, lineage=["path"]), [("good.zip", "1")]
    )


@pytest.mark.parametrize("split_bytes", [None, 1000])
def test_line_endings_and_invalid_utf8_are_handled_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    content = (
        b"I,T,S,1," + b"X" * 980 + b"\rD,T,S,1,a\xff\r\n\nD,T,S,1,\xc3\xa9\nD,T,S,1,c"
    )
    source = open_files(
        spark, "*", write_files(tmp_path, {"a.CSV": content}), split_bytes
    )
    result_df = source.rows("size_bytes").select("size_bytes", "line_no", "datarow")
    size = len(content)
    assert_rows_equal(
        result_df, [(size, 2, ["a�"]), (size, 4, ["é"]), (size, 5, ["c"])]
    )


@pytest.mark.parametrize("missing", ["gone.CSV", "gone/", "gone \\[1\\].CSV"])
def test_missing_file_or_directory_raises(spark, tmp_path, missing):
    with pytest.raises(FileNotFoundError, match="gone"):
        read_chunks(spark, fileName=f"{tmp_path}/{missing}")
    with pytest.raises(FileNotFoundError):
        read_chunks(spark, basePath=f"{tmp_path}/{missing}", fileName="*")


def test_glob_with_no_matches_logs_warning(spark, tmp_path, caplog):
    assert read_chunks(spark, fileName=f"{tmp_path}/gone/*").count() == 0
    assert "found no files" in caplog.text


def test_file_deleted_after_listing_fails_job_despite_ignore_missing_files(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path, {"a.CSV": SINGLE_ROW_FILE, "b.CSV": SINGLE_ROW_FILE}
    )
    with changed_settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        chunks_df = read_chunks(spark, fileName=input_dir)
        (tmp_path / "b.CSV").unlink()
        with pytest.raises(PySparkException, match="cannot read .*b.CSV"):
            chunks_df.collect()


def test_query_files_runs_sql_over_files(spark, tmp_path):
    lines = make_report_lines(
        "I,T,PRICE,1,AREA,RRP", 'D,T,PRICE,1,"N",1.5', "D,T,PRICE,1,N,n/a"
    )
    input_dir = write_files(tmp_path, {"a.CSV": lines, "b.zip": lines})
    query = (
        "SELECT as_text(AREA), sum(as_number(RRP)), count(*) FROM t_price_1 GROUP BY 1"
    )
    assert_rows_equal(
        query_files(spark, input_dir, query, maxRowsPerPartition=1), [("N", 3.0, 4)]
    )


def make_large_file(n_rows, **kwargs):
    return make_report_lines(
        "I,T,S,1,X", *(f"D,T,S,1,{number**3}" for number in range(n_rows)), **kwargs
    )


def measure_bytes_read(df):
    bytes_before = listing.bytes_read(df.sparkSession)
    df.collect()
    return listing.bytes_read(df.sparkSession) - bytes_before


@pytest.mark.parametrize("n_rows", [1, 2000], ids=["one split", "several splits"])
def test_files_are_read_consistently_regardless_of_name_or_size(
    spark, tmp_path, n_rows
):
    names = ["_a.CSV", ".b.zip", "_late/.sync/c", "d.CSV.gz", "e:1.csv", "f", ".f.crc"]
    bom_content = b"\xef\xbb\xbf" + encode_lines(make_large_file(n_rows))
    files = {
        **dict.fromkeys(names, make_large_file(n_rows)),
        "marked.CSV": bom_content,
        "empty.CSV": b"",
    }
    source = open_files(spark, "**", write_files(tmp_path, files), split_bytes=20_000)
    expected = [
        *((name, "FEED", n_rows) for name in names),
        ("marked.CSV", None, n_rows),
    ]
    assert_rows_equal(
        source.rows("report_id").groupBy("path", "report_id").count(), expected
    )
    assert_rows_equal(source.files().select("path"), [(name,) for name in files])


def test_listing_prunes_directories_that_cannot_match_glob(spark, tree, monkeypatch):
    listed_dirs, original_entries = [], Store.entries
    monkeypatch.setattr(
        Store,
        "entries",
        lambda *args: listed_dirs.append(args[1]) or original_entries(*args),
    )
    matched_files = listing.list_files(spark, "{daily/re*,other}/*.CSV", tree)
    assert (list(matched_files.sizes), listed_dirs) == (
        [FILE_TREE[4]],
        ["", "daily/", "daily/resent/"],
    )


def test_filter_pushdown_and_column_pruning_reduce_bytes_read(spark, tmp_path):
    content = encode_lines(make_large_file(100_000))
    input_dir = write_files(tmp_path, {"large.CSV": content})
    size = len(content)
    bytes_before = listing.bytes_read(spark)
    chunks_df = read_chunks(spark, fileName=input_dir, maxRowsPerPartition=300)
    assert listing.bytes_read(spark) == bytes_before
    assert (
        measure_bytes_read(chunks_df.where("report_id = 'XXX' AND report_type = 'T'"))
        < 20_000
    )
    assert (
        measure_bytes_read(
            read_chunks(spark, "system IN ('A', 'B')", fileName=input_dir)
        )
        < 20_000
    )
    assert (
        size
        <= measure_bytes_read(chunks_df.where("report_type = 'OTHER'"))
        < 1.1 * size
    )
    assert (
        size
        <= measure_bytes_read(chunks_df.groupBy("report_type").count())
        < 1.1 * size
    )
    assert measure_bytes_read(chunks_df) < 2.5 * size


def test_reader_filter_is_applied_before_splitting_into_row_ranges(spark, tmp_path):
    lines = make_report_lines(
        "I,T,A,1,X", "D,T,A,1,1", "I,T,B,1,X", "D,T,B,1,1", "D,T,B,1,2"
    )
    options = {"maxRowsPerPartition": 2, "minSplitFilesize": 0}
    input_dir = write_files(tmp_path, {"a.CSV": lines})
    predicate = "report_subtype = 'B'"
    assert read_chunks(spark, predicate, fileName=input_dir, **options).count() == 1
    assert (
        read_chunks(spark, fileName=input_dir, **options).where(predicate).count() == 2
    )


def test_reads_archive_larger_than_binary_file_max_length(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.zip": make_large_file(100_000)})
    with changed_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        chunks_df = to_chunks(
            open_files(spark, input_dir), ChunkLimits(30_000, 0), numbered=True
        )
        assert_rows_equal(
            chunks_df.selectExpr("chunk_no", "data[0][0]", "size(data)"),
            [
                (n + 1, str((30_000 * n) ** 3), min(30_000, 100_000 - 30_000 * n))
                for n in range(4)
            ],
        )
    assert measure_bytes_read(chunks_df) < 2.2 * (tmp_path / "a.zip").stat().st_size


def test_quality_checks_cover_every_listed_file(spark, tmp_path):
    # The input deliberately includes corrupt files.
    archive_bytes = make_zip_archive("corrupt.zip", make_large_file(5000))
    cases = {
        "good.zip": (SINGLE_ROW_FILE, "ok", "ok"),
        "cut.zip": (archive_bytes[:-40], "unreadable", "unreadable"),
        "corrupt.zip": (
            archive_bytes[:-300] + bytes(9) + archive_bytes[-291:],
            "unreadable",
            "unreadable",
        ),
        "misnamed.zip": (archive_bytes, "no_entry", "no_entry"),
        "nothing.zip": (b"", "zero_bytes", "unreadable"),
        "hollow.zip": ([], "no_header", "empty"),
        "nothing.CSV": (b"", "zero_bytes", None),
        "_short.CSV": (SINGLE_ROW_FILE[:-1], "no_footer", None),
        "long.CSV": ([*SINGLE_ROW_FILE, ""], "wrong_count", None),
    }
    input_dir = write_files(
        tmp_path, {path: content for path, (content, _, _) in cases.items()}
    )
    source = open_files(spark, "*", input_dir)
    assert_rows_equal(
        audit_files(source).selectExpr("path", "status", "report_id IS NOT NULL"),
        [
            (p, s, s in ("ok", "no_footer", "wrong_count"))
            for p, (_, s, _) in cases.items()
        ],
    )
    assert_rows_equal(
        check_files(source).select("path", "ok"), [(p, p == "good.zip") for p in cases]
    )
    assert_rows_equal(
        check_archives(source).select("path", "status"),
        [(path, status) for path, (_, _, status) in cases.items() if status],
    )


def test_resolves_viewfs_mount_point_from_session_conf(spark, tmp_path):
    write_files(tmp_path, {"daily/_a.CSV": SINGLE_ROW_FILE})
    with changed_settings(
        spark, {"fs.viewfs.mounttable.reader.link./in": f"file://{tmp_path}"}
    ):
        result_df = open_files(spark, "viewfs://reader/in/daily/*").rows()
        assert_rows_equal(
            result_df.select("path", "datarow"),
            [("viewfs://reader/in/daily/_a.CSV", ["1"])],
        )


def test_hadoop_only_filesystem_does_not_silently_skip_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "open_store", lambda *args: None)
    files = {
        "a [1].CSV": SINGLE_ROW_FILE,
        "_d/b.zip": SINGLE_ROW_FILE,
        "c": b"",
        "_e": b"x",
    }
    input_dir = write_files(tmp_path, files)
    result_df = audit_files(open_files(spark, "{a*,_d/*,c}", input_dir)).select(
        "path", "n_rows"
    )
    assert_rows_equal(result_df, [("a [1].CSV", 1), ("_d/b.zip", 1), ("c", 0)])
    with pytest.raises(UnreadableFileError, match="_e"):
        open_files(spark, "*", input_dir)
