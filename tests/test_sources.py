"""Tests that every file source produces the same rows and chunks as the reference parser."""

import random

import pytest

from gridsheaf import ChunkLimits, Landing, LineSource, open_files, to_chunks
from gridsheaf.reports.inventory import get_numbered_rows
from gridsheaf.sources import binary
from gridsheaf.sources.base import REPORT_KEY
from gridsheaf.sources.lines import LINE_SCHEMA
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.files import (
    HEADER,
    encode_lines,
    make_binary_source,
    make_dataframe,
    make_line_source,
    make_report_lines,
    write_files,
    make_zip_archive,
)
from tests.support.session import NO_BROADCAST_CONF, changed_settings

REPORT_METADATA_COLUMNS = ("report_id", *REPORT_KEY, "column_headers")


def generate_random_files():
    """Generate synthetic files with valid and malformed lines in random order."""
    rng = random.Random(7)
    data_lines = ["D,T,A,1,1,2", 'D,T,A,1,"x,y",', "D,T,B,2,é,,z", "D,"]
    section_headers = ["I,T,A,1,X,Y", "I,T,A,1,Y,X", "I,T,B,02,Z", "I,T,,v,X", "I,"]
    bad_lines = ["", "junk", 'D,"open', 'I,"open', 'C,"open']

    def sample_lines(n, data_weight, *extra_lines):
        return rng.choices(
            data_lines * data_weight + section_headers + bad_lines + list(extra_lines),
            k=n,
        )

    files = {
        f"any{i}": sample_lines(i % 12 + 1, 2, HEADER, "C,END,5") for i in range(60)
    }
    files |= {f"sound{i}": make_report_lines(*sample_lines(40, 8)) for i in range(5)}
    files["other feed"] = make_report_lines(*sample_lines(40, 8), header="C,S,OTHER")
    files["long sections"] = make_report_lines(
        "I,T,A,1,X,Y", *sample_lines(13_000, 4000)
    )
    files["many sections"] = make_report_lines(*sample_lines(9000, 5)) + sample_lines(
        5000, 5, "C,AGAIN"
    )
    return files


FILES = generate_random_files()
SOURCE_VARIANTS = [
    "lines",
    "shuffled lines",
    "archives",
    "archives in many tasks",
    "small files",
    "large files",
    "large archives",
]


@pytest.fixture(scope="module", params=SOURCE_VARIANTS)
def way(request, spark, tmp_path_factory):
    """Yield (source, lines by path, size in bytes by path) for each source variant."""
    is_zip = "archives" in request.param
    files = {
        name + (".zip" if is_zip else ".CSV"): lines for name, lines in FILES.items()
    }
    contents = {
        path: make_zip_archive(path, lines) if is_zip else encode_lines(lines)
        for path, lines in files.items()
    }
    with (
        changed_settings(
            spark, NO_BROADCAST_CONF if "shuffled" in request.param else {}
        ),
        pytest.MonkeyPatch.context() as patch,
    ):
        if "lines" in request.param:
            source = make_line_source(spark, files)
        elif request.param == "archives":
            source = make_binary_source(spark, contents)
        elif request.param == "archives in many tasks":
            patch.setattr(binary, "keeps_cores_busy", lambda scan: True)
            source = make_binary_source(spark, contents)
        else:
            input_dir = write_files(tmp_path_factory.mktemp("files"), contents)
            source = open_files(
                spark, "*", input_dir, 30_000 if "large" in request.param else None
            )
        yield source, files, {path: len(content) for path, content in contents.items()}


def get_expected_rows(files):
    return [
        (path, *row)
        for path, lines in files.items()
        for row in by_hand.parse_data_rows(lines)
    ]


def test_rows_are_assigned_to_preceding_section_header(way):
    source, files, _ = way
    actual_df = source.rows(*REPORT_METADATA_COLUMNS).select(
        "path", *by_hand.DataRow._fields
    )
    assert_rows_equal(actual_df, get_expected_rows(files))


def test_source_filters_match_filtering_after_full_scan(way):
    source, files, _ = way
    filtered_source = source.having(
        report_id=["FEED", "ABSENT"], report_subtype=["B", ""], report_version=2
    )
    expected = [
        (path, row.line_no)
        for path, lines in files.items()
        for row in by_hand.parse_data_rows(lines)
        if (row.report_id, row.report_subtype, row.report_version) == ("FEED", "B", 2)
    ]
    assert_rows_equal(filtered_source.rows().select("path", "line_no"), expected)


def test_each_file_is_listed_once_regardless_of_content(way):
    source, files, sizes = way
    expected = [(path, sizes[path], len(lines)) for path, lines in files.items()]
    assert_rows_equal(source.files().select("path", "size_bytes", "n_lines"), expected)
    assert_rows_equal(source.paths(), [(path,) for path in files])


def test_rows_are_numbered_across_sections_without_gaps(way):
    source, files, _ = way
    expected = [
        (path, row.line_no, row_no)
        for path, lines in files.items()
        for row_no, row in enumerate(by_hand.parse_data_rows(lines), 1)
    ]
    assert_rows_equal(
        get_numbered_rows(source).select("path", "line_no", "row_no"), expected
    )


def test_filtered_rows_are_chunked_based_on_file_size(way):
    source, files, sizes = way
    limits = ChunkLimits(max_rows=7, min_split_size=sorted(sizes.values())[-5])
    expected = []
    for path, lines in sorted(files.items()):
        filtered_rows = [
            row
            for row in by_hand.parse_data_rows(lines)
            if row.report_subtype in ("A", "")
        ]
        for chunk in by_hand.chunks(
            filtered_rows, 7 if sizes[path] >= limits.min_split_size else None
        ):
            expected.append(
                (path, chunk[0].column_headers, [row.datarow for row in chunk])
            )
    chunks_df = to_chunks(
        source.having(report_subtype=["A", ""]), limits, numbered=True
    )
    actual = collect_rows(
        chunks_df.select("original_filename", "chunk_no", "column_headers", "data")
    )
    assert len({row[:2] for row in actual}) == len(actual)
    assert [
        (path, headers, data) for path, _, headers, data in sorted(actual)
    ] == expected


def test_landing_uses_stored_index_until_lines_change(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    table_path = f"{tmp_path}/report_lines.parquet"
    make_line_source(spark, {"a": FILES["sound0"]}).lines().write.parquet(table_path)
    landing.store_index()
    assert "report_lines_index" in landing.plain_files().sections().inputFiles()[0]
    make_line_source(spark, {"b": FILES["sound1"]}).lines().write.parquet(
        table_path, "append"
    )
    assert_rows_equal(landing.plain_files().files().select("path"), [("a",), ("b",)])


def test_stored_index_can_be_appended_to_and_reused(spark, tmp_path):
    for names in (list(FILES)[::2], list(FILES)[1::2]):
        index_df = make_line_source(
            spark, {name: FILES[name] for name in names}
        ).index()
        index_df.write.mode("append").parquet(str(tmp_path))
    source = LineSource(
        make_line_source(spark, FILES).lines(), spark.read.parquet(str(tmp_path))
    )
    actual_df = (
        source.matching("sound*")
        .rows(*REPORT_METADATA_COLUMNS)
        .select("path", *by_hand.DataRow._fields)
    )
    assert_rows_equal(
        actual_df,
        [row for row in get_expected_rows(FILES) if row[0].startswith("sound")],
    )


@pytest.mark.parametrize(("first", "step"), [(-6000, 1), (2**62, 5000), (-(2**63), 97)])
def test_line_source_handles_arbitrary_row_order_and_line_numbers(spark, first, step):
    lines = FILES["long sections"]
    line_rows = [("f", first + step * index, line) for index, line in enumerate(lines)]
    random.Random(0).shuffle(line_rows)
    rows_df = get_numbered_rows(
        LineSource(make_dataframe(spark, line_rows, LINE_SCHEMA)), "column_headers"
    )
    assert_rows_equal(
        rows_df.select("row_no", "column_headers", "datarow"),
        [
            (row_no, *row[-2:])
            for row_no, row in enumerate(by_hand.parse_data_rows(lines), 1)
        ],
    )
