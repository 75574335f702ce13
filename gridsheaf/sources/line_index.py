"""Finds the header, sections and footer of every file in a table of lines, in one scan.

What a line means depends on the records above it, yet one file may hold a large share of all
lines. So no step here looks at the lines of a file together. Files are cut into *blocks* of
4,096 line numbers; the scan boils each block down to one row of totals and its C and I records;
and only these few rows are put in file order.

The result is a list of *spans*. A span runs from an I record to the line before the next one,
and one more span covers the lines before a file's first I record. A span is listed again, as
``continued``, for each further block it reaches into, so lines can be joined to it by file or by
block.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridsheaf.functions import records
from gridsheaf.operators.ordered import RUNNING_FRAME, UNBOUNDED_FRAME, over_clause
from gridsheaf.plans.projections import named
from gridsheaf.plans.scratch import checkpoint

_WORD = "shiftright(line_no, 6)"
_BIT = "int(line_no & 63)"

BLOCK = "shiftright(line_no, 12)"
ROW_NO = (
    f"ranks.before + ranks.words[{_WORD}].up_to + 1"
    f" - bit_count(shiftrightunsigned(ranks.words[{_WORD}].bits, {_BIT}))"
)

_LEAST_LINE, _GREATEST_LINE = -(2**63), 2**63 - 1


def build_index(lines: DataFrame) -> DataFrame:
    """The spans of a table of ``path``, ``line_no`` and ``line``, whose rows are in any order."""
    return checkpoint(_parse_control_records(_with_file_context(_build_outline(lines))))


def build_index_with_row_bitmaps(
    lines: DataFrame,
) -> tuple[Callable[[], DataFrame], DataFrame]:
    """From one scan, a way to get the spans, and where the D records are.

    The latter has one row per ``word`` of 64 line numbers, with ``bits`` set for its D records.
    """
    by_word = checkpoint(_build_outline(lines, by_word=True))
    totals = named(
        n_lines="sum(n_lines)", n_bytes="sum(n_bytes)", first_record="min(first_record)"
    )
    by_block = by_word.groupBy("path", "block", "at", "record", "fields").agg(*totals)
    words = by_word.where("bits != 0").select("path", "block", "word", "bits")
    return (
        lambda: checkpoint(_parse_control_records(_with_file_context(by_block))),
        words,
    )


def with_row_ranks(spans: DataFrame, words: DataFrame) -> DataFrame:
    """The spans that have data rows in their block: their ``n_rows``, and ``ranks`` to number them.

    :data:`ROW_NO` turns ``ranks`` and a line's number into its place among the rows of its file
    that lie in the given spans.
    """
    from_first = "IF(word = shiftright(first_line, 6), shiftleft(-1L, int(first_line & 63)), -1L)"
    to_last = (
        "IF(word = shiftright(last_line, 6), ~shiftleft(-2L, int(last_line & 63)), -1L)"
    )
    span = ["path", "block", "first_line"]
    in_span = over_clause(span, ["word"], RUNNING_FRAME)
    in_file = over_clause(["path"], span[1:], RUNNING_FRAME)
    entry = "struct(word, struct(bits, up_to))"
    ranks = (
        words.join(
            spans.select(*span, "last_line").hint("shuffle_hash"), ["path", "block"]
        )
        .where("word >= shiftright(first_line, 6) AND word <= shiftright(last_line, 6)")
        .selectExpr(*span, "word", f"bits & {from_first} & {to_last} AS bits")
        .selectExpr("*", f"sum(bit_count(bits)) {in_span} AS up_to")
        .groupBy(*span)
        .agg(
            *named(
                n_rows="max(up_to)", words=f"map_from_entries(collect_list({entry}))"
            )
        )
        .selectExpr("*", f"sum(n_rows) {in_file} - n_rows AS before")
        .selectExpr(*span, "n_rows", "struct(before, words) AS ranks")
    )
    return spans.join(ranks.hint("shuffle_hash"), span)


def _build_outline(lines: DataFrame, by_word: bool = False) -> DataFrame:
    """One row per C or I record, ``at`` its line, and one for all other lines of each block.

    That keeps the aggregation over the scan a plain hash aggregation of numbers.
    """
    word = named(word=_WORD) if by_word else []
    bits = (
        named(bits=f"bit_or(IF(kind = 'D', shiftleft(1L, {_BIT}), 0))")
        if by_word
        else []
    )
    line_bytes = (
        "line_bytes" if "line_bytes" in lines.columns else "octet_length(line) + 2"
    )
    return (
        lines.selectExpr(
            "path",
            "line_no",
            "line",
            f"{line_bytes} AS line_bytes",
            f"{BLOCK} AS block",
            f"{records.record_kind('line')} AS kind",
        )
        .where("path IS NOT NULL AND block IS NOT NULL")
        .groupBy(
            "path",
            "block",
            *named(
                at="IF(kind != 'D', line_no, NULL)",
                record="IF(kind != 'D', line, NULL)",
            ),
            *word,
        )
        .agg(
            *named(
                n_lines="count(*)",
                n_bytes="sum(line_bytes)",
                first_record="min(IF(kind IS NULL, NULL, line_no))",
            ),
            *bits,
        )
        .selectExpr("*", f"{records.fields('record')} AS fields")
    )


def _with_file_context(outline: DataFrame) -> DataFrame:
    """The rows that start a span, with their file's totals and the records around them."""
    in_order, so_far, whole = (
        over_clause(["path"], ["block", "at"], f)
        for f in ("", RUNNING_FRAME, UNBOUNDED_FRAME)
    )
    return (
        outline.selectExpr(
            "* EXCEPT (record, fields)",
            "IF(startswith(record, 'C'), struct(at, fields), NULL) AS comment",
            "IF(startswith(record, 'I'), struct(at, fields), NULL) AS opens",
        )
        .selectExpr(
            "path",
            "block",
            "opens IS NOT NULL AS is_opening",
            f"sum(n_lines) {whole} AS n_lines",
            f"sum(n_bytes) {whole} AS size_bytes",
            f"count(opens) {whole} AS n_sections",
            f"min(first_record) {whole} AS first_record",
            f"nth_value(comment, 1) IGNORE NULLS {whole} AS first_comment",
            f"nth_value(comment, 2) IGNORE NULLS {whole} AS second_comment",
            f"last(opens) IGNORE NULLS {so_far} AS opening",
            f"count(opens) {so_far} AS section_no",
            f"lead(opens) IGNORE NULLS {in_order} AS next_opening",
            f"lag(block) {in_order} AS block_before",
        )
        .where("is_opening OR NOT block <=> block_before")
    )


def _parse_control_records(spans: DataFrame) -> DataFrame:
    """Tell the header from the footer, and name their values and those of the I record."""
    has_header = "first_comment.at = first_record"
    return spans.selectExpr(
        "*",
        f"IF({has_header}, first_comment.fields, NULL) AS header",
        f"IF({has_header}, second_comment, first_comment) AS footer",
    ).selectExpr(
        "path",
        "block",
        "block_before IS NULL AS starts_file",
        "block_before IS NOT NULL AND NOT is_opening AS continued",
        "coalesce(opening.at < footer.at, opening IS NOT NULL) AS is_section",
        f"coalesce(opening.at, {_LEAST_LINE}L) AS first_line",
        f"coalesce(next_opening.at - 1, {_GREATEST_LINE}L) AS last_line",
        "opening.at AS section_line",
        "CAST(section_no AS INT) AS section_no",
        *records.section_columns("opening.fields"),
        f"{records.record_label('opening.fields')} AS section_label",
        *records.header_columns("header"),
        "false AS is_zip",
        "size_bytes",
        "n_lines",
        "n_sections",
        "header IS NOT NULL AS has_header",
        "footer IS NOT NULL AS has_footer",
        "footer.at AS footer_line",
        f"{records.declared_count('footer.fields')} AS declared_lines",
    )
