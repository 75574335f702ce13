"""Validation of report values against a published data model.

A data model is a table of ``report_type``, ``report_subtype``, ``column_name``, ``value_type`` and
``in_key``, and applies to every version of a report. Like a schema, it is embedded in the query
plan, so its rules are resolved against column names once per section instead of once per row.
"""

import json

from pyspark.sql import DataFrame

from gridsheaf.functions.records import column_index
from gridsheaf.functions.values import (
    CONVERSIONS,
    STRICT_TYPES,
    FAST_PATH_PATTERNS,
    as_text,
    string_literal,
)
from gridsheaf.plans.projections import (
    collect_at_most,
    select_with_pushdown_barrier,
    named,
)
from gridsheaf.sources.base import REPORT_FAMILY, FileSource, ReportSource, split_lines

MAX_MODEL_COLUMNS = 100_000

_RULES_TYPE = (
    "map<string, map<string, array<struct<column_name: string, value_type: string, "
    "in_key: boolean>>>>"
)


def find_model_violations(source: FileSource, model_df: DataFrame) -> DataFrame:
    """Return one row per ``missing_key`` or ``bad_type`` violation, with its location.

    A per-section regex accepts nearly all lines as a fast path. Only the remaining lines are split
    and validated field by field.
    """
    rules_expr, _ = _build_section_rules_expr(
        model_df.where(f"in_key OR value_type IN {STRICT_TYPES}")
    )
    candidates_df = (
        source.where(f"{rules_expr} IS NOT NULL")
        .data_lines(
            *REPORT_FAMILY,
            _positions(rules_expr),
            f"{_valid_line_pattern(rules_expr)} AS sound",
        )
        .where("regexp_instr(line, sound) = 0")
        .drop("sound")
    )
    type_check_cases = " ".join(
        f"WHEN '{value_type}' THEN {CONVERSIONS[value_type]('raw_value')} IS NOT NULL"
        for value_type in STRICT_TYPES
    )
    violation_expr = f"""CASE
        WHEN {as_text("raw_value")} IS NULL THEN IF(in_key, 'missing_key', NULL)
        WHEN NOT CASE value_type {type_check_cases} ELSE true END THEN 'bad_type' END"""
    cells_df = select_with_pushdown_barrier(
        split_lines(candidates_df).selectExpr(
            "*", f"posexplode({rules_expr}) AS (rule_no, rule)"
        ),
        ["path", "line_no", "report_subtype", "rule.*"],
        raw_value="get(datarow, positions[rule_no])",
    )
    return cells_df.selectExpr(
        "path",
        "line_no",
        "column_name",
        "report_subtype",
        "raw_value",
        f"{violation_expr} AS problem",
    ).where("problem IS NOT NULL")


def count_duplicate_keys(source: ReportSource, model_df: DataFrame) -> DataFrame:
    """Count each modelled report's duplicate keys within and across files, compared as text."""
    rules_expr, max_key_cols = _build_section_rules_expr(model_df.where("in_key"))
    key_cols = [f"part_{index}" for index in range(max(max_key_cols, 1))]
    # Pad shorter keys with a constant so that all reports share one aggregation.
    raw_key_exprs = {
        key_col: f"IF({index} < size(positions), get(datarow, positions[{index}]), '-')"
        for index, key_col in enumerate(key_cols)
    }
    rows_df = source.where(f"{rules_expr} IS NOT NULL").rows(
        *REPORT_FAMILY, _positions(rules_expr), "xxhash64(path) AS file_id"
    )
    is_key_complete = " AND ".join(f"{key_col} IS NOT NULL" for key_col in key_cols)
    return (
        select_with_pushdown_barrier(
            rows_df, [*REPORT_FAMILY, "file_id"], **raw_key_exprs
        )
        .groupBy(
            *REPORT_FAMILY,
            *named(**{key_col: as_text(key_col) for key_col in key_cols}),
        )
        .agg(*named(n="count(*)", in_several_files="min(file_id) < max(file_id)"))
        .groupBy(*REPORT_FAMILY)
        .agg(
            *named(
                n_rows="sum(n)",
                n_keyless=f"sum(IF({is_key_complete}, 0, n))",
                n_keys=f"count_if({is_key_complete})",
                n_repeated_keys=f"count_if({is_key_complete} AND n > 1)",
                n_cross_file_keys=f"count_if({is_key_complete} AND in_several_files)",
                max_copies=f"max(IF({is_key_complete}, n, 0))",
            )
        )
    )


def _build_section_rules_expr(model_df: DataFrame) -> tuple[str, int]:
    """Return a SQL expression for a section's rules (null if none) and the max rules per section."""
    rules: dict[str, dict[str, list[dict]]] = {}
    for row in collect_at_most(
        model_df, MAX_MODEL_COLUMNS, "columns in the data model"
    ):
        rule = {name: row[name] for name in ("column_name", "value_type", "in_key")}
        rules.setdefault(row.report_type, {}).setdefault(row.report_subtype, []).append(
            rule
        )
    rule_counts = [
        len(report_rules)
        for by_subtype in rules.values()
        for report_rules in by_subtype.values()
    ]
    rules_map_expr = f"from_json({string_literal(json.dumps(rules))}, '{_RULES_TYPE}')"
    return f"{rules_map_expr}[report_type][report_subtype]", max(rule_counts, default=0)


def _positions(rules_expr: str) -> str:
    return f"transform({rules_expr}, rule -> {column_index('rule.column_name')}) AS positions"


def _valid_line_pattern(rules_expr: str) -> str:
    """Build SQL for a per-section regex. Matching lines are valid; others need a full check."""
    pattern_cases = " ".join(
        f"WHEN '{value_type}' THEN {string_literal(FAST_PATH_PATTERNS[value_type])}"
        for value_type in STRICT_TYPES
    )
    value_pattern = f"CASE rule.value_type {pattern_cases} ELSE {string_literal(FAST_PATH_PATTERNS['text'])} END"
    field_pattern = (
        rf"'(?:' || {value_pattern} || IF(rule.in_key, ')', ')?') || r'(?:,|\z)'"
    )
    rule_lookup_expr = f"get(filter({rules_expr}, rule -> rule.column_name = name), 0)"
    field_patterns = f"transform(transform(column_headers, name -> {rule_lookup_expr}), rule -> {field_pattern})"
    is_missing_key_col = (
        "rule.in_key AND NOT array_contains(column_headers, rule.column_name)"
    )
    line_pattern = (
        f"""'^D,[^,"]*+,[^,"]*+,[^,"]*+,' || array_join({field_patterns}, '')"""
    )
    return f"IF(exists({rules_expr}, rule -> {is_missing_key_col}), '^(?!)', {line_pattern})"
