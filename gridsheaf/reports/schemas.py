"""Schema discovery and schema change detection for report files."""

from pyspark.sql import DataFrame

from gridsheaf.functions.records import column_index
from gridsheaf.operators.ordered import over_clause
from gridsheaf.plans.projections import named
from gridsheaf.plans.scratch import checkpoint
from gridsheaf.sources.base import REPORT_FAMILY, REPORT_KEY, ReportSource


def summarize_layouts(source: ReportSource) -> DataFrame:
    """Return the section count and publish time range per report and ``column_headers``."""
    return (
        source.identified()
        .sections()
        .groupBy(*REPORT_KEY, "column_headers")
        .agg(
            *named(
                n_sections="count(*)",
                first_published="min(publish_datetime)",
                last_published="max(publish_datetime)",
            )
        )
    )


def report_columns(sections_df: DataFrame) -> DataFrame:
    """Return one row per report and distinct ``column_name``, from sections or layouts."""
    return sections_df.selectExpr(
        *REPORT_KEY, "explode(column_headers) AS column_name"
    ).distinct()


def build_schema_catalog(source: ReportSource) -> DataFrame:
    """Return each report column's 1-based position range, section count and publish time range."""
    layouts_df = checkpoint(summarize_layouts(source))
    totals_df = layouts_df.groupBy(*REPORT_KEY).agg(*named(of_report="sum(n_sections)"))
    return (
        layouts_df.selectExpr(
            "*", "explode(array_distinct(column_headers)) AS column_name"
        )
        .groupBy(*REPORT_KEY, "column_name")
        .agg(
            *named(
                min_position="min(CAST(array_position(column_headers, column_name) AS INT))",
                max_position=f"max({column_index('column_name')}) + 1",
                n_sections="sum(n_sections)",
                first_published="min(first_published)",
                last_published="max(last_published)",
            )
        )
        .join(totals_df, list(REPORT_KEY))
        .selectExpr(
            "* EXCEPT (of_report, first_published, last_published)",
            "n_sections = of_report AS in_all_sections",
            "first_published",
            "last_published",
        )
    )


def find_schema_changes(source: ReportSource) -> DataFrame:
    """Find the columns added or removed between consecutive versions of each report."""
    layouts_df = checkpoint(summarize_layouts(source))
    version_window = over_clause(REPORT_FAMILY, ["report_version"])
    versions_df = (
        layouts_df.select(*REPORT_KEY)
        .distinct()
        .selectExpr(
            "*",
            f"lag(report_version) {version_window} AS before",
            f"lead(report_version) {version_window} AS after",
        )
    )
    # Each column emits +1 (added) for its own version and -1 (removed) for the next. If both
    # consecutive versions have the column, the values sum to zero and no change is reported.
    column_versions_df = report_columns(layouts_df).join(versions_df, list(REPORT_KEY))
    return (
        column_versions_df.selectExpr(
            *REPORT_FAMILY,
            "column_name",
            "stack(2, report_version, before, 1, after, report_version, -1)"
            " AS (report_version, previous_version, claim)",
        )
        .where("report_version IS NOT NULL AND previous_version IS NOT NULL")
        .groupBy(*REPORT_KEY, "column_name", "previous_version")
        .agg(
            *named(
                change="CASE sum(claim) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' END"
            )
        )
        .where("change IS NOT NULL")
    )
