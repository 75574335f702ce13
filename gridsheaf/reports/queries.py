"""Predefined extract and inventory queries. Each takes a session and a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.functions.values import as_text, string_literal
from gridsheaf.plans.projections import create_local_df, named
from gridsheaf.reports import inventory, schemas
from gridsheaf.reports.cells import explode_cells
from gridsheaf.reports.flatten import conform_to_layout, flatten, get_report
from gridsheaf.reports.model import BANDS
from gridsheaf.reports.typed import get_typed_report
from gridsheaf.reports.views import register_reports
from gridsheaf.sources.base import (
    HEADER_COLUMNS,
    REPORT_KEY,
    is_archive,
    with_row_counts,
)
from gridsheaf.sources.chunks import ChunkLimits, chunk_extents
from gridsheaf.sources.landing import Landing

# Published column layouts of the extracts. They stay fixed when a publisher adds a column.
UNIT_SOLUTION_LAYOUT = (
    "SETTLEMENTDATE RUNNO DUID TRADETYPE PERIODID INITIALMW TOTALCLEARED RAMPDOWNRATE RAMPUPRATE "
    "LOWERREG RAISEREG LASTCHANGED AVAILABILITY SEMIDISPATCHCAP"
).split()
REGISTER_LAYOUT = (
    "DUID START_DATE END_DATE DISPATCHTYPE CONNECTIONPOINTID REGIONID STATIONID PARTICIPANTID "
    "LASTCHANGED TRANSMISSIONLOSSFACTOR STARTTYPE DISTRIBUTIONLOSSFACTOR MINIMUM_ENERGY_PRICE "
    "MAXIMUM_ENERGY_PRICE SCHEDULE_TYPE MIN_RAMP_RATE_UP MIN_RAMP_RATE_DOWN MAX_RAMP_RATE_UP "
    "MAX_RAMP_RATE_DOWN IS_AGGREGATED"
).split()
DAY_OFFER_LAYOUT = [
    *"SETTLEMENTDATE DUID VERSIONNO OFFERDATE PARTICIPANTID REBIDEXPLANATION".split(),
    *(f"PRICEBAND{band}" for band in BANDS),
    *"LASTCHANGED ENTRYTYPE".split(),
]
REGION_SUMMARY_LAYOUT = (
    "SETTLEMENTDATE RUNNO REGIONID PERIODID TOTALDEMAND ROOFTOPMW AVAILABLEGENERATION "
    "DISPATCHABLEGENERATION NETINTERCHANGE LASTCHANGED"
).split()
PRICE_LAYOUT = (
    "SETTLEMENTDATE RUNNO REGIONID PERIODID RRP EEP INVALIDFLAG LASTCHANGED ROP PRICE_STATUS"
).split()

WATCHED_PATTERNS = (
    "daily/*",
    "daily/*.CSV",
    "*/resent/*",
    "*/*_2025040[12]_*.{CSV,zip}",
    "re?is*/*",
    "*",
)
HEADER_FILTERS = {
    "system": "system = 'GRID.STANDBY'",
    "report_id": "report_id = 'TRADING_RESULTS'",
    "report_from": "report_from = 'SETTLEMENTS'",
    "report_to": "report_to = 'DESK2'",
    "id1": "id1 = '0000000000000001'",
    "id2": "id2 = ''",
    "id3": "id3 = '0000000020250401'",
    "absent": "report_id = 'XXX'",
}
QUARTER_START = "TIMESTAMP '2025-04-01 00:00:00Z'"
COMPARISONS = {"lt": "<", "le": "<=", "eq": "=", "ge": ">=", "gt": ">"}


def get_report_unit_solution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read version 2 of the unit output report from plain files as raw strings."""
    files = Landing(spark, landing_dir).plain_files()
    report_df = get_report(files, "TRADING", "UNIT_SOLUTION", 2, missing_ok=True)
    return conform_to_layout(report_df, UNIT_SOLUTION_LAYOUT)


def get_report_from_zips(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every snapshot of the unit register from the archives as raw strings."""
    archives = Landing(spark, landing_dir).archives()
    report_df = get_report(
        archives, "PARTICIPANT_REGISTRATION", "DUDETAILSUMMARY", 4, missing_ok=True
    )
    return conform_to_layout(report_df, REGISTER_LAYOUT)


def get_two_reports_one_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Union regional demand and prices, decompressing their shared archives only once."""
    archives = Landing(spark, landing_dir).archives()
    trading_source = archives.having(report_subtype=["REGIONSUM", "PRICE"]).reusable()

    def extract_measure(subtype: str, version: int, measure_col: str) -> DataFrame:
        report_df = get_report(
            trading_source,
            "TRADING",
            subtype,
            version,
            lineage=["report_subtype"],
            missing_ok=True,
        )
        return conform_to_layout(
            report_df,
            [
                "report_subtype",
                "SETTLEMENTDATE",
                "REGIONID",
                "LASTCHANGED",
                measure_col,
            ],
        )

    demand_df = extract_measure("REGIONSUM", 4, "TOTALDEMAND")
    prices_df = extract_measure("PRICE", 2, "RRP")
    return demand_df.unionByName(prices_df, allowMissingColumns=True)


def get_report_from_chunks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read version 2 of the day offers from the stored chunks as raw strings."""
    chunks_df = Landing(spark, landing_dir).table("report_chunks")
    return conform_to_layout(
        get_report(chunks_df, "OFFER", "BIDDAYOFFER", 2, missing_ok=True),
        DAY_OFFER_LAYOUT,
    )


def get_report_header_drift(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the regional summary, resolving schema drift within a version by column name."""
    files = Landing(spark, landing_dir).plain_files()
    lineage_cols = ["path", "line_no"]
    report_df = get_report(
        files, "TRADING", "REGIONSUM", 4, lineage=lineage_cols, missing_ok=True
    )
    return conform_to_layout(report_df, lineage_cols + REGION_SUMMARY_LAYOUT)


def get_report_all_versions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all versions of the price report into one table that spans schema changes."""
    archives = Landing(spark, landing_dir).archives()
    lineage_cols = ["report_version"]
    report_df = get_report(
        archives, "TRADING", "PRICE", lineage=lineage_cols, missing_ok=True
    )
    return conform_to_layout(report_df, lineage_cols + PRICE_LAYOUT)


def get_report_typed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read version 3 of the unit output report with data model types, defaulting to text."""
    landing = Landing(spark, landing_dir)
    return get_typed_report(
        landing.plain_files(),
        landing.table("model_columns"),
        "TRADING",
        "UNIT_SOLUTION",
        3,
        lineage=["path", "line_no"],
        layout=[*UNIT_SOLUTION_LAYOUT, "ENERGY_STORAGE"],
        missing_ok=True,
    )


def register_all_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Register a view per report in plain and zipped files, and list column and row counts."""
    files = Landing(spark, landing_dir).all_files().identified().reusable()
    views_df = create_local_df(
        spark,
        [
            (*view.report, view.name, len(view.columns))
            for view in register_reports(files)
        ],
        "report_type string, report_subtype string, report_version int, view_name string, "
        "n_columns int",
    )
    return with_row_counts(views_df, files.data_lines(*REPORT_KEY), *REPORT_KEY)


def quoted_field_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the description and notices of one notice type as both raw and plain text."""
    notices = (
        Landing(spark, landing_dir)
        .plain_files()
        .having(
            report_type="MARKET_NOTICE",
            report_subtype=["MARKETNOTICETYPE", "MARKETNOTICEDATA"],
            report_version=1,
        )
    )
    lineage_cols = ["path", "line_no", "report_subtype"]
    text_expr = "IF(report_subtype = 'MARKETNOTICETYPE', DESCRIPTION, REASON)"
    return (
        flatten(notices, ["TYPEID", "DESCRIPTION", "REASON"], lineage_cols)
        .where("TYPEID = " + string_literal('"DESK TOOLS"'))
        .selectExpr(*lineage_cols, f"{text_expr} AS raw_text")
        .selectExpr("*", f"{as_text('raw_text')} AS plain_text")
    )


def list_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the distinct reports in plain and zipped files, with occurrence counts."""
    return inventory.summarize_reports(Landing(spark, landing_dir).all_files())


def file_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List every plain and zipped file with its size and header values."""
    files_df = Landing(spark, landing_dir).all_files().files()
    return files_df.selectExpr("path", "is_zip", "size_bytes", *HEADER_COLUMNS)


def section_index(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List every section of the plain files with its location, columns and row count."""
    return (
        Landing(spark, landing_dir)
        .plain_files()
        .counted_sections()
        .selectExpr(
            "path",
            "section_line AS line_no",
            "section_no",
            "report_id",
            "publish_datetime",
            *REPORT_KEY,
            "column_headers",
            "n_rows",
        )
    )


def data_rows_with_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return every data row of the plain files with its section metadata and source location."""
    metadata_cols = ["publish_datetime", *REPORT_KEY]
    rows_df = inventory.get_numbered_rows(
        Landing(spark, landing_dir).plain_files(), *metadata_cols
    )
    return rows_df.selectExpr("path", "line_no", "row_no", *metadata_cols, "datarow")


def explode_stored_chunks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Explode the stored chunks of all reports into long format, with one row per cell."""
    return explode_cells(
        Landing(spark, landing_dir).stored_chunks(), "report_subtype"
    ).selectExpr(
        "section_line AS chunk_id",
        "CAST(line_no AS INT) AS row_no",
        "column_no",
        "report_subtype",
        "column_name",
        "raw_value",
    )


def chunks_after_report_filter(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the extents of small chunks built after filtering to the two largest reports."""
    files = Landing(spark, landing_dir).plain_files()
    largest_reports = files.having(report_subtype=["UNIT_SOLUTION", "BIDPEROFFER"])
    return chunk_extents(
        largest_reports, ChunkLimits(max_rows=100, min_split_size=20_000)
    ).selectExpr(
        "path",
        "first_line_no",
        "last_line_no",
        "report_subtype",
        "report_version",
        "n_rows",
    )


def report_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the first ten rows of every report in the plain files, in deterministic order."""
    return inventory.preview(Landing(spark, landing_dir).plain_files()).selectExpr(
        *REPORT_KEY, "row_no", "path", "line_no", "column_headers", "datarow"
    )


def rows_per_partition(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the rows in each partition of the largest report."""
    return inventory.count_rows_per_partition(
        get_report_unit_solution(spark, landing_dir)
    )


def glob_file_listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the plain and zipped files matching each of ``WATCHED_PATTERNS``, with row counts."""
    matches_df = inventory.match_files_by_pattern(
        Landing(spark, landing_dir).all_files(), *WATCHED_PATTERNS
    )
    return matches_df.selectExpr(
        "pattern", "path", f"{is_archive('path')} AS is_zip", "n_rows"
    )


def filter_header_equals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the plain files matching each of ``HEADER_FILTERS``, with row counts."""
    files = Landing(spark, landing_dir).plain_files()
    matches_df = inventory.match_files_by_filter(files, HEADER_FILTERS, "filter_name")
    return matches_df.selectExpr("filter_name", "path", "n_rows")


def filter_publish_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the plain files published before, at and after the quarter start, with row counts."""
    predicates = {
        name: f"publish_datetime {op} {QUARTER_START}"
        for name, op in COMPARISONS.items()
    }
    matches_df = inventory.match_files_by_filter(
        Landing(spark, landing_dir).plain_files(), predicates, "comparison"
    )
    return matches_df.selectExpr("comparison", "path", "publish_datetime", "n_rows")


def filter_header_in_lists(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return rows from archives whose headers match IN lists of feeds, senders and recipients."""
    archives = Landing(spark, landing_dir).archives()
    filtered_source = archives.having(
        system=["GRID.LIVE", "GRID.STANDBY"],
        report_id=[
            "DAY_OFFERS",
            "TRADING_RESULTS",
            "TRADING_REVISION",
            "UNIT_ARCHIVE",
            "UNIT_REGISTER",
        ],
        report_from=["OPERATOR", "SETTLEMENTS"],
        report_to=["OPEN", "DESK1", "DESK3"],
        id2=["", "REVISED"],
    )
    metadata_cols = ["report_id", "report_to", "report_subtype"]
    return filtered_source.rows(*metadata_cols).selectExpr(
        "path", "line_no", *metadata_cols, "datarow"
    )


def filter_report_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the sections and rows of version 2 day offers in each archive containing them."""
    archives = Landing(spark, landing_dir).archives()
    offers = archives.having(
        report_type="OFFER", report_subtype="BIDDAYOFFER", report_version=2
    )
    return (
        offers.counted_sections()
        .groupBy("path", *REPORT_KEY)
        .agg(*named(n_sections="count(*)", n_rows="sum(n_rows)"))
    )


def filter_report_in_lists(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return rows from plain files, filtered by IN lists on report type, subtype and version."""
    files = Landing(spark, landing_dir).plain_files()
    filtered_source = files.having(
        report_type=["TRADING", "OFFER", "AUCTION", "TRADINGX"],
        report_subtype=["PRICE", "UNIT_SOLUTION", "BIDDAYOFFER", "ROUNDS", "NOTES"],
        report_version=[1, 3],
    )
    return filtered_source.rows(*REPORT_KEY).selectExpr(
        "path", "line_no", *REPORT_KEY, "datarow"
    )


def filter_residual_predicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List stored live chunks addressed to desk 1, missing ``id3`` or containing ``ROOFTOPMW``."""
    metadata_cols = [
        "chunk_id",
        "original_filename",
        "system",
        "report_to",
        "id3",
        "report_subtype",
    ]
    return (
        Landing(spark, landing_dir)
        .table("report_chunks")
        .where(
            "startswith(report_to, 'DESK1') OR id3 IS NULL"
            " OR array_contains(column_headers, 'ROOFTOPMW')"
        )
        .where("system != 'GRID.STANDBY' AND size(data) > 0")
        .selectExpr(*metadata_cols, "CAST(size(data) AS BIGINT) AS n_rows")
    )


def report_schema_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Catalog every report column in plain and zipped files, with positions and publish times."""
    return schemas.build_schema_catalog(Landing(spark, landing_dir).all_files())


def report_schema_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the columns added or removed by each new report version in the plain files."""
    return schemas.find_schema_changes(Landing(spark, landing_dir).plain_files())
