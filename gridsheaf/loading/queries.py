"""Predefined load jobs. Each takes a Spark session and the folder of a landing area.

Each job writes under ``target``, or to a scratch folder if none is given, and returns a result
read back from that output.
"""

from pyspark.sql import DataFrame, SparkSession

from gridsheaf.loading import conversion, screening
from gridsheaf.loading.registrations import merge_snapshots
from gridsheaf.loading.tables import Table
from gridsheaf.loading.unit_output import KEY_COLUMNS, VALUE_COLUMNS, UnitOutputTable
from gridsheaf.market.register import REGISTRATION_DETAILS
from gridsheaf.plans.scratch import create_scratch_dir
from gridsheaf.reports.flatten import conform_to_layout, get_report
from gridsheaf.reports.model import PRICE, current_rows
from gridsheaf.sources.landing import Landing
from gridsheaf.sources.rows import RowSource

NOTICE_LAYOUT = (
    "NOTICEID EFFECTIVEDATE TYPEID REGIONID LASTCHANGED REASON REFERSTO".split()
)


def quarantine_bad_lines(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load valid rows from the uncompressed files and return the quarantined lines."""
    target = target or create_scratch_dir(spark, "screened-lines")
    return screening.validate_and_load_lines(
        Landing(spark, folder).plain_files(), target
    ).set_aside


def load_complete_files(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load only files that match their footer; return loaded and quarantined counts per report."""
    target = target or create_scratch_dir(spark, "screened-files")
    source = Landing(spark, folder).all_files().reusable()
    return screening.summarise_validated_files(
        source, screening.validate_and_load_files(source, target)
    )


def prices_from_loaded_rows(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load price rows from complete archives and derive current prices from the loaded table."""
    target = target or create_scratch_dir(spark, "price-rows")
    archives = Landing(spark, folder).archives().where(PRICE.is_section)
    row_source = RowSource(screening.validate_and_load_files(archives, target).accepted)
    return current_rows(row_source, PRICE, "rrp").selectExpr(
        "regionid", "settlementdate", "rrp", "lastchanged", "path AS source_path"
    )


def store_scanned_chunks(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write uncompressed and zipped files to one chunk table and return counts per report."""
    table = Table(spark, f"{target or create_scratch_dir(spark, 'scan')}/chunks")
    conversion.store_chunks(Landing(spark, folder).all_files(), table)
    return conversion.summarise_stored_chunks(table.read())


def convert_reports_to_tables(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each report in the uncompressed files to its own table; return counts per file."""
    target = target or create_scratch_dir(spark, "report-tables")
    tables = conversion.convert_reports(Landing(spark, folder).plain_files(), target)
    return conversion.summarise_converted_tables(spark, tables)


def export_report_csv(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the market notices as standard CSV, for tools that cannot read multi-report files."""
    target = target or create_scratch_dir(spark, "export")
    source = Landing(spark, folder).plain_files()
    notices_df = get_report(
        source, "MARKET_NOTICE", "MARKETNOTICEDATA", 1, missing_ok=True
    )
    return conversion.export_csv(
        conform_to_layout(notices_df, NOTICE_LAYOUT), f"{target}/notices"
    )


def load_unit_solution_typed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build the typed unit output table, one row per unit and interval, from uncompressed files."""
    target = target or create_scratch_dir(spark, "unit-load")
    output = UnitOutputTable(spark, f"{target}/unit_output")
    output.load(
        Landing(spark, folder).plain_files(),
        Table(spark, f"{target}/rejected_unit_rows"),
    )
    return output.read().selectExpr(
        *KEY_COLUMNS, "trading_day", *VALUE_COLUMNS, "source_path"
    )


def upsert_unit_solution(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert new and revised unit rows from uncompressed files into a copy of the stored table."""
    landing = Landing(spark, folder)
    output = _create_working_copy(spark, landing, target)
    output.upsert(landing.plain_files())
    action_expr = f"IF({output.table.is_last_written()}, action, 'kept') AS action"
    return output.read().selectExpr(*KEY_COLUMNS, *VALUE_COLUMNS, action_expr)


def backfill_archive_days(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite the days covered by the final archive in a copy of the stored table."""
    landing = Landing(spark, folder)
    output = _create_working_copy(spark, landing, target)
    output.backfill(landing.archives().having(report_id="UNIT_ARCHIVE"))
    origin_expr = f"IF({output.table.is_last_written()}, 'archive', 'store') AS origin"
    return output.read().selectExpr(
        *KEY_COLUMNS, *VALUE_COLUMNS, "trading_day", origin_expr
    )


def merge_registration_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge registration snapshots from the uncompressed files into a non-overlapping history."""
    history = Table(
        spark, f"{target or create_scratch_dir(spark, 'register')}/registration_history"
    )
    merge_snapshots(Landing(spark, folder).plain_files(), history)
    return history.read().select(
        "duid", "valid_from", "valid_to", "link", *REGISTRATION_DETAILS
    )


def _create_working_copy(
    spark: SparkSession, landing: Landing, target: str | None
) -> UnitOutputTable:
    output = UnitOutputTable(
        spark, f"{target or create_scratch_dir(spark, 'unit-merge')}/unit_output"
    )
    if not output.table.exists():
        output.adopt(landing.table("unit_solution_store"))
    return output
