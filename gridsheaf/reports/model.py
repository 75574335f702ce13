"""Typed tables for the main market reports, deduplicated to the latest revision per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridsheaf.functions.values import CONVERSIONS
from gridsheaf.operators.ordered import last_row_high_cardinality
from gridsheaf.plans.projections import select_with_pushdown_barrier
from gridsheaf.reports.flatten import resolve_columns_by_name
from gridsheaf.sources.base import ROW_LOCATION, ReportSource

# Publishers resend and revise rows. Deduplication keeps the last row per key in this order.
REVISION_ORDER = ("lastchanged", *ROW_LOCATION)
BANDS = range(1, 11)


@dataclass(frozen=True)
class ReportModel:
    """The primary key and column types of a report, across all its versions."""

    report_type: str
    report_subtype: str
    key: tuple[str, ...]
    value_types: Mapping[str, str]

    @property
    def has_key(self) -> str:
        """SQL predicate matching typed rows whose key columns are all non-null."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.key)

    @property
    def is_section(self) -> str:
        """SQL predicate on the section columns that matches this report's sections."""
        return f"(report_type = '{self.report_type}' AND report_subtype = '{self.report_subtype}')"


def _build_model(report: str, key: str, **columns_by_type: str) -> ReportModel:
    types = {
        name: dtype
        for dtype, names in columns_by_type.items()
        for name in names.split()
    }
    return ReportModel(*report.split("/"), tuple(key.split()), types)


UNIT_SOLUTION = _build_model(
    "TRADING/UNIT_SOLUTION",
    key="duid settlementdate",
    time="settlementdate lastchanged",
    text="duid",
    integer="runno tradetype periodid semidispatchcap",
    number="initialmw totalcleared rampdownrate rampuprate lowerreg raisereg availability "
    "energy_storage",
)
PRICE = _build_model(
    "TRADING/PRICE",
    key="settlementdate regionid",
    time="settlementdate lastchanged",
    text="regionid price_status",
    integer="runno periodid invalidflag",
    number="rrp eep rop",
)
REGION_SUMMARY = _build_model(
    "TRADING/REGIONSUM",
    key="settlementdate regionid",
    time="settlementdate lastchanged",
    text="regionid",
    integer="runno periodid",
    number="totaldemand availablegeneration dispatchablegeneration netinterchange rooftopmw",
)
REGISTRATION = _build_model(
    "PARTICIPANT_REGISTRATION/DUDETAILSUMMARY",
    key="duid start_date",
    time="start_date end_date lastchanged",
    text="duid dispatchtype connectionpointid regionid stationid participantid starttype "
    "schedule_type",
    integer="is_aggregated",
    number="transmissionlossfactor distributionlossfactor minimum_energy_price "
    "maximum_energy_price min_ramp_rate_up min_ramp_rate_down max_ramp_rate_up max_ramp_rate_down",
)
DAY_OFFER = _build_model(
    "OFFER/BIDDAYOFFER",
    key="duid settlementdate versionno",
    time="settlementdate offerdate lastchanged",
    text="duid participantid rebidexplanation entrytype",
    integer="versionno",
    number=" ".join(f"priceband{band}" for band in BANDS),
)
PERIOD_OFFER = _build_model(
    "OFFER/BIDPEROFFER",
    key="duid settlementdate versionno periodid",
    time="settlementdate lastchanged",
    text="duid",
    integer="versionno periodid",
    number="maxavail " + " ".join(f"bandavail{band}" for band in BANDS),
)
NOTICE_TYPE = _build_model(
    "MARKET_NOTICE/MARKETNOTICETYPE",
    key="typeid",
    time="lastchanged",
    text="typeid description raisedby",
)
NOTICE = _build_model(
    "MARKET_NOTICE/MARKETNOTICEDATA",
    key="noticeid",
    time="effectivedate lastchanged",
    text="typeid regionid reason",
    integer="noticeid refersto",
)


def prepare_source(source: ReportSource, *models: ReportModel) -> ReportSource:
    """Filter the source to the given reports and decompress it once for reuse across them."""
    return source.where(" OR ".join(model.is_section for model in models)).reusable()


def read_typed_rows(
    source: ReportSource, model: ReportModel, *columns: str, raw: Sequence[str] = ()
) -> DataFrame:
    """Read every data row of a report with its location, ``datarow`` and typed values.

    The key, ``lastchanged`` and ``columns`` are cast to their types; invalid values become null.
    Columns in ``raw`` stay as raw strings, so a job can later cast only the ones it needs.
    """
    names = list(dict.fromkeys([*model.key, *columns, "lastchanged"]))
    sections = source.where(model.is_section)
    rows_df, raw_values = resolve_columns_by_name(
        sections, [name.upper() for name in [*names, *raw]]
    )
    # Projecting and casting in one step would generate code too large to JIT for wide reports.
    projected_df = select_with_pushdown_barrier(
        rows_df, [*ROW_LOCATION, "datarow"], **dict(zip([*names, *raw], raw_values))
    )
    cast_exprs = {name: CONVERSIONS[model.value_types[name]](name) for name in names}
    return select_with_pushdown_barrier(
        projected_df, [*ROW_LOCATION, "datarow", *raw], **cast_exprs
    )


def read_revisions(
    source: ReportSource, model: ReportModel, *columns: str, raw: Sequence[str] = ()
) -> DataFrame:
    """Read the typed rows with no null key columns, including superseded revisions."""
    return (
        read_typed_rows(source, model, *columns, raw=raw)
        .where(model.has_key)
        .drop("datarow")
    )


def get_latest_revisions(df: DataFrame, model: ReportModel) -> DataFrame:
    """Deduplicate by key, keeping the entire last row in revision order."""
    return last_row_high_cardinality(df, model.key, REVISION_ORDER, ROW_LOCATION)


def current_rows(source: ReportSource, model: ReportModel, *columns: str) -> DataFrame:
    """Read a report and return the latest typed row for each key."""
    return get_latest_revisions(read_revisions(source, model, *columns), model)
