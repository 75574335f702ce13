"""Generate a small landing area with frequent data quality issues of every kind.

The market data, notices and defects are all synthetic and generated from a random seed.
"""

import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from gridsheaf.reports import model
from gridsheaf.sources.landing import TABLE_SCHEMAS
from tests.support import by_hand
from tests.support.files import (
    archive,
    make_arrow_table,
    encode_lines,
    make_zip_archive,
)

# Number of Parquet files per table, so that a stream can read one file per micro-batch.
N_PARTS = 3

_DAYS = [datetime(2025, 3, 30) + timedelta(days=offset) for offset in range(3)]
_HALF_HOUR = timedelta(minutes=30)
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_UNITS = ["COAL1", "coal1", "GAS 2", "SUN'3", "WIND4", "Ａ", "\U0001f50b"]
_REGIONS = ["NORTH", "SOUTH", "ALL"]
_OWNERS = ["BIG", "BIG", "SMALL", "SHARED", "UNKNOWN", None]
_STATIONS = ["HILL", "BAY", "SHARED", "LAKE", "MOOR", None, None]
_NOTICE_TYPES = ["DESK TOOLS", "desk tools", "OUTAGE", "PRICES, HIGH"]
_FREE_TEXT = [
    'said "stop", twice',
    " padded ",
    "pump trip",
    "Pump trip",
    "é\\n ü",
    '"',
    None,
]
_BAD_VALUES = [
    *[
        "",
        '""',
        " 5",
        "5 ",
        "1e3",
        '"1,000"',
        "+4",
        ".5",
        "5.",
        "NaN",
        "-0",
        "007",
        '"12"',
        "٣",
    ],
    *[
        '"2025/02/29 00:00:00"',
        '"2025/04/01 24:00:00"',
        '"2025/4/1 00:00:00"',
        'a"b,c"d',
    ],
    *[
        "2025/03/31 12:00:00",
        '"2024/02/29 00:00:00"',
        '"2025/03/31 12:10:07"',
        '"""7"""',
    ],
]
_MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "<html>",
    "d,lower",
    " D,indented",
    "D",
    "D,",
    'D,A,B,1,"open',
]
_MALFORMED_LINES += ['I,A,B,1,"open', 'C,"open', "D,OTHER,LABEL,9,x,y"]

Row = dict[str, object]


def write_messy_landing(folder: Path, seed: int) -> str:
    """Generate dirty market data from a seed and write it as landing tables."""
    return write_landing(folder, _MarketDataGenerator(seed).tables())


def write_landing(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write a landing area with the given rows. Omitted tables are written empty."""
    for table_name, schema in TABLE_SCHEMAS.items():
        (folder / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(N_PARTS):
            rows = tables.get(table_name, [])[part::N_PARTS]
            pq.write_table(
                make_arrow_table(rows, schema),
                folder / f"{table_name}.parquet/{part}.parquet",
            )
    return str(folder)


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[str, list]:
        csv_files, zip_files, chunk_files = (
            dict(self._files()),
            dict(self._files()),
            dict(self._files()),
        )
        for name in self._random.sample(sorted(csv_files), 3):
            csv_files[f"daily/resent/{Path(name).name} [copy+1]"] = zip_files[name] = (
                csv_files[name]
            )
            csv_files[f"{Path(name).name} reversed"] = csv_files[name][::-1]
        csv_files = {f"{name}.CSV": lines for name, lines in csv_files.items()}
        archives = dict(self._archives(zip_files))
        tables = {
            "report_lines": list(self._numbered(csv_files)),
            "report_zips": list(archives.items()),
            "report_chunks": list(self._chunks(chunk_files)),
            "file_arrivals": list(
                self._arrivals([*csv_files, *archives, "lost/x.CSV", "lost.zip"])
            ),
            "unit_solution_store": list(self._stored_units()),
            "model_columns": list(self._model_columns()),
        }
        for rows in tables.values():
            self._random.shuffle(rows)
        tables["bulk_lines"] = [
            (f"_{path}.gz", *line) for path, *line in tables["report_lines"]
        ]
        tables["bulk_zips"] = [
            (f".{path}", content) for path, content in archives.items()
        ]
        return tables

    def _rarely(self, probability: float) -> bool:
        return self._random.random() < probability

    def _files(self) -> Iterator[tuple[str, list[str]]]:
        for day in _DAYS:
            feeds = {
                "daily/DESK1_UNIT_DAILY": [
                    self._units(day, 2),
                    self._units(day, 3, share=0.2),
                ],
                "archive/OPEN_UNIT_ARCHIVE": (
                    [self._units(day, 2, 0.5)] if day < _DAYS[2] else []
                ),
                "revised/OPEN_UNIT_REVISION": [
                    self._units(day, "v2", 0.1),
                    self._sundry(),
                ],
                "daily/OPEN_TRADING_RESULTS": [self._demand(day), self._prices(day, 2)],
                "revised/DESK2_TRADING_REVISION": [
                    self._prices(day, "03", share=0.3),
                    self._demand(day, share=0.2),
                    self._prices(day, 2, share=0.3),
                    self._prices(day, "", share=0.1),
                ],
                "daily/DESK3_DAY_OFFERS": list(self._offers(day)),
                "register/OPEN_UNIT_REGISTER": [self._register()],
                "notices/OPEN_NOTICES": [self._notices(day), self._notice_types()],
                "daily/OPEN_SUNDRY": [self._sundry() for _ in range(4)],
            }
            for feed, sections in feeds.items():
                body = [line for section in sections for line in section]
                yield f"{feed}_{day:%Y%m%d}_1", self._wrapped(feed, day, body)
        yield "daily/error_page", ["<html>", "  Not found, sorry", "</html>"]
        yield "daily/only_header", ["C,GRID.LIVE,SHORT"]

    def _wrapped(self, feed: str, day: datetime, body: list[str]) -> list[str]:
        report_to, _, report_id = Path(feed).name.partition("_")
        publish_date = self._pick(
            [f"{day + timedelta(days=1):%Y/%m/%d}"] * 7 + ["2025/13/01"]
        )
        header = [
            "C",
            self._pick(["GRID.LIVE", "GRID.LIVE", "GRID.STANDBY"]),
            report_id,
            self._pick(["OPERATOR", "SETTLEMENTS"]),
            report_to,
            publish_date,
            self._pick(["00:00:00", "04:10:59"]),
            self._pick(
                ["0000000000000001,,0000000020250401", "1,REVISED,3", "2,,", '"3",,4']
            ),
        ]
        leading_lines = self._pick(
            [[]] * 12 + [["junk"], ['D,"open'], ["D,ORPHAN,ROW,1,x"]]
        )
        lines = [
            *leading_lines,
            *([] if self._rarely(0.05) else [",".join(header)]),
            *body,
        ]
        line_count = self._pick(
            [len(lines) + 1] * 8 + [len(lines), len(lines) + 9, "many", ""]
        )
        trailing_lines = self._pick(
            [[]] * 9 + [[""], [*body[:5], 'C,"END OF REPORT",7']]
        )
        return [
            *lines,
            *(
                []
                if self._rarely(0.1)
                else [f'C,"END OF REPORT",{line_count}', *trailing_lines]
            ),
        ]

    def _section(
        self, report: model.ReportModel, version: object, rows: Iterable[Row]
    ) -> list[str]:
        columns = sorted(report.value_types)
        self._random.shuffle(columns)
        if self._rarely(0.3):
            columns.remove(
                self._pick([name for name in columns if name not in report.key])
            )
        if self._rarely(0.2):
            columns.append(self._pick(columns))
        label = f"{report.report_type},{report.report_subtype},{version}"
        lines = [f"I,{label},{','.join(columns).upper()}"]
        for row in rows:
            row = {"lastchanged": self._pick([*_DAYS, None]), **row}
            values = [self._written(row.get(name)) for name in columns]
            values = self._pick(
                [values] * 60 + [values[:-2], [*values, "x"], [*values, "", ""]]
            )
            line = f"D,{'WRONG,LABEL,1' if self._rarely(0.01) else label},{','.join(values)}"
            lines += [line] * self._pick([1] * 30 + [2])
            lines += [self._pick(_MALFORMED_LINES)] * self._rarely(0.02)
        return lines

    def _written(self, value: object) -> str:
        if self._rarely(0.02):
            return self._pick(_BAD_VALUES)
        if isinstance(value, datetime):
            return f'"{value:%Y/%m/%d %H:%M:%S}"'
        text = "" if value is None else str(value)
        needs_quotes = any(char in text for char in ',"')
        should_quote = needs_quotes or self._rarely(0.5 if " " in text else 0.03)
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def _intervals(
        self, day: datetime, ids: list[str], share: float
    ) -> Iterator[tuple]:
        timestamps = [day + period * _HALF_HOUR for period in range(1, 49)]
        return (
            (ts, entity_id)
            for ts in timestamps
            for entity_id in ids
            if self._rarely(share)
        )

    def _units(self, day: datetime, version: object, share: float = 0.9) -> list[str]:
        rows = (
            {
                "settlementdate": ts,
                "duid": unit,
                "initialmw": self._pick([0, 12.5]),
                "totalcleared": self._pick([0, 0, 10, 10.25, 40, 99.5, -10]),
                "availability": self._pick([0, 0, 0, 100, 50.5]),
                "rampuprate": self._pick([20, 60, 200]),
                "rampdownrate": self._pick([20, 80, None]),
            }
            for ts, unit in self._intervals(day, _UNITS, share)
        )
        return self._section(model.UNIT_SOLUTION, version, rows)

    def _prices(self, day: datetime, version: object, share: float = 0.95) -> list[str]:
        prices = [-20.5, 0, 45, "45.00", 299.99, 300, 300, 1200.5, 1200.5, None]
        rows = (
            {"settlementdate": ts, "regionid": region, "rrp": self._pick(prices)}
            for ts, region in self._intervals(day, _REGIONS, share)
        )
        return self._section(model.PRICE, version, rows)

    def _demand(self, day: datetime, share: float = 0.95) -> list[str]:
        rows = (
            {
                "settlementdate": ts,
                "regionid": region,
                "totaldemand": self._pick([-5, 0, 20, 40, 40, 75.5, 5000, None]),
                "dispatchablegeneration": self._pick([0, 10, 11, 41, None]),
            }
            for ts, region in self._intervals(day, _REGIONS, share)
        )
        return self._section(model.REGION_SUMMARY, 4, rows)

    def _offers(self, day: datetime) -> Iterator[list[str]]:
        day_offers, period_offers = [], []
        for unit, start in [
            *((unit, day) for unit in _UNITS),
            (_UNITS[0], day + _HALF_HOUR),
        ]:
            for version in range(1, self._pick([2, 3, 4])):
                key = {"duid": unit, "settlementdate": start, "versionno": version}
                prices = {
                    f"priceband{band}": self._pick([-9, 0, 30, 85.5])
                    for band in model.BANDS
                }
                metadata = {
                    "participantid": self._pick(_OWNERS),
                    "rebidexplanation": self._pick(_FREE_TEXT),
                }
                day_offers += [key | prices | metadata] * (not self._rarely(0.1))
                for period in [] if self._rarely(0.15) else [0, 1, 2, 2, 3, 47, 48, 49]:
                    volumes = [0, 0, 0, 20, 15.5, -1, None]
                    band_volumes = {
                        f"bandavail{band}": self._pick(volumes) for band in model.BANDS
                    }
                    period_offers.append(key | band_volumes | {"periodid": period})
        yield self._section(model.DAY_OFFER, 1, day_offers[:3])
        yield self._section(model.PERIOD_OFFER, 1, period_offers)
        yield self._section(model.DAY_OFFER, 2, [])
        yield self._section(model.DAY_OFFER, 2, day_offers[2:])

    def _register(self) -> list[str]:
        start_dates = [
            _DAYS[0] + timedelta(hours=hours) for hours in (-900, 0, 12, 24, 50)
        ]
        rows = (
            {
                "duid": unit,
                "start_date": self._pick(start_dates),
                "end_date": self._pick(
                    [*start_dates, None, None, datetime(2999, 12, 31)]
                ),
                "dispatchtype": self._pick(["GENERATOR"] * 4 + ["LOAD", None]),
                "regionid": self._pick([*_REGIONS, "NORTH", "NORTH", None]),
                "stationid": self._pick(_STATIONS) if unit in _UNITS else None,
                "participantid": self._pick(
                    _OWNERS if unit in _UNITS else [None, "LONE", "HILL"]
                ),
                "transmissionlossfactor": self._pick([0.5, 1.25, None]),
            }
            for unit in [*_UNITS[1:], *_UNITS[:3], "IDLE1", "IDLE2", "IDLE3"]
        )
        return self._section(model.REGISTRATION, 4, rows)

    def _notices(self, day: datetime) -> list[str]:
        rows = (
            {
                "noticeid": notice_id,
                "effectivedate": self._pick(
                    [day + timedelta(minutes=15 * notice_id)] * 5 + [None]
                ),
                "typeid": self._pick([*_NOTICE_TYPES, "UNLISTED"]),
                "regionid": self._pick([*_REGIONS, None]),
                "reason": self._pick(_FREE_TEXT),
                "refersto": self._pick(
                    [notice_id - 1] * 6 + [notice_id, notice_id + 2, 3, None]
                ),
            }
            for notice_id in self._random.sample(range(-5, 60), 30)
        )
        return self._section(model.NOTICE, 1, rows)

    def _notice_types(self) -> list[str]:
        rows = (
            {"typeid": name, "description": self._pick(_FREE_TEXT)}
            for name in _NOTICE_TYPES
        )
        return self._section(model.NOTICE_TYPE, 1, rows)

    def _sundry(self) -> list[str]:
        label = self._pick(
            [
                "AUCTION,ROUNDS,03",
                "AUCTION,ROUNDS,1",
                "AUCTION,ROUNDS,7",
                "LOSSES,,1",
                ",,1",
            ]
            + [
                "METER,NOTES,v2",
                "meter,notes,1",
                "METER,NOTES,1",
                '"A,B",../x`y*,2',
                "A_B,C,1",
            ]
            + ["A,B_C,1", "ONLY_TYPE"]
        )
        names = [
            "ID",
            "id",
            "NOTE",
            "NOTE",
            "datarow",
            "path",
            "line_no",
            "source_path",
            "A.B",
            "",
        ]
        names += ["READ BY", "`", '"x,y"', "it's", "${x}", "a\\b", "_positions"]
        columns = (
            []
            if label == "ONLY_TYPE"
            else self._random.sample(names, self._pick([0, 3, 9]))
        )
        rows = (
            [
                self._pick(_BAD_VALUES)
                for _ in range(len(columns) + self._pick([-1, 0, 0, 1]))
            ]
            for _ in range(self._pick([0, 2, 12]))
        )
        return [
            ",".join(["I", label, *columns]),
            *(",".join(["D", label, *row]) for row in rows),
        ]

    def _numbered(self, files: dict[str, list[str]]) -> Iterator[tuple]:
        for path, lines in files.items():
            start, step = self._pick(
                [(1, 1), (1, 1), (4090, 1), (-50, 3), (10**12, 1000)]
            )
            yield from (
                (path, start + step * index, line) for index, line in enumerate(lines)
            )

    def _archives(self, files: dict[str, list[str]]) -> Iterator[tuple[str, bytes]]:
        for name, lines in files.items():
            yield f"{name}.zip", make_zip_archive(
                f"{name}.zip", lines, self._pick(["\r\n", "\n", "\r"])
            )
        content = encode_lines(files["daily/OPEN_TRADING_RESULTS_20250331_1"])
        valid_zip = archive(("corrupt.CSV", content))
        yield from {
            "daily/not_a_zip.zip": b"<html>Try again later</html>",
            "daily/cut_off.zip": archive(("cut_off.CSV", content))[:-40],
            "daily/corrupt.zip": valid_zip[:900] + bytes(20) + valid_zip[920:],
            "daily/misnamed.zip": archive(
                ("misnamed.csv", content), ("in/misnamed.CSV", content)
            ),
            "daily/hollow.zip": archive(("hollow.CSV", b"")),
            "daily/extra.zip": archive(
                ("docs/", b""), ("extra.CSV", content[:-2] + b"\xff")
            ),
            "daily/piped.zip": archive(("piped.CSV", content), sized=False),
        }.items()

    def _chunks(self, files: dict[str, list[str]]) -> Iterator[tuple]:
        chunk_id = 0
        for name, lines in [*files.items(), *list(files.items())[3:6]]:
            for rows in by_hand.chunks(
                list(by_hand.parse_data_rows(lines)), max_rows=40
            ):
                chunk_id += self._pick([1, 5])
                data = self._with_holes([self._with_holes(row.datarow) for row in rows])
                yield (
                    chunk_id,
                    f"{name}.CSV",
                    self._pick(["GRID.LIVE", "GRID.STANDBY", None]),
                    rows[0].report_id,
                    "OPERATOR",
                    self._pick(["DESK1", "DESK12", "OPEN", None]),
                    self._pick([_DAYS[0], None]),
                    *["1", "", self._pick(["3", "3", None])],
                    *[
                        rows[0].report_type,
                        rows[0].report_subtype,
                        rows[0].report_version,
                    ],
                    self._with_holes(rows[0].column_headers),
                    [] if self._rarely(0.05) else data,
                )

    def _with_holes(self, values: list) -> list:
        return [None if self._rarely(0.01) else value for value in values]

    def _arrivals(self, paths: list[str]) -> Iterator[tuple]:
        delays = [
            0,
            0,
            1,
            900,
            900.000001,
            -900,
            -0.5,
            1800,
            3600,
            3600.25,
            18659,
            86000,
        ]
        for arrival_id in range(2 * len(paths)):
            arrived_at = self._pick(_DAYS[1:]) + timedelta(seconds=self._pick(delays))
            event = (
                arrival_id,
                self._pick(paths),
                None if self._rarely(0.1) else arrived_at,
            )
            yield from [event] * self._pick([1, 1, 1, 3])

    def _stored_units(self) -> Iterator[tuple]:
        for day in [_DAYS[0] - timedelta(days=1), *_DAYS[1:]]:
            for ts, unit in self._intervals(day, [*_UNITS, "GONE"], share=0.3):
                yield unit, ts, 1.0, self._pick([2.0, None]), 3.0, self._pick(
                    [*_DAYS, None]
                )

    def _model_columns(self) -> Iterator[tuple]:
        for report in (
            model.UNIT_SOLUTION,
            model.PRICE,
            model.PERIOD_OFFER,
            model.NOTICE,
        ):
            report_family = report.report_type, report.report_subtype
            for name, value_type in report.value_types.items():
                # Omit the newest column to mimic a published model that lags behind the data.
                if name != "energy_storage":
                    yield *report_family, name.upper(), value_type, name in report.key
        yield "TRADING", "PRICE", "COMMENT", "unheard of", False
        yield "AUCTION", "ROUNDS", "ID", "unheard of", True
        yield "METER", "NOTES", "NOTE", "time", False
        yield "NEVER", "SEEN", "ID", "text", True
