"""Reference implementations of the archive jobs, run per delivery and snapshot without Spark.

Each public method of ``Replay`` returns the expected rows for the query of the same name.
"""

import io
import re
import zipfile
import zlib
from collections import defaultdict
from datetime import date
from functools import cached_property
from hashlib import sha256
from itertools import groupby

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from kerbside.gtfs import DAYS, MODEL_COLUMNS, REQUIRED_MEMBERS
from tests.support.compare import DEFINITIONS

_FIELD_PATTERN = re.compile(r' *(?:"((?:[^"]|"")*)"?)?([^,\n]*?)(,|\r?\n|\Z)')
_CONNECTION = duckdb.connect(config={"threads": 1})
_RESULT_CACHE = {}


def parse_csv(content: bytes) -> tuple[list, list, list]:
    """Parse CSV bytes into the header, accepted records and rejected records."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = ""
    records, fields = [], []
    for match in _FIELD_PATTERN.finditer(text):
        quoted, unquoted, terminator = match.groups()
        fields.append((quoted or "").replace('""', '"') + unquoted)
        if terminator != ",":
            if fields != [""] or quoted is not None:
                records.append(fields)
            fields = []
    header = [name.strip() for name in records.pop(0)] if records else []
    n_columns = len(header)
    accepted = [
        (record + [""] * n_columns)[:n_columns]
        for record in records
        if len(record) <= n_columns
    ]
    return header, accepted, [record for record in records if len(record) > n_columns]


def inspect(payload: bytes | None) -> tuple:
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
    except zipfile.BadZipFile:
        return "not_zip", None, None, None
    names = set(archive.namelist())
    for entry in archive.infolist():
        try:
            archive.read(entry)
        except (zipfile.BadZipFile, zlib.error, EOFError):
            return "corrupt", entry.filename, None, len(names)
    missing = ",".join(name for name in REQUIRED_MEMBERS if name not in names)
    return "missing_members" if missing else "ok", None, missing or None, len(names)


def parse_iso_date(text: str) -> date | None:
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


class Snapshot:
    def __init__(self, delivery: dict):
        self.delivery = delivery
        self.dt = parse_iso_date(delivery["dt"])
        archive = zipfile.ZipFile(io.BytesIO(delivery["payload"]))
        names = [name for name in archive.namelist() if name.endswith(".txt")]
        self.files = {name[:-4]: archive.read(name) for name in names}
        self.tables = {name: parse_csv(content) for name, content in self.files.items()}

    def rows(self, table: str, *columns: str) -> list[tuple]:
        header, records, _ = self.tables[table]
        row_dicts = (dict(zip(header, record)) for record in records)
        return [tuple(record.get(name, "") for name in columns) for record in row_dicts]

    def sql(self, definition: str, **overrides: list[tuple]) -> list[tuple]:
        if (key := (definition, self.delivery["payload"])) not in _RESULT_CACHE:
            _RESULT_CACHE[key] = self._answer(definition, overrides)
        return _RESULT_CACHE[key]

    def _answer(
        self, definition: str, overrides: dict[str, list[tuple]]
    ) -> list[tuple]:
        for table, columns in MODEL_COLUMNS.items():
            rows = overrides.get(table, self.rows(table, *columns))
            schema = pa.schema(dict.fromkeys(columns, pa.string()))
            row_dicts = [dict(zip(columns, row)) for row in rows]
            _CONNECTION.register(table, pa.Table.from_pylist(row_dicts, schema))
        return _CONNECTION.sql(DEFINITIONS[definition]).fetchall()

    @cached_property
    def builds(self) -> bool:
        if any(
            set(columns) - set(self.tables[name][0])
            for name, columns in MODEL_COLUMNS.items()
        ):
            return False
        in_scope_routes = {
            row[0]
            for row in self.rows("routes", "route_id", "agency_id")
            if row[1] == "AG0"
        }
        active_services = {
            row[0]
            for row in self.rows("calendar", "service_id", *DAYS)
            if "1" in row[1:]
        }
        trips = self.rows("trips", "trip_id", "route_id", "service_id")
        fact_trips = {
            trip
            for trip, route, service in trips
            if route in in_scope_routes and service in active_services
        }
        stop_times_to_check = [
            row if row[0] in fact_trips else (*row[:2], None, None, row[4])
            for row in self.rows("stop_times", *MODEL_COLUMNS["stop_times"])
        ]
        return all(
            row[0] != "AG0"
            for row in self.sql("check_conversions", stop_times=stop_times_to_check)
        )

    @cached_property
    def measures(self) -> dict[tuple, tuple]:
        return {row[:2]: row[2:] for row in self.sql("stop_measures")}

    def trips(self) -> dict[str, tuple]:
        visits = defaultdict(set)
        columns = (
            "trip_id",
            "stop_sequence",
            "stop_id",
            "arrival_time",
            "departure_time",
        )
        for row in self.rows("stop_times", *columns):
            visits[row[0]].add(row[1:])
        trip_rows = sorted(
            self.rows("trips", "trip_id", "route_id", "service_id"), reverse=True
        )
        return {
            trip: (
                {visit[:2] for visit in visits[trip]},
                visits[trip],
                (route, service),
            )
            for trip, route, service in trip_rows
        }

    def routes(self) -> dict[str, tuple]:
        route_attributes = (
            (route, (agency, short_name.strip(" "), long_name.strip(" "), *rest))
            for route, agency, short_name, long_name, *rest in self.rows(
                "routes", *MODEL_COLUMNS["routes"]
            )
        )
        return dict(sorted(route_attributes, reverse=True))
