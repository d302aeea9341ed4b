"""Synthetic archives and deliveries for tests, including deliberately corrupted ones."""

import io
import random
import warnings
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.feeds import COLUMNS, format_time, make_small_feed

DELIVERY_ARROW_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        "feed_id": pa.string(),
        "dt": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "forced": pa.bool_(),
        "source_host": pa.string(),
        "payload": pa.binary(),
    }
)


def to_csv_bytes(
    records: Iterable[Iterable[str]], delimiter: str = ",", newline: str = "\n"
) -> bytes:
    def quote_field(value: str) -> str:
        needs_quotes = value.startswith(" ") or any(char in value for char in ',"\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return "".join(
        delimiter.join(map(quote_field, record)) + newline for record in records
    ).encode()


def make_archive_members(tables: dict[str, list[tuple]]) -> dict[str, bytes]:
    return {
        f"{name}.txt": to_csv_bytes([COLUMNS[name], *rows])
        for name, rows in tables.items()
    }


def make_zip(
    members: dict[str, bytes], *extra_entries: tuple[str, bytes], compress: bool = True
) -> bytes:
    """Build a ZIP archive of the members, followed by extra entries that may duplicate their names."""
    buffer = io.BytesIO()
    method = zipfile.ZIP_DEFLATED if compress else zipfile.ZIP_STORED
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in (*members.items(), *extra_entries):
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def make_feed_archive(**overrides: list[tuple]) -> bytes:
    """Build a ZIP archive of the small feed, with optional table overrides."""
    return make_zip(make_archive_members(make_small_feed() | overrides))


def delivery(
    delivery_id: int, dt: str, payload, feed_id="F", forced=False, hour=None
) -> dict:
    offset = timedelta(hours=delivery_id if hour is None else hour)
    fetched_at = datetime(2026, 8, 1, tzinfo=UTC) + offset
    values = (delivery_id, feed_id, dt, fetched_at, forced, "feeds.example", payload)
    return dict(zip(DELIVERY_ARROW_SCHEMA.names, values))


def make_deliveries_df(spark: SparkSession, *deliveries: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(deliveries), DELIVERY_ARROW_SCHEMA)
    )


def write_deliveries(folder: Path, deliveries: list[dict]) -> str:
    """Append one Parquet part file to the delivery table in the folder."""
    table_path = folder / "feed_archives.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_path.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(deliveries, DELIVERY_ARROW_SCHEMA), table_path / file_name
    )
    return str(folder)


def make_fuzzed_deliveries(seed: int = 0) -> list[dict]:
    """Generate out-of-order, duplicate and invalid deliveries of evolving feeds with edge-case IDs."""
    rng = random.Random(seed)
    delivery_ids = iter(rng.sample(range(-500, 500), 1000))
    deliveries = []
    for feed_id in (
        "F1",
        "f1",
        "007",
        "7",
        "",
        "../ü/=%41 *",
        "x" * 300,
        "F2",
        "F3",
        "F4",
    ):
        tables, payload = make_small_feed(), None
        for day in sorted(rng.sample(range(1, 9), 6)):
            if payload is None or rng.random() < 0.85:
                _mutate_tables(tables, rng)
                payload = _make_messy_archive(tables, rng)
            redeliveries = [
                _make_invalid_archive(tables, rng),
                _make_messy_archive(make_small_feed(), rng),
                payload,
            ]
            for content in [
                payload,
                *rng.sample(redeliveries, rng.choice([0, 0, 1, 3])),
            ]:
                forced = rng.choice([None, False, False, True])
                hour = day * 11 + rng.randrange(3)
                dt = f"2026-08-0{day}"
                deliveries.append(
                    delivery(next(delivery_ids), dt, content, feed_id, forced, hour)
                )
    for dt in (
        "latest",
        "",
        "2026-8-3",
        "2026-02-30",
        "2026-08-09\n",
        "20260809",
        "0000-01-01",
    ):
        deliveries.append(
            delivery(next(delivery_ids), dt, make_feed_archive(), "F1", hour=5)
        )
    for _ in range(12):
        payload = _make_invalid_archive(make_small_feed(), rng)
        deliveries.append(
            delivery(next(delivery_ids), "2026-08-03", payload, "never good", hour=30)
        )
    rng.shuffle(deliveries)
    return deliveries


def _mutate_tables(tables: dict[str, list[tuple]], rng: random.Random) -> None:
    """Randomly reset tables and delete, update or duplicate rows, in place."""
    edits = {
        "routes": [(2, " 8 "), (3, 'The "new"\nline'), (1, "AG1"), (4, "0")],
        "trips": [(1, "R2"), (2, "ALL")],
        "stop_times": [(1, "B"), (2, format_time(rng.randrange(90_000))), (4, "07")],
        "stops": [(1, "\\N #1"), (2, "")],
    }
    for name, choices in edits.items():
        rows = tables[name] = (
            make_small_feed()[name] if rng.random() < 0.4 else tables[name]
        )
        for _ in range(rng.randrange(3) if rows else 0):
            row = (
                list(rows.pop(rng.randrange(len(rows))))
                if rows
                else list(make_small_feed()[name][0])
            )
            original = tuple(row)
            column_index, row[column_index] = rng.choice(choices)
            rows += rng.choice([[], [tuple(row)], [tuple(row), original]])


def _make_messy_archive(tables: dict[str, list[tuple]], rng: random.Random) -> bytes:
    """Build a valid archive with common publisher quirks, some of which fail the snapshot build."""
    members = {}
    for name, rows in tables.items():
        column_order = list(range(len(COLUMNS[name])))
        if rng.random() < 0.2:
            rng.shuffle(column_order)
        if rng.random() < 0.02:
            column_order.pop()
        header = [
            rng.choice(["{}", "{} ", "\t{}"]).format(COLUMNS[name][i])
            for i in column_order
        ]
        records = [
            [row[i] for i in column_order] for row in rng.sample(rows, len(rows))
        ]
        if records and rng.random() < 0.15:
            rng.choice(records)[rng.randrange(len(column_order))] = "oops"
        records += rng.choice([[], [], [], [["short"]], [["long"] * 12], [[""]]])
        csv_bytes = to_csv_bytes(
            [header, *records], rng.choice([",", ",  "]), rng.choice(["\n", "\r\n"])
        )
        prefix = rng.choice([b"", b"\xef\xbb\xbf", b"  \n"])
        members[f"{name}.txt"] = (
            prefix + csv_bytes + rng.choice([b"", b"\n   ", b'""\n', b"\t"])
        )
    if rng.random() < 0.04:
        members["stop_times.txt"] = rng.choice(
            [b"", to_csv_bytes([COLUMNS["stop_times"]])]
        )
    extra_members = {
        "feed_info.txt": b"name,name,\n1,2,3",
        "empty.txt": b"",
        "latin.txt": b"a\n1\n\xf1\n",
        "header.txt": b"only,names",
        "../up/side.txt.txt": b"a\nnull\nNA\n",
        "notes.md": b"# notes",
        "Extra.TXT": b"a\n1",
        "folder/": b"",
    }
    members |= rng.sample(sorted(extra_members.items()), 3)
    duplicate_entries = rng.choice([[], [("agency.txt", b"agency_id\nlast\n")]])
    return make_zip(members, *duplicate_entries, compress=rng.random() < 0.8)


def _make_invalid_archive(
    tables: dict[str, list[tuple]], rng: random.Random
) -> bytes | None:
    members = make_archive_members(tables)
    uncompressed = make_zip(members, compress=False)
    bad_crc = uncompressed.replace(b"trip_id", b"trip_ie")
    nested = make_zip({f"feed/{name}": content for name, content in members.items()})
    incomplete = make_zip(
        {name.replace("stops", "Stops"): content for name, content in members.items()}
    )
    non_zip_payloads = [None, b"", b"<html>", uncompressed[:-30]]
    return rng.choice(
        [*non_zip_payloads, bad_crc, bad_crc, nested, incomplete, make_zip({})]
    )
