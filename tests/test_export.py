import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside.gtfs import LINEAGE_COLUMNS, RAW_TABLES
from kerbside.ingest import export
from kerbside.ingest.queries import export_agency_feeds
from kerbside.sources.feed import read_feed
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.feeds import COLUMNS, make_small_feed, write_feed
from tests.support.plain_archives import parse_csv

# Maps each table to its join key and the parent table used to filter it.
FOREIGN_KEYS = {
    "routes": ("agency_id", "agency"),
    "trips": ("route_id", "routes"),
    "stop_times": ("trip_id", "trips"),
    "stops": ("stop_id", "stop_times"),
    "calendar": ("service_id", "trips"),
    "calendar_dates": ("service_id", "trips"),
    "shapes": ("shape_id", "trips"),
}


def reference_export(feed_dir: str):
    tables = {
        name: pq.read_table(f"{feed_dir}/{name}.parquet")
        .drop_columns(list(LINEAGE_COLUMNS))
        .to_pylist()
        for name in RAW_TABLES
    }
    for agency in {row["agency_id"] for row in tables["agency"]} - {""}:
        agency_tables = {
            "agency": [row for row in tables["agency"] if row["agency_id"] == agency]
        }
        for name, (join_key, parent) in FOREIGN_KEYS.items():
            parent_ids = {row[join_key] for row in agency_tables[parent]} - {"", None}
            agency_tables[name] = [
                row for row in tables[name] if row[join_key] in parent_ids
            ]
        for name, rows in agency_tables.items():
            records = (
                "\x1f".join(value or "" for value in row.values()) for row in rows
            )
            yield agency, name, len(rows), sum(
                zlib.crc32(record.encode()) for record in records
            )


@pytest.mark.parametrize("query", ["export_agency_feeds"])
def test_exported_files_contain_exactly_the_agency_rows(query, result, folder):
    assert_same_rows(result, reference_export(folder))


def test_multipart_export_replaces_previous_version_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "PART_BYTES", 60)
    special_chars_stop = ("A", ' "Old",\r\nMill\r', "40.1", "-3.1", None)
    feeds = {
        "first": make_small_feed(),
        "second": make_small_feed() | {"stops": [special_chars_stop]},
    }
    for name, tables in feeds.items():
        feed_dir = write_feed(tmp_path / name, tables)
        assert_same_rows(
            export_agency_feeds(spark, feed_dir, str(tmp_path)),
            reference_export(feed_dir),
        )
    export_dir = Path(
        export.AgencyExport(spark, f"{tmp_path}/agency_feeds").last_version().path
    )
    headers = [
        parse_csv(file.read_bytes())[0] for file in export_dir.glob("*AG0/*/*/*.txt")
    ]
    assert headers.count(list(COLUMNS["stop_times"])) > 1
    assert ["service_id", "date", "exception_type"] in headers
    feed = read_feed(spark, str(export_dir / "agency=AG0"))
    assert to_sorted_tuples(feed["stops"], *COLUMNS["stops"]) == [
        (*special_chars_stop[:4], "")
    ]
    assert_same_rows(
        feed["stop_times"].drop(*LINEAGE_COLUMNS), make_small_feed()["stop_times"][:-2]
    )
