import csv
import io
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.gtfs import LINEAGE_COLUMNS
from kerbside.ingest import queries
from kerbside.ingest.snapshots import resolve_snapshots
from kerbside.sources import csv_tasks, zip_tasks
from kerbside.sources.archives import extract_members
from kerbside.sources.csv_files import read_csv_table
from kerbside.sources.feed import read_feed
from kerbside.sources.tables import VersionedTable
from kerbside.timetable.supply import route_vehicle_km
from tests.support.archives import (
    make_feed_archive,
    delivery,
    make_deliveries_df,
    make_archive_members,
    write_deliveries,
    make_zip,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.feeds import make_small_feed, write_feed
from tests.support.plain_archives import parse_csv

FIRST, SECOND = date(2026, 8, 1), date(2026, 8, 2)
OLD = make_feed_archive()
NEW = make_feed_archive(agency=[("AG0", "Renamed")])


def make_archive_with_members(**extra_members: bytes) -> bytes:
    return make_zip(
        make_archive_members(make_small_feed())
        | {f"{name}.txt": content for name, content in extra_members.items()}
    )


@search_settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(' ",\r\n\t\\#aé\0'), min_size=1, max_size=4), max_size=6)
)
def test_csv_round_trip_preserves_arbitrary_text(records):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows([["name"], *records])
    payload = make_zip({"t.txt": buffer.getvalue().encode()})
    snapshot = {"feed_id": "F", "dt": FIRST, "members": None, "payload": payload}
    batches = zip_tasks.read_blocks(
        [pa.RecordBatch.from_pylist([snapshot])], headers_only=False
    )
    assert pa.Table.from_batches(batches)["records"].to_pylist() == [[None, *records]]


def test_large_member_is_fully_read_in_bounded_blocks():
    long_text = "ñ" * zip_tasks.CHUNK_BYTES
    lines = ["n", *map(str, range(3 * zip_tasks.RECORDS_PER_BLOCK)), long_text]
    payload = make_zip({"t.txt": "\n".join(lines).encode()})
    snapshot = {"feed_id": "F", "dt": FIRST, "members": None, "payload": payload}
    batches = zip_tasks.read_blocks(
        [pa.RecordBatch.from_pylist([snapshot])], headers_only=False
    )
    blocks = pa.Table.from_batches(batches)["records"].to_pylist()
    assert max(map(len, blocks)) == zip_tasks.RECORDS_PER_BLOCK
    assert [record[0] for block in blocks for record in block if record] == lines[1:]


def test_extract_members_preserves_content_and_prevents_path_traversal(spark, tmp_path):
    members = make_archive_members(make_small_feed())
    members |= {"../../out.txt": b"\xef\xbb\xbfa\r\n", "y" * 300 + ".txt": b""}
    snapshots_df = resolve_snapshots(
        make_deliveries_df(spark, delivery(1, "2026-08-01", make_zip(members)))
    )
    for _ in range(2):
        extract_members(snapshots_df, str(tmp_path / "with space"))
    partition_dir = tmp_path / "with space" / "feed=F" / "dt=2026-08-01"
    extracted_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert extracted_files == {
        partition_dir / zip_tasks.file_name(name): content
        for name, content in members.items()
    }


@pytest.mark.parametrize("quoted_line_breaks", [False, True])
def test_csv_file_accepts_and_rejects_same_records_as_archive_member(
    spark, tmp_path, quoted_line_breaks
):
    lines = [
        "\N{BOM}  ",
        "a , b",
        '007,  "x, ""y"""',
        "",
        "NA",
        ",",
        "#\\,null ",
        '""',
        "a , b",
    ]
    lines += [
        'x"y,"z"z"',
        "\t",
        "3,4,5",
        "1,2,",
        "6,7,,x",
        *['"two\nlines",'] * quoted_line_breaks,
    ]
    content = "\r\n".join(lines).encode()
    (tmp_path / "stop_times.txt").write_bytes(content)
    table = read_csv_table(spark, str(tmp_path / "stop_times.txt"))
    header, records, rejected = parse_csv(content)
    assert table.records.columns == [*header, *LINEAGE_COLUMNS] and len(rejected) == 3
    assert_same_rows(table.records.select(header), records)
    expected_rejected = [("stop_times.txt", header, record) for record in rejected]
    assert_same_rows(queries.rejected_records(spark, str(tmp_path)), expected_rejected)


def test_large_file_is_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    lines = ["trip_id,stop_id", *(f'T{i},"S, {i}"' for i in range(10_000))]
    (tmp_path / "stop_times.txt").write_text("\n".join(lines))
    stop_times_df = read_feed(spark, str(tmp_path))["stop_times"]
    actual = to_sorted_tuples(
        stop_times_df.selectExpr("stop_id", "spark_partition_id()")
    )
    assert sorted(stop for stop, _ in actual) == sorted(
        f"S, {i}" for i in range(10_000)
    )
    assert len({partition_id for _, partition_id in actual}) > 5


def test_reading_feed_does_not_modify_session_config(spark, folder_of):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    queries.validate_archives(session, folder_of("hostile"))
    read_feed(session, folder_of("hostile"))
    assert session.conf.get(config_key, None) is None


def test_manifest_path_resolves_for_long_member_name(spark, tmp_path):
    deliveries = [
        delivery(1, "2026-08-01", make_archive_with_members(**{"y" * 300: b"content"}))
    ]
    queries.archive_members(
        spark, write_deliveries(tmp_path, deliveries), str(tmp_path)
    )
    manifest_df = VersionedTable(spark, f"{tmp_path}/member_manifest").read()
    path = dict(to_sorted_tuples(manifest_df, "table_name", "path"))["y" * 300]
    assert (tmp_path / "members" / path).read_bytes() == b"content"


@pytest.mark.parametrize(
    "end, table", [(b"z", (["a"], [["xyz"]])), (b"\xff", ([], []))]
)
@pytest.mark.parametrize("chunk_bytes, n_opened", [(5, 1), (4, 2)])
def test_single_chunk_member_is_opened_once(
    monkeypatch, chunk_bytes, n_opened, end, table
):
    # The invalid UTF-8 byte is synthetic test data.
    monkeypatch.setattr(csv_tasks, "CHUNK_BYTES", chunk_bytes)
    streams = [io.BytesIO(b"a\nxy" + end) for _ in range(n_opened)]
    header, records = csv_tasks.read_table(streams.pop)
    assert (header, list(records)) == table
