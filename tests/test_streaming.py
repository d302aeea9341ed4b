"""Streaming tests with incremental, out-of-order input and a restart after a mid-batch failure."""

import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbside.sources.tables import KeyedTable
from kerbside.streaming import queries
from kerbside.streaming.visits import TimeCheckStream
from tests.support.archives import delivery, make_fuzzed_deliveries, write_deliveries
from tests.support.compare import assert_same_rows, defined, to_sorted_tuples
from tests.support.feeds import make_fuzzed_feed, write_feed
from tests.support.plain_archives import inspect


@pytest.fixture
def in_two_runs(spark, tmp_path, monkeypatch):
    """Run a query on two input batches, failing after one upsert in the second and restarting."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("stopped")

    def run(query, add_batch):
        def process_available():
            return query(spark, str(tmp_path), store=str(tmp_path / "store"))

        add_batch(0)
        process_available()
        add_batch(1)
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                process_available()
        return process_available()

    return run


@pytest.fixture
def add_deliveries(tmp_path):
    return lambda batch: write_deliveries(tmp_path, make_fuzzed_deliveries()[batch::2])


@pytest.fixture
def add_visits(tmp_path, folder_of):
    write_feed(tmp_path, make_fuzzed_feed(), without="stop_times")
    (table_dir := tmp_path / "stop_times.parquet").mkdir()
    visits = pq.read_table(f"{folder_of('hostile')}/stop_times.parquet")
    return lambda batch: pq.write_table(
        visits[batch::2], table_dir / f"part-{batch}.parquet"
    )


def test_stop_frequency(in_two_runs, add_visits, folder_of):
    frequency_df = in_two_runs(queries.stream_stop_frequency, add_visits)
    assert_same_rows(
        frequency_df, defined("stream_stop_frequency", folder_of("hostile"))
    )


def test_time_check(spark, tmp_path, in_two_runs, add_visits, folder_of):
    expected = defined("stream_time_check", folder_of("hostile"))
    assert_same_rows(in_two_runs(queries.stream_time_check, add_visits), expected)
    flagged = to_sorted_tuples(
        TimeCheckStream(spark, str(tmp_path / "store")).quarantine()
    )
    assert len(flagged) == len(set(flagged)) == sum(expected["n_flagged"].to_pylist())
