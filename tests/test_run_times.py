"""Tests for the large-feed code path of the run time model."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from kerbside.learning import queries, run_times
from tests.support.compare import to_sorted_tuples
from tests.support.feeds import write_feed


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle Spark inserts to join or group by stop ID."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_pattern = r"Input .*?: (.*)\nArguments: hashpartitioning\(\w+_stop_id.*ENSURE_REQUIREMENTS"
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(exchange_pattern, plan)
    ]


@pytest.mark.parametrize("job", [queries.odd_run_times, queries.run_time_model])
def test_joins_do_not_shuffle_legs_of_large_feed(
    spark, tmp_path, settings, monkeypatch, job
):
    stops = [(f"S{n}", "", f"40.{n * n:02}", "1", "") for n in range(6)]
    stop_times = [
        (f"T{trip}", f"S{n}", time, time, str(n))
        for trip in range(20)
        for n in range(7)
        for time in [f"{trip + (trip == 3 and n > 2)}:{n * n:02}:{n * trip % 7:02}"]
    ]
    feed_dir = write_feed(tmp_path, {"stops": stops, "stop_times": stop_times})
    expected = to_sorted_tuples(job(spark, feed_dir))
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def record_shuffles(writer, path):
        shuffles.extend(get_shuffle_columns(writer._df))
        original_parquet(writer, path)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    monkeypatch.setattr(run_times, "MAX_UNSORTED_VISITS", 0)
    assert expected and to_sorted_tuples(job(spark, feed_dir)) == [
        pytest.approx(row) for row in expected
    ]
    assert shuffles and not any("run_s" in columns for columns in shuffles)
