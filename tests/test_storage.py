import time
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbside.operators.joins import create_literal_df
from kerbside.sources.scratch import materialize, get_scratch_root
from kerbside.sources.tables import DatePartitionedTable, KeyedTable, VersionedTable
from tests.support.compare import assert_same_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_version = table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(99).filter(F.assert_true(F.col("id") < 90).isNull()))
    table.prepare(spark.range(5))
    assert_same_rows(table.read(), [(0,), (1,)])

    table.replace(create_literal_df(spark, [("new", "schema")], "a string, b string"))
    assert_same_rows(table.read(), [("new", "schema")])
    assert_same_rows(first_version, [(0,), (1,)])
    assert table.superseded() == [
        str(folder) for folder in sorted(tmp_path.iterdir())[:-1]
    ]


@pytest.mark.parametrize("max_changes", [1, 16])
def test_upsert_replaces_all_rows_per_key_and_is_idempotent(
    spark, tmp_path, max_changes
):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], partition_by=["key"], max_changes=max_changes
    )

    def make_df(*rows):
        return create_literal_df(spark, rows, "key string, value int")

    table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), ("007", 4)))
    for _ in range(2):
        table.upsert(
            make_df(("a", 5), ("d", None), ("d", None)),
            clear=make_df(("a", 0), ("b", 0)),
        )
        assert_same_rows(table.read(), [("a", 5), ("007", 4), ("d", None), ("d", None)])
    table.upsert(make_df(("b", 6)), clear=make_df(("d", 0)))
    assert_same_rows(table.read(), [("a", 5), ("b", 6), ("007", 4)])


def test_repeated_upserts_to_one_date_do_not_rewrite_other_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), ["key", "dt"])

    def upsert(*rows):
        updates_df = create_literal_df(spark, rows, "key string, dt date, value int")
        table.upsert(updates_df.dropna(), updates_df)

    upsert(("a", "2026-08-01", 1), ("a", "2026-08-02", 2), ("b", "2026-08-02", 3))
    original_files = table.read(["2026-08-01"]).inputFiles()
    for value in range(20):
        upsert(("a", "2026-08-02", value))
    assert table.read(["2026-08-01"]).inputFiles() == original_files
    assert_same_rows(table.read().drop("dt"), [("a", 1), ("a", 19), ("b", 3)])
    assert table.superseded() == [
        str(folder) for folder in sorted(tmp_path.iterdir())[1:-1]
    ]
    upsert(("a", "2026-08-01", None))
    assert table.read(["2026-08-01"]).isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    root = get_scratch_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_scratch_root(session) == "hdfs:///shared"
