"""Validate, parse and extract ZIP archives in parallel. Payloads stay on the executors."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.functions.values import safe_partition_value
from kerbside.gtfs import RAW_TABLES, REQUIRED_MEMBERS, TABLE_SUFFIX
from kerbside.sources import zip_tasks
from kerbside.sources.feed import Feed
from kerbside.sources.files import MarkerFolder
from kerbside.sources.scratch import materialize

SNAPSHOT_KEY = ["feed_id", "dt"]

HEADER = "header"
RECORD = "record"
REJECTED = "rejected"
# Catch-all partition for non-standard tables, which can have arbitrary names.
OTHER_PART = "other"

LARGE_ARCHIVE_BYTES = 1 << 20
# Target archive bytes per task, using the larger of each archive's compressed and uncompressed
# size. The text expands about 20 times when it is parsed into rows and sorted for writing.
TASK_ARCHIVE_BYTES = 4 << 20

type TableColumns = Mapping[str, Sequence[str]]


def validate_deliveries(
    deliveries: DataFrame, required: Sequence[str] = REQUIRED_MEMBERS
) -> DataFrame:
    """Add ``status``, ``bad_member``, ``missing`` and ``n_members`` for each ``payload``.

    The status is the first of ``not_zip``, ``corrupt`` and ``missing_members`` that applies, or
    else ``ok``. Member names must match exactly, and records are not validated.
    """
    inspect_udf = F.udf(
        zip_tasks.inspect, "names array<string>, bad_member string", useArrow=True
    )
    names = F.col("_archive.names")
    bad_member = F.col("_archive.bad_member")
    missing_members = F.array_except(F.lit(list(required)), names)
    status = (
        F.when(names.isNull(), "not_zip")
        .when(bad_member.isNotNull(), "corrupt")
        .when(F.size(missing_members) > 0, "missing_members")
        .otherwise("ok")
    )
    # Marked nondeterministic so that a filter on the status does not duplicate the expensive UDF.
    inspected = deliveries.withColumn(
        "_archive", inspect_udf.asNondeterministic()("payload")
    )
    return inspected.select(
        *deliveries.columns,
        status.alias("status"),
        bad_member.alias("bad_member"),
        F.when(status == "missing_members", F.array_join(missing_members, ",")).alias(
            "missing"
        ),
        F.array_size(F.array_distinct(names)).alias("n_members"),
    )


def list_table_members(snapshots: DataFrame) -> DataFrame:
    """List each snapshot's tables as ``member`` and ``table_name``, using only the ZIP directory."""
    names_udf = F.udf(
        zip_tasks.member_names, "array<string>", useArrow=True
    ).asNondeterministic()
    return (
        snapshots.select(*SNAPSHOT_KEY, names_udf("payload").alias("names"))
        .select(*SNAPSHOT_KEY, F.explode("names").alias("member"))
        .where(F.col("member").endswith(TABLE_SUFFIX))
        .withColumn("table_name", _table_name_from_member())
    )


def read_csv_records(
    snapshots: DataFrame,
    members: Column | None = None,
    named: Sequence[str] = (),
    headers_only: bool = False,
) -> DataFrame:
    """Parse the snapshots' CSV members as strings, optionally only those in the array ``members``.

    Columns are ``feed_id, dt, member, table_name, kind, column_names, field_values``. Each member
    yields one ``header`` row, even if it is empty or not UTF-8 and so has no columns. Each
    ``record`` is padded with empty strings to the header's width; a wider one is ``rejected``.

    Each header name in ``named`` also becomes a column, which is null for members that lack it.
    """
    members_col = F.lit(members).cast("array<string>").alias("members")
    blocks = _read_blocks(
        snapshots.select(*SNAPSHOT_KEY, members_col, "payload"), headers_only
    )
    # Resolve column positions once per block of records, not once per record.
    positions = {
        f"_{c}": F.expr(f"int(array_position(column_names, '{c}')) - 1") for c in named
    }
    fields = F.col("fields")
    n_missing = F.array_size("column_names") - F.array_size(fields)
    padded = F.concat(fields, F.array_repeat(F.lit(""), n_missing))
    record_cols = {
        "kind": F.when(fields.isNull(), HEADER)
        .when(n_missing < 0, REJECTED)
        .otherwise(RECORD),
        "column_names": F.col("column_names"),
        "field_values": F.when(n_missing > 0, padded).otherwise(fields),
    }
    named_exprs = (f"get(field_values, _{name}) AS {name}" for name in named)
    return (
        blocks.withColumns({"table_name": _table_name_from_member(), **positions})
        .withColumn("fields", F.explode("records"))
        .withColumns(record_cols)
        .selectExpr(*SNAPSHOT_KEY, "member", "table_name", *record_cols, *named_exprs)
    )


def read_partitioned_records(
    snapshots: DataFrame, members: Column, columns: TableColumns
) -> DataFrame:
    """Return ``read_csv_records`` output with the named ``columns`` and a ``part`` partition key.

    Headers, rejected records and each standard table get their own partition. Reading a table is
    then a columnar scan of its own files, although all tables are parsed in one pass over the
    archives. ``field_values`` is null for records whose values are all in named columns.
    """
    named = column_names(columns)
    is_record = F.col("kind") == RECORD
    table = F.col("table_name")
    partition = (
        F.when(~is_record, F.col("kind"))
        .when(table.isin(*RAW_TABLES), table)
        .otherwise(OTHER_PART)
    )
    header_names = F.when(~is_record, F.col("column_names"))
    n_named = F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in named) or "0")
    field_values = F.when(
        ~is_record | (n_named < F.size("field_values")), F.col("field_values")
    )
    storage_cols = {
        "column_names": header_names,
        "field_values": field_values,
        "part": partition,
    }
    return read_csv_records(snapshots, members, named).withColumns(storage_cols)


def column_names(columns: TableColumns) -> list[str]:
    return list(dict.fromkeys(name for names in columns.values() for name in names))


def build_feed_from_partitions(records: DataFrame, columns: TableColumns) -> Feed:
    """Wrap persisted ``read_partitioned_records`` output as a feed scoped by ``feed_id`` and ``dt``.

    An extra ``header`` table lists the ``column_names`` of each table in ``columns``. Other tables,
    which may be left over from other dates, are excluded.
    """

    def open_table(name: str) -> DataFrame:
        partition_df = records.where(F.col("part") == name)
        if name != HEADER:
            return partition_df.select(*SNAPSHOT_KEY, *columns[name])
        headers = partition_df.where(F.col("table_name").isin(*columns))
        return headers.select(*SNAPSHOT_KEY, "table_name", "column_names")

    return Feed(open_table, SNAPSHOT_KEY)


def read_snapshots(snapshots: DataFrame, columns: TableColumns) -> Feed:
    """Read the given tables and columns from all snapshots; see ``build_feed_from_partitions``."""
    records = read_partitioned_records(
        snapshots, F.lit([name + TABLE_SUFFIX for name in columns]), columns
    )
    valid_df = records.where(F.col("kind") != REJECTED).drop(
        "member", "kind", "field_values"
    )
    return build_feed_from_partitions(
        materialize(valid_df, partition_by=["part"]), columns
    )


def extract_members(snapshots: DataFrame, root: str) -> DataFrame:
    """Write each table member unchanged to ``root/feed=<id>/dt=<date>/`` and return a manifest.

    Files are written eagerly. ``path`` gives each file's location under the root, since not every
    member name is a valid file name. The operation is idempotent: a rerun writes the same bytes.
    """
    folder = F.format_string(
        "feed=%s/dt=%s", safe_partition_value("feed_id"), F.col("dt").cast("string")
    )
    manifest = snapshots.select(
        *SNAPSHOT_KEY, folder.alias("folder"), "payload"
    ).mapInArrow(
        partial(
            zip_tasks.extract, root_uri=MarkerFolder(snapshots.sparkSession, root).uri
        ),
        from_arrow_schema(zip_tasks.FILE_SCHEMA),
    )
    metadata_cols = (
        "member",
        _table_name_from_member().alias("table_name"),
        "n_bytes",
        "sha256",
        "path",
    )
    return materialize(manifest.select(*SNAPSHOT_KEY, *metadata_cols))


def _read_blocks(archives: DataFrame, headers_only: bool) -> DataFrame:
    """Read archives as blocks of records.

    Only one task can decompress a member, so large archives are repartitioned by block afterwards.
    """
    block_reader = partial(zip_tasks.read_blocks, headers_only=headers_only)
    schema = from_arrow_schema(zip_tasks.BLOCK_SCHEMA)
    if headers_only:
        return archives.mapInArrow(block_reader, schema)
    # Marked nondeterministic so that no filter pushes it below the joins that select valid archives.
    size_udf = F.udf(zip_tasks.full_size, "long", useArrow=True).asNondeterministic()
    sized_df = archives.withColumn("size", size_udf("payload"))
    size = F.col("size")
    is_large = size > LARGE_ARCHIVE_BYTES
    totals = (F.sum(F.when(condition, size)) for condition in (~is_large, is_large))
    small_bytes, large_bytes = (total or 0 for total in sized_df.agg(*totals).first())
    small_archives = sized_df.where(~is_large).drop("size") if large_bytes else archives
    if small_bytes > TASK_ARCHIVE_BYTES:
        small_archives = _repartition_by_archive_size(
            small_archives, small_bytes, SNAPSHOT_KEY
        )
    blocks = small_archives.mapInArrow(block_reader, schema)
    if not large_bytes:
        return blocks
    large_blocks = (
        sized_df.where(is_large).drop("size").mapInArrow(block_reader, schema)
    )
    return blocks.union(
        _repartition_by_archive_size(
            large_blocks, large_bytes, [*SNAPSHOT_KEY, "member", "number"]
        )
    )


def _repartition_by_archive_size(
    rows: DataFrame, n_bytes: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition ``n_bytes`` of archive data to at most about ``TASK_ARCHIVE_BYTES`` per task."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(n_bytes / TASK_ARCHIVE_BYTES), n_cores), *keys
    )


def _table_name_from_member() -> Column:
    return F.left("member", F.length("member") - len(TABLE_SUFFIX))
