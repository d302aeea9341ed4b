"""Export one self-contained feed per agency as CSV files that ``read_feed`` can load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import sum_or_zero
from kerbside.functions.values import safe_partition_value, is_non_empty
from kerbside.gtfs import LINEAGE_COLUMNS, RAW_TABLES, TABLE_SUFFIX
from kerbside.operators.joins import (
    get_shuffle_partitions,
    hint_join_by_row_count,
    union_all,
)
from kerbside.sources.csv_files import read_whole_files
from kerbside.sources.feed import Feed
from kerbside.sources.scratch import materialize, materialize_all
from kerbside.sources.tables import VersionedTable

PART_BYTES = 8 << 20

_FILE_KEY = ["agency", "member"]
_UNIT_SEPARATOR = "\x1f"


def assign_rows_to_agencies(feed: Feed) -> dict[str, DataFrame]:
    """Return the raw tables without lineage columns, with each row repeated per ``owner`` agency.

    An agency owns its routes, their trips, and those trips' visits, stops, services and shapes.
    Blank join keys never match. The visits are joined once and materialized.
    """

    def get_owner_keys(rows: DataFrame, join_key: str) -> DataFrame:
        return rows.select("owner", join_key).filter(is_non_empty(join_key)).distinct()

    def join_owners(table_name: str, owner_keys: DataFrame) -> DataFrame:
        return (
            feed[table_name]
            .drop(*LINEAGE_COLUMNS)
            .join(owner_keys, owner_keys.columns[1])
        )

    agencies = feed["agency"].withColumn("owner", F.col("agency_id"))
    agency_ids = materialize(get_owner_keys(agencies, "agency_id"))
    routes = join_owners("routes", agency_ids)
    trips = materialize(join_owners("trips", get_owner_keys(routes, "route_id")))
    trip_ids, service_ids, shape_ids = materialize_all(
        *(
            get_owner_keys(trips, join_key)
            for join_key in ("trip_id", "service_id", "shape_id")
        )
    )
    visits = materialize(join_owners("stop_times", hint_join_by_row_count(trip_ids)))
    return {
        "agency": join_owners("agency", agency_ids),
        "routes": routes,
        "trips": trips,
        "stop_times": visits,
        "stops": join_owners("stops", materialize(get_owner_keys(visits, "stop_id"))),
        "calendar": join_owners("calendar", service_ids),
        "calendar_dates": join_owners("calendar_dates", service_ids),
        "shapes": join_owners("shapes", shape_ids),
    }


class AgencyExport(VersionedTable):
    """Versioned exports partitioned as ``agency=<id>/member=<table>.txt/part=<n>/``.

    ``last_version()`` is the latest committed export. Large tables are split into parts of about
    ``PART_BYTES``, each with a header, so that a large agency is written and read in parallel.
    """

    def publish(self, feed: Feed) -> None:
        """Replace the export, writing all tables for every agency with string values unchanged."""
        tables = feed.open(RAW_TABLES)
        columns_by_table = {
            name: rows.drop(*LINEAGE_COLUMNS).columns for name, rows in tables.items()
        }
        records = union_all(
            rows.select(
                safe_partition_value("owner").alias("agency"),
                F.lit(name + TABLE_SUFFIX).alias("member"),
                _csv_line(
                    [rows[f"`{column}`"] for column in columns_by_table[name]]
                ).alias("line"),
            )
            for name, rows in assign_rows_to_agencies(feed).items()
        )
        headers = (
            F.struct(
                F.lit(name + TABLE_SUFFIX).alias("member"),
                _csv_header(names).alias("line"),
            )
            for name, names in columns_by_table.items()
        )
        n_bytes = F.sum(F.octet_length("line")).alias("n_bytes")
        file_sizes = materialize(records.groupBy(_FILE_KEY).agg(n_bytes))
        files = materialize(
            file_sizes.select("agency")
            .distinct()
            .select("agency", F.inline(F.array(*headers)))
            .join(file_sizes, _FILE_KEY, "left")
            .withColumn(
                "n_parts", F.greatest(F.ceil(F.col("n_bytes") / PART_BYTES), F.lit(1))
            )
        )
        header_part_ids = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        record_part_id = F.monotonically_increasing_id() % F.col("n_parts")
        lines = files.select(*_FILE_KEY, header_part_ids, F.lit(False), "line").union(
            records.join(files.drop("line"), _FILE_KEY).select(
                *_FILE_KEY, record_part_id, F.lit(True), "line"
            )
        )
        partitioned_lines = (
            lines.toDF(*_FILE_KEY, "part", "is_record", "line")
            .repartition(get_shuffle_partitions(lines), *_FILE_KEY, "part")
            .sortWithinPartitions(*_FILE_KEY, "part", "is_record")
        )
        self.prepare(partitioned_lines.drop("is_record")).commit()

    def checksums(self, feed: Feed) -> DataFrame:
        """Compute ``n_rows`` and the CRC-32 sum per agency and table from the written files."""
        path_pattern = rf"/agency=([^/]+)/member=(\w+){TABLE_SUFFIX}/part=\d+/[^/]+\z"
        agency, table_name = (
            F.regexp_extract("path", path_pattern, group) for group in (1, 2)
        )
        row_crc = F.crc32(F.array_join("fields", _UNIT_SEPARATOR).cast("binary"))
        table_checksums = (
            read_whole_files(self.spark, self.last_version().path)
            .groupBy("path")
            .agg(
                F.count("fields").alias("n_rows"),
                sum_or_zero(row_crc).alias("checksum"),
            )
            .groupBy(agency.alias("agency"), table_name.alias("table_name"))
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("checksum").alias("checksum"))
        )
        agency_lookup = feed["agency"].select(
            safe_partition_value("agency_id").alias("agency"), "agency_id"
        )
        return agency_lookup.distinct().join(table_checksums, "agency").drop("agency")

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(*_FILE_KEY, "part").text(path)


def _csv_header(names: list[str]) -> Column:
    return _csv_line(
        [F.lit("date" if name == "exception_date" else name) for name in names]
    )


def _csv_line(values: list[Column]) -> Column:
    def escape_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'\A |[",\r\n]'), quoted).otherwise(
            F.coalesce(value, F.lit(""))
        )

    return F.concat_ws(",", *map(escape_field, values))
