"""Ingestion jobs that read the delivery table or a directory of ZIP files in ``data_dir``.

Output is written under ``store``, which defaults to a new scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.defaults import EXTRACTION_DATE, FEED_BUCKETS
from kerbside.ingest.export import AgencyExport
from kerbside.ingest.snapshots import (
    find_feeds_without_snapshots,
    resolve_snapshots,
    split_latest,
)
from kerbside.operators.joins import union_all
from kerbside.sources import archives
from kerbside.sources.csv_files import read_csv_table
from kerbside.sources.deliveries import read_deliveries
from kerbside.sources.feed import list_csv_files, read_feed
from kerbside.sources.scratch import new_scratch_path
from kerbside.sources.tables import KeyedTable, VersionedTable


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery is a valid ZIP with all required files and no corrupt members."""
    validated = archives.validate_deliveries(read_deliveries(spark, data_dir))
    return validated.select(
        "delivery_id", "status", "bad_member", "missing", "n_members"
    )


def archive_members(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract every snapshot to shared storage and list the table files with size and checksum.

    The list is upserted into ``member_manifest``, with each file's path under ``members``.
    """
    root = store or new_scratch_path(spark, "ingest")
    snapshots = _read_snapshots(spark, data_dir)
    members = archives.extract_members(snapshots, f"{root}/members")
    KeyedTable(spark, f"{root}/member_manifest", archives.SNAPSHOT_KEY).upsert(members)
    return members.drop("path")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with more fields than their header, from all snapshots or an extracted feed."""
    if csv_files := list_csv_files(spark, data_dir):
        return union_all(
            read_csv_table(spark, path).rejected for path in csv_files.values()
        )
    records = archives.read_csv_records(_read_snapshots(spark, data_dir))
    return records.filter(F.col("kind") == archives.REJECTED).drop("kind", "table_name")


def export_agency_feeds(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export the raw tables as one CSV feed per agency and return row counts and checksums."""
    feed = read_feed(spark, data_dir)
    export = AgencyExport(
        spark, f"{store or new_scratch_path(spark, 'ingest')}/agency_feeds"
    )
    export.publish(feed)
    return export.checksums(feed)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_snapshots(read_deliveries(spark, data_dir))
