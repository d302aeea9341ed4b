"""Read extracted GTFS CSV files as strings, using the same parsing rules as archive members.

Spark's CSV reader does not expose a record's field count, so it is not used. A first pass checks
whether every line is a complete record. If so, as is usual for large tables, lines are parsed in
parallel. Files with quoted line breaks fall back to whole-file parsing, one task per file.
"""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.functions.times import utc_date
from kerbside.gtfs import LINEAGE_COLUMNS
from kerbside.sources import csv_tasks
from kerbside.sources.scratch import materialize

log = logging.getLogger(__name__)

# Matches a comma and the next field. Group 1 is the quoted text, if any; group 2 is the remainder.
_FIELD_PATTERN = r', *+(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+)'


class CsvTable(NamedTuple):
    """Parsed ``records`` of a CSV file, and those ``rejected`` for having more fields than its header."""

    records: DataFrame
    rejected: DataFrame


def read_csv_table(spark: SparkSession, path: str) -> CsvTable:
    """Read a CSV file, or a directory of part files that share the same header.

    Short records are padded with empty strings, and lineage columns are appended. Rejected records
    have the columns ``member, column_names, field_values``; if any exist, they are materialized and
    their location is logged.
    """
    column_names, parsed_df, n_rejected = _read_by_line(spark, path) or _read_by_file(
        spark, path
    )
    member = path.rpartition("/")[2].rpartition("=")[2]
    has_extra_fields = F.size("fields") > len(column_names)
    rejected_df = parsed_df.where(has_extra_fields).select(
        F.lit(member).alias("member"),
        F.lit(column_names).cast("array<string>").alias("column_names"),
        F.col("fields").alias("field_values"),
    )
    if n_rejected:
        rejected_df = materialize(rejected_df)
        rejected_dir = rejected_df.inputFiles()[0].rpartition("/")[0]
        log.warning(
            "%d records of %s have too many fields; see %s",
            n_rejected,
            path,
            rejected_dir,
        )
    values = (
        F.coalesce(F.get("fields", index), F.lit(""))
        for index in range(len(column_names))
    )
    modified_date = utc_date(F.timestamp_micros("modified_us")).cast("string")
    lineage = F.lit(member), modified_date, F.lit(datetime.now(UTC).isoformat())
    return CsvTable(
        parsed_df.where(~has_extra_fields)
        .select(*values, *lineage)
        .toDF(*column_names, *LINEAGE_COLUMNS),
        rejected_df,
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path, modified_us, column_names, fields`` for each record of each file under ``path``.

    Every file also produces one sentinel row with null ``fields``. The maximum file size is 2 GiB.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", F.unix_micros("modificationTime").alias("modified_us"), "content"
    )
    blocks_df = files_df.mapInArrow(
        csv_tasks.read_files, from_arrow_schema(csv_tasks.FILE_BLOCK_SCHEMA)
    )
    return blocks_df.withColumn("fields", F.explode("records")).drop("records")


def _read_by_line(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame, int] | None:
    line = F.col("value")
    lines_df = spark.read.text(path, recursiveFileLookup=True).where(F.trim(line) != "")
    first_blocks_df = lines_df.where(F.col("_metadata.file_block_start") == 0)
    if (
        header := first_blocks_df.select(
            line.cast("binary"), _split_csv_line(line)
        ).first()
    ) is None:
        return None
    is_header = line.cast("binary") == header[0]
    column_names = [name.strip() for name in header[1]]
    is_complete = ~line.contains('"') | F.concat(F.lit(","), line).rlike(
        rf"\A(?:{_FIELD_PATTERN})*+\z"
    )
    modified_us = F.unix_micros("_metadata.file_modification_time")
    all_lines_valid, n_rejected, n_header_duplicates, last_modified_us = lines_df.agg(
        F.bool_and(F.is_valid_utf8(line) & is_complete),
        F.count_if(F.size(_split_csv_line(line)) > len(column_names)),
        F.count_if(is_header) - F.count_distinct("_metadata.file_path"),
        F.max(modified_us),
    ).first()
    if not all_lines_valid or n_header_duplicates < 0:
        return None
    parsed_df = lines_df.where(~is_header).select(_split_csv_line(line), modified_us)
    if n_header_duplicates:
        header_values = F.lit(header[1]), F.lit(last_modified_us)
        parsed_df = parsed_df.union(
            spark.range(n_header_duplicates).select(*header_values)
        )
    return column_names, parsed_df.toDF("fields", "modified_us"), n_rejected


def _read_by_file(spark: SparkSession, path: str) -> tuple[list[str], DataFrame, int]:
    df = materialize(read_whole_files(spark, path))
    headers = df.where(F.isnull("fields")).select("column_names").distinct().take(2)
    if len(headers) > 1:
        raise ValueError(f"The parts of {path} have different headers")
    column_names = headers[0].column_names if headers else []
    return (
        column_names,
        df.dropna(subset="fields"),
        df.where(F.size("fields") > len(column_names)).count(),
    )


def _split_csv_line(line: Column) -> Column:
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    fields = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda text, rest: F.concat(F.replace(text, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(F.ltrim(line), ", *"))
