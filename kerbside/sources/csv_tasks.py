"""Executor-side parsing of GTFS CSV files. This module is pickled by value."""

import codecs
import csv
import io
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
RECORDS_PER_BLOCK = 8192

FILE_BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_us": pa.int64(),
        "column_names": pa.list_(pa.string()),
        "records": pa.list_(pa.list_(pa.string())),
    }
)


def read_table(
    open_file: Callable[[], BinaryIO],
) -> tuple[list[str], Iterator[list[str]]]:
    """Return a file's column names and records. Both are empty if the file is empty or not UTF-8."""
    with open_file() as stream:
        first_chunk = stream.read(CHUNK_BYTES)
        is_utf8 = _is_utf8(
            chain([first_chunk], iter(partial(stream.read, CHUNK_BYTES), b""))
        )
        # Parse single-chunk files from memory to avoid decompressing them twice.
        if stream.tell() == len(first_chunk):
            open_file = partial(io.BytesIO, first_chunk)
    records = _iter_records(open_file) if is_utf8 else iter(())
    return [name.strip() for name in next(records, [])], records


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each file's ``content`` into blocks of records, starting with a null sentinel record."""
    for batch in batches:
        for metadata, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            column_names, records = read_table(partial(io.BytesIO, content.as_py()))
            for block in batched(chain([None], records), RECORDS_PER_BLOCK):
                row = {**metadata, "column_names": column_names, "records": block}
                yield pa.RecordBatch.from_pylist([row], FILE_BLOCK_SCHEMA)


def _is_utf8(chunks: Iterator[bytes]) -> bool:
    try:
        for _ in codecs.iterdecode(chunks, "utf-8"):
            pass
    except UnicodeDecodeError:
        return False
    return True


def _iter_records(open_file: Callable[[], BinaryIO]) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    with io.TextIOWrapper(open_file(), encoding="utf-8-sig", newline="") as stream:
        # The raw line is needed to distinguish a blank line from a record with one quoted empty field.
        last_line = ""
        for record in csv.reader(
            (last_line := line for line in stream), skipinitialspace=True
        ):
            if len(record) > 1 or any(record) or last_line.strip(" \r\n"):
                yield record
