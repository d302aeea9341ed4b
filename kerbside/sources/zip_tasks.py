"""Executor-side processing of ZIP archives, for which Spark has no codec.

Members are streamed, so memory use does not grow with their uncompressed size. Like ``csv_tasks``,
this module is pickled by value, so the package does not need to be installed on executors.
"""

import hashlib
import io
import re
import sys
import uuid
import zipfile
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

from kerbside.sources.csv_tasks import RECORDS_PER_BLOCK, CHUNK_BYTES, read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_FILE_NAME_LENGTH = 200
# Upper bound for DEFLATE. Caps the sizes declared in the central directory, which can be arbitrary.
MAX_COMPRESSION_RATIO = 1032

BLOCK_SCHEMA = pa.schema(
    {
        "feed_id": pa.string(),
        "dt": pa.date32(),
        "member": pa.string(),
        "column_names": pa.list_(pa.string()),
        "number": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
    }
)
FILE_SCHEMA = pa.schema(
    {
        "feed_id": pa.string(),
        "dt": pa.date32(),
        "member": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "path": pa.string(),
    }
)


def inspect(payload: bytes | None) -> dict:
    """Return the member names and first corrupt member; both are None if the ZIP cannot be opened."""
    # Corrupt data can raise almost any exception, depending on its position and the codec.
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload or b""))
    except MemoryError:
        raise
    except Exception:
        return {"names": None, "bad_member": None}
    corrupt_members = (
        entry.filename
        for entry in archive.infolist()
        if not _can_decompress(archive, entry)
    )
    return {"names": archive.namelist(), "bad_member": next(corrupt_members, None)}


def member_names(payload: bytes) -> list[str]:
    """Return the distinct member names of a valid archive without decompressing it."""
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        return list(dict.fromkeys(archive.namelist()))


def full_size(payload: bytes) -> int:
    """Return the larger of a valid archive's size and its tables' declared uncompressed size (capped)."""
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        table_entries = (
            entry for entry in archive.infolist() if entry.filename.endswith(".txt")
        )
        declared_bytes = sum(entry.file_size for entry in table_entries)
    return max(len(payload), min(declared_bytes, MAX_COMPRESSION_RATIO * len(payload)))


def read_blocks(
    batches: Iterator[pa.RecordBatch], headers_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of CSV records from each archive's ``members``, or from all its tables if null.

    Each member starts with a null sentinel record so that empty members also appear in the output.
    """
    blocks, n_records = [], 0
    for snapshot, archive, member in _iter_table_members(batches):
        if snapshot["members"] is not None and member not in snapshot["members"]:
            continue
        column_names, records = read_table(partial(archive.open, member))
        header = {"member": member, "column_names": column_names}
        output_records = chain([None], () if headers_only else records)
        for block_index, block in enumerate(batched(output_records, RECORDS_PER_BLOCK)):
            blocks.append(
                {**snapshot, **header, "number": block_index, "records": block}
            )
            n_records += len(block)
            if n_records >= RECORDS_PER_BLOCK:
                yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
                blocks, n_records = [], 0
    yield pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)


def extract(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Extract table members to their snapshot's ``folder`` under ``root_uri`` and yield file metadata."""
    fs, root = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root_uri))
    staging_dir = f"{root}/_drafts"
    fs.create_dir(staging_dir)
    extracted_files = (
        snapshot
        | _extract_member(
            archive, member, fs, staging_dir, f"{root}/{snapshot['folder']}"
        )
        | {"path": f"{snapshot['folder']}/{file_name(member)}"}
        for snapshot, archive, member in _iter_table_members(batches)
    )
    for rows in batched(extracted_files, RECORDS_PER_BLOCK):
        yield pa.RecordBatch.from_pylist(list(rows), FILE_SCHEMA)


def file_name(member: str) -> str:
    """Encode a member name as a single path segment to prevent path traversal."""
    name = quote(member, safe="")
    return (
        name
        if len(name) <= MAX_FILE_NAME_LENGTH
        else hashlib.sha256(name.encode()).hexdigest()
    )


def _iter_table_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each archive's distinct table members. A duplicate name resolves to its last entry."""
    for batch in batches:
        for snapshot, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        ):
            with zipfile.ZipFile(io.BytesIO(payload.as_py())) as archive:
                for member in dict.fromkeys(archive.namelist()):
                    if member.endswith(".txt"):
                        yield snapshot, archive, member


def _iter_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo | str
) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def _can_decompress(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> bool:
    try:
        for _ in _iter_chunks(archive, entry):
            pass
    except MemoryError:
        raise
    except Exception:
        return False
    return True


def _extract_member(
    archive: zipfile.ZipFile,
    member: str,
    fs: FileSystem,
    staging_dir: str,
    target_dir: str,
) -> dict:
    """Extract a member via a staging file so that a failure leaves no partial file in ``target_dir``."""
    staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    n_bytes = 0
    with fs.open_output_stream(staging_path, compression=None) as output:
        for chunk in _iter_chunks(archive, member):
            output.write(chunk)
            digest.update(chunk)
            n_bytes += len(chunk)
    fs.create_dir(target_dir)
    fs.move(staging_path, f"{target_dir}/{file_name(member)}")
    return {"member": member, "n_bytes": n_bytes, "sha256": digest.hexdigest()}
