"""Build the sparse document-by-shingle incidence matrix, pruned for a Jaccard self-join.

The matrix is built in row blocks and shuffled as packed tiles to column blocks, which compute the
document frequency of each shingle (word n-gram). A shingle that occurs in only one document cannot
contribute to an overlap, so it is dropped before the shuffle back to row blocks. A row remains a
candidate only if it has enough shared shingles to reach the threshold.

Row blocks pre-aggregate shingle counts to limit skew: even the most frequent shingle adds only one
entry per row block to the count. Set sizes use 64-bit hashes; column ids are their top 48 bits.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.support.arrays import (
    to_binary_column,
    slice_by_weight,
    byte_lengths,
    flatten_column,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from kerbside.llm.support.words import GOLDEN_RATIO_64, hash_words, mix_bits
from kerbside.operators.joins import get_shuffle_partitions
from kerbside.sources.scratch import materialize

# Each entry is packed into a uint64: column id in the high bits, block-local row in the low bits.
_ROW_BITS, _COLUMN_BITS = 16, 48
_ROW_MASK = (1 << _ROW_BITS) - 1
_BLOCK_BITS_PER_TASK = 20
_CHUNK_BYTES = 1 << 18
_ROW_HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("size", "<i8"), ("digest", "<u8", 2)]
)

# `firsts` holds each column's first entry and `numbers` its count (later its frequency bucket).
# Remaining entries (`further`) and row headers (`heads`) are split evenly across the tiles and
# passed through unchanged to their row block.
_TILE_SCHEMA = """row_block long, column_block long, firsts binary, numbers binary,
    further binary, heads binary"""
_ROW_SCHEMA = """row long, doc_id long, n_shingles long, digest binary, n_shared long,
    prefix array<long>, columns binary"""


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the count per text.

    ASCII letters are lowercased. A shingle is ``width`` consecutive words; a shorter text produces
    a single shingle containing all its words.
    """
    word_hashes, n_words = hash_words(texts, lower=True)
    # Zero-pad each text so that shingles never span two texts.
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    ngram_hashes = padded[: padded_offsets[-1]]
    for shift in range(1, width):
        ngram_hashes = (
            ngram_hashes * GOLDEN_RATIO_64 + padded[shift : padded_offsets[-1] + shift]
        )
    n_ngrams = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix_bits(ngram_hashes[concat_ranges(padded_offsets[:-1], n_ngrams)])
    offsets = lengths_to_offsets(n_ngrams)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][n_ngrams > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def build_incidence_matrix(
    documents: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Materialize the matrix, with a unique ``row``, ``doc_id`` and ``n_shingles`` per document.

    Candidate rows also have ``n_shared`` > 0, a ``digest`` of their full shingle set, and their
    shared ``columns`` as sorted 64-bit integers, rarest shingles first. Any two rows that meet
    the threshold have at least one ``prefix`` column in common (prefix filtering).

    Each row block or column block covers roughly ``block_bytes`` of text.
    """
    texts = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts)
    n_column_blocks = max(math.ceil(n_bytes / block_bytes), 2 * n_partitions)

    def build_partition_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_row_bytes = math.ceil(block_bytes / _ROW_MASK)
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_weight(
                byte_lengths(batch["text"]).clip(min_row_bytes), block_bytes
            )
        )
        first_block_id = TaskContext.get().partitionId() << _BLOCK_BITS_PER_TASK
        for block_id, block in enumerate(blocks, first_block_id):
            yield _tiles(block, block_id, width, n_column_blocks)

    # Sort so that row ids are deterministic across task retries.
    tiles = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_partition_tiles, _TILE_SCHEMA
    )
    by_column = tiles.repartition(n_partitions, "column_block").groupBy("column_block")
    pruned_tiles = by_column.applyInArrow(_keep_shared_columns, _TILE_SCHEMA)
    by_row = pruned_tiles.repartition(n_partitions, "row_block").groupBy("row_block")
    return materialize(
        by_row.applyInArrow(lambda tiles: _rows(tiles, threshold), _ROW_SCHEMA)
    )


def _tiles(
    block: pa.RecordBatch, block_id: int, width: int, n_column_blocks: int
) -> pa.RecordBatch:
    texts = block["text"]
    headers = np.zeros(len(block), _ROW_HEADER_DTYPE)
    entry_chunks = []
    headers["doc_id"], headers["has_id"] = (
        block["doc_id"].fill_null(0),
        block["doc_id"].is_valid(),
    )
    for chunk in slice_by_weight(byte_lengths(texts), _CHUNK_BYTES):
        shingles, sizes = hash_shingle_sets(texts[chunk], width)
        headers["size"][chunk] = sizes
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        for digest_index, hashes in enumerate((shingles, mix_bits(shingles))):
            headers["digest"][chunk][sizes > 0, digest_index] = np.add.reduceat(
                hashes, starts
            )
        rows = np.repeat(np.arange(chunk.start, chunk.stop, dtype=np.uint64), sizes)
        entry_chunks.append(shingles >> _ROW_BITS << _ROW_BITS | rows)
    entries = np.concatenate(entry_chunks)
    entries.sort()
    entries = entries[is_run_start(entries)]
    is_first = is_run_start(entries >> _ROW_BITS)
    first_entries = entries[is_first]
    counts = np.diff(np.flatnonzero(is_first), append=len(entries)).astype(np.uint16)

    column_blocks = ((first_entries >> 32) * n_column_blocks >> 32).view(np.int64)
    # A block with no shingles still emits one tile to preserve its row headers.
    column_blocks = (
        column_blocks if len(column_blocks) else np.array([block_id % n_column_blocks])
    )
    starts = np.flatnonzero(is_run_start(column_blocks))
    offsets = np.append(starts, len(first_entries))
    split_indices = np.arange(len(starts) + 1)

    def split_evenly(values: np.ndarray) -> pa.Array:
        return to_binary_column(values, split_indices * len(values) // len(starts))

    return pa.record_batch(
        {
            "row_block": np.full(len(starts), block_id),
            "column_block": column_blocks[starts],
            "firsts": to_binary_column(first_entries, offsets),
            "numbers": to_binary_column(counts, offsets),
            "further": split_evenly(entries[~is_first]),
            "heads": split_evenly(headers),
        }
    )


def _keep_shared_columns(tiles: pa.Table) -> pa.Table:
    """Drop columns that occur in only one document and bucket the rest by log document frequency."""
    first_entries, offsets = flatten_column(tiles["firsts"], np.uint64)
    order = np.argsort(first_entries)
    starts = np.flatnonzero(is_run_start(first_entries[order] >> _ROW_BITS))
    counts = flatten_column(tiles["numbers"], np.uint16)[0]
    doc_freqs = np.add.reduceat(counts[order], starts, dtype=np.int64)
    freq_buckets = np.empty(len(first_entries), np.uint8)
    freq_buckets[order] = np.repeat(
        (4 * np.log2(doc_freqs)).astype(np.uint8),
        np.diff(starts, append=len(first_entries)),
    )
    is_shared = freq_buckets > 0
    offsets = lengths_to_offsets(is_shared)[offsets]
    columns = dict(zip(tiles.column_names, tiles.columns))
    columns["firsts"] = to_binary_column(first_entries[is_shared], offsets).cast(
        tiles["firsts"].type
    )
    columns["numbers"] = to_binary_column(freq_buckets[is_shared], offsets).cast(
        tiles["numbers"].type
    )
    return pa.table(columns)


def _rows(tiles: pa.Table, threshold: Fraction) -> pa.Table:
    tiles = tiles.sort_by("column_block")
    first_entries, remaining_entries = (
        flatten_column(tiles[name], np.uint64)[0] for name in ("firsts", "further")
    )
    freq_buckets = flatten_column(tiles["numbers"])[0]
    headers = flatten_column(tiles["heads"], _ROW_HEADER_DTYPE)[0]
    entries = np.concatenate([first_entries, remaining_entries])
    freq_buckets = np.concatenate(
        [
            freq_buckets,
            freq_buckets[np.searchsorted(first_entries, remaining_entries) - 1],
        ]
    )
    rows = (entries & _ROW_MASK).astype(np.uint16)

    min_overlap = -(-headers["size"] * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(rows, minlength=len(headers))
    n_shared[(n_shared < min_overlap) | ~headers["has_id"]] = 0
    is_candidate = n_shared[rows] > 0
    columns = (
        freq_buckets[is_candidate].astype(np.uint64) << _COLUMN_BITS
        | entries[is_candidate] >> _ROW_BITS
    )
    column_order = np.argsort(columns)
    columns = columns[
        column_order[np.argsort(rows[is_candidate][column_order], kind="stable")]
    ].view(np.int64)
    offsets = lengths_to_offsets(n_shared)
    prefix_lengths = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
    prefixes = columns[concat_ranges(offsets[:-1], prefix_lengths)]
    digests = to_binary_column(
        headers["digest"][n_shared > 0].ravel(), 2 * lengths_to_offsets(n_shared > 0)
    )
    return pa.table(
        {
            "row": tiles["row_block"][0].as_py() << _ROW_BITS | np.arange(len(headers)),
            "doc_id": pa.array(headers["doc_id"].copy(), mask=~headers["has_id"]),
            "n_shingles": headers["size"].copy(),
            "digest": digests.cast(tiles["heads"].type),
            "n_shared": n_shared,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefixes
            ),
            "columns": to_binary_column(columns, offsets).cast(tiles["heads"].type),
        }
    )
