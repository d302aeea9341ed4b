"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2014).

Each code is split into ``m`` segments, with one hash table per segment. A query probes each table
in turn at Hamming radius 0, then at radius 1, and so on. After step ``s`` (zero-based), any unseen
code differs from the query in more than ``s`` bits in total. The search can therefore stop as soon
as the kth verified distance is at most ``s``, without missing any ties.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.support.arrays import (
    slice_by_weight,
    flatten_column,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from kerbside.llm.support.search import (
    prune_candidates,
    deduplicate_points,
    rank_top_k,
    search_in_tiles,
)
from kerbside.sources.scratch import materialize_all

_LOOKUP_BATCH_SIZE = 1 << 18
# Results are packed into an int64 (distance in the high bits, row in the low bits) to sort by both.
_ROW_BITS = 32
_NO_RESULT = np.iinfo(np.int64).max


def sign_code(vector: Column) -> Column:
    """Binarize a vector to one bit per component (1 if positive), zero-padded to whole bytes.

    Returns null if the vector is null, empty, or contains a null or non-finite value.
    """

    def encode_byte(offset: Column) -> Column:
        bits = (
            F.when(F.get(vector, offset + bit) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    hex_bytes = F.transform(
        F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8)), encode_byte
    )
    is_valid = (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_valid, F.unhex(F.array_join(hex_bytes, "")))


def nearest_by_hamming(
    codes: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    code_column: str = "code",
    tile_codes: int = 1 << 20,
) -> DataFrame:
    """Find each query's exact ``k`` nearest codes as ``query_id``, ``rank``, id and ``distance``.

    Codes are binary values; shorter ones are zero-padded. Ties are broken by the smaller id, and a
    query never matches its own id. If there are fewer than ``k`` candidates, all are returned. Null
    ids and codes are ignored, and ids are deduplicated. Each task indexes about ``tile_codes`` codes.
    """
    if k < 1:
        raise ValueError("k must be positive")
    code, block = F.col(code_column), F.lit(0)
    points, query_points = materialize_all(
        prune_candidates(deduplicate_points(codes, id_column, code), k).withColumn(
            "block", block
        ),
        deduplicate_points(queries, id_column, code).withColumn("block", block),
    )
    schema = "query_id long, id long, distance int"
    candidates = search_in_tiles(
        points, query_points, partial(_search_tile, k=k), schema, tile_codes
    )
    nearest = rank_top_k(candidates, F.asc("distance"), k)
    return nearest.select("query_id", "rank", F.col("id").alias(id_column), "distance")


class MultiIndex:
    """Per-segment hash tables over codes given as rows of bytes, with about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        self._words = _words(codes)
        self._n_bits = 8 * codes.shape[1]
        n_segments = math.ceil(self._n_bits / min(max(len(codes).bit_length(), 4), 22))
        boundaries = (
            self._n_bits * segment // n_segments for segment in range(n_segments + 1)
        )
        self._segments = list(pairwise(boundaries))
        self._tables = []
        for start, stop in self._segments:
            keys = _extract_segment(codes, start, stop)
            sizes = np.bincount(keys, minlength=1 << (stop - start))
            rows = np.argsort(keys).astype(np.int32)
            self._tables.append((lengths_to_offsets(sizes).astype(np.int32), rows))

    def nearest(
        self, queries: np.ndarray, k: int, skipped: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query index, row, distance) arrays, excluding each query's ``skipped`` row."""
        query_words = _words(queries)
        top_k = np.full((len(queries), k), _NO_RESULT)
        active = np.arange(len(queries))
        for step in range(self._n_bits + 1):
            for query_idx, rows in self._candidates(queries, active, step):
                bit_counts = np.bitwise_count(
                    self._words[rows] ^ query_words[query_idx]
                )
                results = bit_counts.sum(axis=1, dtype=np.int64) << _ROW_BITS | rows
                is_better = (results < top_k[query_idx, -1]) & (
                    rows != skipped[query_idx]
                )
                _merge_top_k(top_k, query_idx[is_better], results[is_better])
            active = active[top_k[active, -1] >> _ROW_BITS > step]
            if not len(active):
                break
        query_idx, ranks = np.nonzero(top_k != _NO_RESULT)
        distances, rows = np.divmod(top_k[query_idx, ranks], 1 << _ROW_BITS)
        return query_idx, rows, distances

    def _candidates(
        self, queries: np.ndarray, active: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, row) whose segments differ by exactly this step's radius."""
        radius, segment = divmod(step, len(self._segments))
        (start, stop), (offsets, rows) = self._segments[segment], self._tables[segment]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << (stop - start))) == radius
        )
        for query_batch in slice_by_weight(
            np.full(len(active), len(flip_masks)), _LOOKUP_BATCH_SIZE
        ):
            buckets = (
                _extract_segment(queries[active[query_batch]], start, stop)[:, None]
                ^ flip_masks
            ).ravel()
            query_idx = np.repeat(active[query_batch], len(flip_masks))
            bucket_starts = offsets[buckets]
            sizes = offsets[buckets + 1] - bucket_starts
            for batch in slice_by_weight(sizes, _LOOKUP_BATCH_SIZE):
                yield np.repeat(query_idx[batch], sizes[batch]), rows[
                    concat_ranges(bucket_starts[batch], sizes[batch])
                ]


def _search_tile(points: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    points = points.sort_by("id")
    ids = points["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    data, offsets = flatten_column(
        pa.chunked_array(points["point"].chunks + queries["point"].chunks)
    )
    data_mask = np.arange(np.diff(offsets).max(initial=1)) < np.diff(offsets)[:, None]
    codes = np.zeros(data_mask.shape, np.uint8)
    codes[data_mask] = data
    self_match_rows = np.where(
        np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
    )
    query_idx, rows, distances = MultiIndex(codes[: len(ids)]).nearest(
        codes[len(ids) :], k, self_match_rows
    )
    columns = [query_ids[query_idx], ids[rows], distances.astype(np.int32)]
    return pa.table(columns, ["query_id", "id", "distance"])


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, results: np.ndarray) -> None:
    """Merge results into each query's sorted top k in place, skipping duplicates from other tables."""
    is_new = (top_k[query_idx] != results[:, None]).all(axis=1)
    affected_queries = np.unique(query_idx)
    k = top_k.shape[1]
    merged_idx = np.concatenate([np.repeat(affected_queries, k), query_idx[is_new]])
    candidates = np.concatenate([top_k[affected_queries].ravel(), results[is_new]])
    order = np.lexsort((candidates, merged_idx))
    top_k[affected_queries] = candidates[order][
        np.flatnonzero(is_run_start(merged_idx[order]))[:, None] + np.arange(k)
    ]


def _extract_segment(codes: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return bits ``start`` to ``stop - 1`` of each code as an integer."""
    value = np.zeros(len(codes), np.int64)
    for byte in range(start // 8, (stop + 7) // 8):
        value = value << 8 | codes[:, byte]
    return value >> (-stop % 8) & ((1 << (stop - start)) - 1)


def _words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
