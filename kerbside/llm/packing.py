"""Sequence packing using best-fit decreasing over a merge tree of partitions.

Each partition packs its own pieces, longest first, into the fullest bin that has enough space.
Nearly full bins are finalized. The rest are carried up the tree, where the bins from several
partitions become the items of the next round, until one partition remains.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import union_all
from kerbside.sources.scratch import materialize

_PLACEMENT_SCHEMA = (
    "part long, item long, length long, sequence_id long, offset long, is_final boolean"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    min_fill: float = 0.99,
    partition_pieces: int = 16_384,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Pieces are hash-partitioned, so each partition gets a similar length distribution regardless
    of input order. A partition carries over its least full bins, as many as keep its parent within
    ``partition_pieces`` too. The fuller bins, which gain the least from repacking, are finalized.

    Every row is assigned exactly once, including duplicates, and other columns are never sent to
    Python workers. A null ``length`` counts as 0; a negative length or one above ``capacity``
    raises an error.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError("capacity must be positive, and fan_in at least 2")
    item_id = F.monotonically_increasing_id().alias("item")
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = materialize(input_df.select(F.struct("*").alias("row"), item_id))
    n_partitions = max(math.ceil(indexed_df.count() / partition_pieces), 1)
    pending_df = indexed_df.select(
        F.pmod(F.xxhash64("item"), F.lit(n_partitions)).alias("part"),
        "item",
        F.coalesce(F.col("row.length").cast("long"), F.lit(0)).alias("length"),
        F.col("item").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )

    def repack(df: DataFrame, max_carryover: int) -> DataFrame:
        def pack_group(table: pa.Table) -> pa.Table:
            return _pack_partition(table, capacity, min_fill * capacity, max_carryover)

        return df.groupBy("part").applyInArrow(pack_group, _PLACEMENT_SCHEMA)

    finalized_dfs = []
    while n_partitions > 1:
        packed_df = materialize(repack(pending_df, partition_pieces // fan_in))
        finalized_dfs.append(packed_df.filter("is_final"))
        n_partitions = math.ceil(n_partitions / fan_in)
        pending_df = packed_df.filter("NOT is_final").withColumn(
            "part", F.col("part") % n_partitions
        )
    placements_df = union_all([*finalized_dfs, repack(pending_df, 0)])
    return indexed_df.join(placements_df, "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces.alias("pieces"))
    doc_ids = F.col("pieces.doc_id")
    lengths = F.col("pieces.length")
    return sequences_df.select(
        "sequence_id",
        ids.alias("ids"),
        doc_ids.alias("doc_ids"),
        lengths.alias("lengths"),
    )


def pack_best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in the bin."""
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    free_spaces, bins_by_space = [], defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space, bin_id = capacity, item
        if (best_fit_idx := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                del free_spaces[best_fit_idx]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_space[free_space - size].append(bin_id)
    return bins, offsets


def _pack_partition(
    pieces: pa.Table, capacity: int, fill_threshold: float, max_carryover: int
) -> pa.Table:
    """Run one packing round, treating each existing bin as an indivisible item."""
    lengths = pieces["length"].to_numpy()
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"Pieces must have a length from 0 to {capacity}")
    sequence_ids, item_idx = np.unique(
        pieces["sequence_id"].to_numpy(), return_inverse=True
    )
    bins, offsets = pack_best_fit(
        np.bincount(item_idx, lengths).astype(np.int64), capacity
    )
    bin_idx = bins[item_idx]
    bin_sizes = np.bincount(bin_idx, lengths)
    n_pieces = np.bincount(bin_idx)
    bins_by_size = np.argsort(bin_sizes, kind="stable")
    is_final = bin_sizes >= fill_threshold
    is_final[bins_by_size[np.cumsum(n_pieces[bins_by_size]) > max_carryover]] = True
    passthrough = {name: pieces[name] for name in ("part", "item", "length")}
    offset = pieces["offset"].to_numpy() + offsets[item_idx]
    placement = {
        "sequence_id": sequence_ids[bin_idx],
        "offset": offset,
        "is_final": is_final[bin_idx],
    }
    return pa.table(passthrough | placement)
