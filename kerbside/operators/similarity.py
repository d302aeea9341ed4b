"""Exact all-pairs Jaccard similarity join using prefix filtering.

If the items of every set are sorted by ascending frequency, two similar sets must share an item in
their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). An
item that appears in most sets, such as a hub, sorts last and generates no candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import set_fingerprint
from kerbside.operators.joins import prepare_for_skew_join, tiled_join
from kerbside.operators.sequences import BLOCK_ROWS, Sequences, sum_before
from kerbside.sources.scratch import materialize

# Keeps a product such as 0.6 * 5 from being rounded up past its exact value.
_EPSILON = 1e-9


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return each similar pair ``set_id < other_set_id`` with ``n_shared`` and ``similarity``.

    ``members`` has ``set_id`` and ``item`` columns. Identical sets are deduplicated and searched
    once, through a representative (``leader``).
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    members = materialize(members.select("set_id", "item").distinct())
    fingerprints = members.groupBy("set_id").agg(set_fingerprint("item").alias("print"))
    leaders = fingerprints.groupBy("print").agg(F.min("set_id").alias("leader"))
    sets = materialize(
        fingerprints.join(prepare_for_skew_join(leaders), "print").select(
            "set_id", "leader", "print.size"
        )
    )
    distinct_sets = sets.filter(F.col("set_id") == F.col("leader"))
    items = _rank_items_by_frequency(members, distinct_sets)
    self_pairs = distinct_sets.select("leader", "leader", "size", F.lit(1.0))
    leader_pairs = _verify_candidates(
        _candidates(items, threshold), items, threshold
    ).union(self_pairs)
    other_sets = sets.select(
        F.col("set_id").alias("other"), F.col("leader").alias("other_leader")
    )
    return (
        tiled_join(leader_pairs.join(sets, "leader"), other_sets, ["other_leader"])
        .filter(
            (F.col("leader") != F.col("other_leader"))
            | (F.col("set_id") < F.col("other"))
        )
        .select(
            F.least("set_id", "other").alias("set_id"),
            F.greatest("set_id", "other").alias("other_set_id"),
            "n_shared",
            "similarity",
        )
    )


def _rank_items_by_frequency(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each leader's items with their zero-based rank by ascending frequency (``rarer``)."""
    items = members.join(sets, "set_id").select("leader", "size", "item")
    item_counts = items.join(
        prepare_for_skew_join(items.groupBy("item").count()), "item"
    )
    item_hash = F.xxhash64("item")
    is_large_set = F.col("size") > BLOCK_ROWS
    block = None
    if not sets.filter(is_large_set).isEmpty():
        block = F.when(
            is_large_set, F.col("count") * 1024 + F.shiftright(item_hash, 54)
        ).otherwise(0)
    item_counts = item_counts.withColumn("rarity", F.struct("count", item_hash, "item"))
    ranked = Sequences(item_counts, ["leader"], "rarity", block).scan(
        rarer=sum_before(F.lit(1))
    )
    return materialize(ranked.select("leader", "size", "item", "rarer"))


def _candidates(items: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs. ``other_leader`` is the smaller set, so its prefix can be shorter."""

    def select_prefix(overlap_ratio: float) -> DataFrame:
        return items.filter(
            F.col("rarer") <= F.col("size") - _min_overlap(overlap_ratio, "size")
        )

    other_prefixes = select_prefix(2 * threshold / (1 + threshold)).select(
        "item", F.col("leader").alias("other_leader"), F.col("size").alias("other_size")
    )
    size = F.col("size")
    other_size = F.col("other_size")
    other_sorts_first = (other_size < size) | (
        (other_size == size) & (F.col("other_leader") < F.col("leader"))
    )
    return (
        tiled_join(select_prefix(threshold), other_prefixes, ["item"])
        .filter(other_sorts_first & (other_size >= _min_overlap(threshold, "size")))
        .select("leader", "other_leader", (size + other_size).alias("both_sizes"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    other_items = items.select(F.col("leader").alias("other_leader"), "item")
    similarity = F.col("n_shared") / (F.col("both_sizes") - F.col("n_shared"))
    return (
        candidates.join(other_items, "other_leader")
        .join(items, ["leader", "item"], "left_semi")
        .groupBy("leader", "other_leader", "both_sizes")
        .agg(F.count("*").alias("n_shared"))
        .select("leader", "other_leader", "n_shared", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _min_overlap(share: float, size_col: str) -> Column:
    return F.ceil(F.col(size_col) * (share - _EPSILON))
