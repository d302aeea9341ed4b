"""Mix sources to target weights using systematic sampling, in pure Spark SQL.

A document's expected copy count is ``target / source_size``. Within each source, these counts are
cumulatively summed from a random offset, and a document is sampled once for each integer its
interval crosses. Its copy count is therefore its expected count rounded up or down. Documents are
ordered by size, so a source's sampled word count is within one longest document of its target.

A null source is treated as its own source. Documents with no words are never sampled. Rows with the
same id, source and text are not deduplicated: they sort together and split their copies evenly.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.running import add_prefix_sum
from kerbside.sources.scratch import materialize

# Decimal sums are exact in any order, so the sample does not depend on the partitioning.
_COPIES_TYPE = "decimal(24, 18)"
_OFFSET_STEPS = 1 << 40

# Adds a ``weight`` column to a materialized DataFrame with one row per ``source``.
type Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Splits ``budget`` times the total words by weight, capped at ``max_repeats`` epochs per source."""

    weighting: Weighting
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.when(F.lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(F.col("source").eqNullSafe(source), value)
        return sources.withColumn("weight", weight.otherwise(default_weight))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin to sources in code point order, null last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.isnull("source"))
        numbered = add_prefix_sum(flagged, "turn", F.lit(1), ["is_null", "source"])
        weight = F.lit(list(map(float, weights)))[
            (F.col("turn") % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def word_count(text: Column) -> Column:
    n_words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return n_words.cast("long")


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a materialized DataFrame of ``source`` and ``source_size``.

    Budget in excess of a source's cap is redistributed to the other sources until none exceeds its
    cap (water-filling). If every source is capped, the remaining budget is unused.
    """
    weighted = materialize(config.weighting(sources))
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            target = F.least(weight * scale, cap)
            return weighted.select("source", "source_size", target.alias("target"))
        scale = next_scale


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target`` and the sampled ``copies`` for each row."""
    copy_counts = _sample_copy_counts(documents, config)
    return copy_counts.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row repeated by its sampled copy count, with its columns unchanged."""
    copy_counts = materialize(
        _sample_copy_counts(documents, config)
        .groupBy(F.struct("doc_id", "content").alias("key"))
        .agg(F.sum("copies").alias("n_draws"), F.count("*").alias("n_rows"))
        .filter("n_draws > 0")
        .selectExpr(
            "key", "n_draws div n_rows AS copies", "n_draws % n_rows AS n_spare"
        )
    )
    rows = documents.select(
        F.struct("doc_id", _content_tiebreaker()).alias("key"),
        F.struct("*").alias("row"),
    )
    sampled = rows.join(copy_counts.filter("n_spare = 0"), "key").select(
        "row", "copies"
    )
    if not (with_remainder := copy_counts.filter("n_spare > 0")).isEmpty():
        duplicates = materialize(rows.join(with_remainder, "key"))
        numbered = add_prefix_sum(duplicates, "number", F.lit(1), [], within=["key"])
        sampled = sampled.union(
            numbered.selectExpr("row", "copies + int(number < n_spare)")
        )
    exploded = sampled.filter("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded.select("row.*")


def _sample_copy_counts(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    doc_sizes = materialize(
        documents.select("doc_id", "source", _content_tiebreaker(), size)
    )
    source_size = F.sum("size").alias("source_size")
    targets = compute_source_targets(
        materialize(doc_sizes.groupBy("source").agg(source_size)), config
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    join_condition = F.col("source").eqNullSafe(F.col("of"))
    with_rates = materialize(
        doc_sizes.join(targets.withColumnRenamed("source", "of"), join_condition)
        .withColumn("expected", sampling_rate.cast(_COPIES_TYPE))
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "doc_id", "content"))
        .drop("of")
    )
    sort_keys = ["size", "lot", "doc_id"]
    with_prefix_sum = add_prefix_sum(
        with_rates, "before", F.col("expected"), sort_keys, within=["source"]
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.lit(_OFFSET_STEPS))
        / _OFFSET_STEPS
    )
    start = F.col("before") + offset.cast(_COPIES_TYPE)
    n_copies = F.floor(start + F.col("expected")) - F.floor(start)
    return with_prefix_sum.withColumn("copies", n_copies.cast("int"))


def _content_tiebreaker() -> Column:
    """Hash the source and text to distinguish rows with the same id."""
    return F.xxhash64(
        F.isnull("source"), "source", F.coalesce("text", F.lit(""))
    ).alias("content")
