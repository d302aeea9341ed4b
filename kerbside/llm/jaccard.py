"""Exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

Pairwise document overlaps are the product of the incidence matrix and its transpose. Bounds derived
from the set sizes prune the blocks of that product that cannot contain a matching pair (an edge):

1. ``incidence`` prunes rows with too few shared shingles. Identical rows are deduplicated.
2. Prefix filtering: matching rows share one of their rarest columns. Each such column selects one
   of its rows as an anchor, and the rows that pass its size filter join that anchor's group.
3. Each group is split into blocks of bounded size. Each tile (a pair of blocks) computes its
   overlaps and keeps the pairs that meet the minimum overlap for their set sizes.

A document's set is its distinct ``width``-word shingles, with ASCII letters lowercased; a shorter
document has a single shingle. Documents with no words or a null id never match. Rows with the same
id are treated as one document with the union of their edges. The threshold is inclusive.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.incidence import build_incidence_matrix
from kerbside.llm.sparse_product import Block, overlap_counts
from kerbside.llm.support.arrays import iter_sorted_groups
from kerbside.operators.graph import connected_components
from kerbside.operators.graph_tasks import find_component_roots
from kerbside.operators.joins import get_shuffle_partitions, prepare_for_skew_join
from kerbside.sources.scratch import materialize

_TILE_KEY = ["anchor", "left", "right"]
_FOREST_SCHEMA = "source long, target long"
_EDGES_PER_BATCH = 1 << 16

# Builds output rows from a tile, the two row indices of each edge, and the edges' overlap counts.
_EdgeFormatter = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch
]


@dataclass(frozen=True)
class BlockingConfig:
    """Block size limits that bound per-task memory. They do not affect results."""

    text_bytes: int = 8 << 20
    rows: int = 1024
    entries: int = 1 << 20


class JaccardJoin:
    """Similarity self-join on document ``text``. The constructor materializes the matrix."""

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        blocking: BlockingConfig = BlockingConfig(),
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._documents = documents
        self._blocking = blocking
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._matrix = build_incidence_matrix(
            documents, width, self._threshold, blocking.text_bytes
        )
        self._linkable = self._matrix.filter(F.col("n_shared") > 0)
        representative = F.min(
            F.struct("doc_id", "row", "n_shingles", "n_shared", "prefix")
        ).alias("first")
        representatives = self._linkable.groupBy("digest").agg(representative)
        self._sets = materialize(representatives.select("digest", "first.*"))
        self._members = materialize(self._group_by_anchor())

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` with a duplicate shingle set to its ``representative`` (minimum id)."""
        representatives = self._sets.select(
            "digest", F.col("doc_id").alias("representative")
        )
        pairs = self._linkable.join(representatives, "digest").select(
            "doc_id", "representative"
        )
        return materialize(pairs.filter(F.col("doc_id") != F.col("representative")))

    def pairs(self) -> DataFrame:
        """Return all edges between representatives: ``doc_a < doc_b``, ``overlap``, ``jaccard``."""
        assignments = self._all_tiles(
            self._members.withColumn("is_settled", F.lit(False))
        )
        schema = "doc_a long, doc_b long, overlap long, jaccard double"
        return (
            self._multiply(assignments, _to_pair_batch, schema)
            .filter("doc_a != doc_b")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id).

        Tiles emit spanning forests instead of all their edges. Diagonal tiles are computed first,
        which connects most of a large group of near-duplicates. The group's remaining tiles are
        computed next, skipping those that fall entirely within its largest component.
        """
        pivot = F.max(F.struct("slack", "row"))["row"].alias("pivot")
        n_blocks = F.ceil(F.sum("weight") / self._blocking.entries).alias("blocks")
        groups = materialize(self._members.groupBy("anchor").agg(n_blocks, pivot))
        edges = self._multiply(
            self._diagonal_tiles(groups), _to_forest_batch, _FOREST_SCHEMA
        )
        if not (large_groups := groups.filter(F.col("blocks") > 1)).isEmpty():
            edges = materialize(connected_components(edges))
            members = _flag_settled_rows(
                self._members.join(large_groups, "anchor", "left_semi"), edges
            )
            edges = self._multiply(
                self._all_tiles(members), _to_forest_batch, _FOREST_SCHEMA
            ).union(edges)
        roots = materialize(connected_components(edges.union(self.copies())))
        min_ids = roots.groupBy("root").agg(F.min("node").alias("least"))
        labels = roots.join(prepare_for_skew_join(min_ids), "root").withColumnRenamed(
            "node", "doc_id"
        )
        component_id = F.coalesce("least", "doc_id").alias("component_id")
        return self._matrix.join(labels, "doc_id", "left").select(
            "doc_id", "n_shingles", component_id
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the minimum id in each component.

        Ties on id are broken by ascending text. Columns are unchanged, and all rows with a null
        id are kept.
        """
        is_min_id = F.col("doc_id") == F.col("component_id")
        id_counts = self.components().groupBy("doc_id", "component_id").count()
        duplicate_ids = materialize(
            id_counts.filter(~is_min_id | (F.col("count") > 1)).dropna()
        )
        rows = self._documents.select("doc_id", F.struct("*").alias("row"))
        deduplicated = rows.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti")
        if not (repeated_min_ids := duplicate_ids.filter(is_min_id)).isEmpty():
            row_number = F.row_number().over(
                Window.partitionBy("doc_id").orderBy("row.text")
            )
            ranked = rows.join(repeated_min_ids, "doc_id", "left_semi").withColumn(
                "place", row_number
            )
            deduplicated = deduplicated.union(
                ranked.filter(F.col("place") == 1).drop("place")
            )
        return deduplicated.select("row.*")

    def _group_by_anchor(self) -> DataFrame:
        """Assign rows to ``anchor`` groups, with each row's block ``weight`` and size ``slack``.

        Positional filtering: the overlap of two rows is at most the number of columns either has
        left from their first shared column. This gives ``reach``, the maximum size of a row's match
        in that column. The row with the longest prefix is chosen as the anchor, so that a cluster
        of near-duplicates has few anchors.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        min_weight = self._blocking.entries // self._blocking.rows
        entries = self._sets.select(
            "*",
            F.size("prefix").alias("n_prefix"),
            F.posexplode("prefix").alias("place", "column"),
        ).withColumn(
            "reach",
            F.expr(
                f"(n_shared - place) * {numerator + denominator} div {numerator} - n_shingles"
            ),
        )
        column_stats = entries.groupBy("column").agg(
            F.max(F.struct("n_prefix", "row"))["row"].alias("anchor"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("farthest"),
            F.count("*").alias("n_rows"),
        )
        return (
            entries.join(
                prepare_for_skew_join(
                    column_stats.filter("n_rows > 1 AND smallest <= farthest")
                ),
                "column",
            )
            .filter("reach >= smallest AND n_shingles <= farthest")
            .withColumn("weight", F.greatest("n_shared", F.lit(min_weight)))
            .groupBy("anchor", "row", "doc_id", "weight")
            .agg(F.max(F.col("reach") - F.col("n_shingles")).alias("slack"))
        )

    def _diagonal_tiles(self, groups: DataFrame) -> DataFrame:
        """Hash each row to a block of its group, replicating the pivot (most central row) to all.

        Large groups are hash-partitioned twice, so that shared rows connect their blocks.
        """
        n_blocks = F.col("blocks")
        salts = F.sequence(F.lit(0), (n_blocks > 1).cast("int"))
        hashed_blocks = F.transform(
            salts,
            lambda salt: salt * n_blocks + F.pmod(F.xxhash64(salt, "row"), n_blocks),
        )
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        block = F.explode(
            F.when(F.col("row") == F.col("pivot"), all_blocks).otherwise(hashed_blocks)
        )
        assignments = self._members.join(groups, "anchor").select(
            "anchor", "row", block.alias("block")
        )
        return assignments.selectExpr(
            "*", "block AS first_partner", "block AS last_partner"
        )

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Assign rows to blocks, and pair all blocks in a group except settled with settled.

        Unsettled ("open") rows fill a group's first blocks. When there are few of them, they are
        cheap to replicate, so settled rows use smaller blocks.
        """
        is_settled = F.col("is_settled")
        row_hash = F.xxhash64("row")
        max_entries = self._blocking.entries
        unsettled_weight = F.sum(F.when(is_settled, 0).otherwise(F.col("weight")))
        settled_block_size = F.least(
            F.greatest(unsettled_weight, F.lit(max_entries / 8)), F.lit(max_entries)
        )
        block_counts = members.groupBy("anchor").agg(
            F.ceil(unsettled_weight / max_entries).alias("open"),
            F.ceil((F.sum("weight") - unsettled_weight) / settled_block_size).alias(
                "settled"
            ),
        )
        n_unsettled = F.col("open")
        n_settled = F.col("settled")
        block = F.when(is_settled, n_unsettled + F.pmod(row_hash, n_settled)).otherwise(
            F.pmod(row_hash, n_unsettled)
        )
        n_partners = F.when(is_settled, n_unsettled).otherwise(n_unsettled + n_settled)
        return members.join(
            prepare_for_skew_join(block_counts.filter(n_unsettled > 0)), "anchor"
        ).select(
            "anchor",
            "row",
            block.alias("block"),
            F.lit(0).alias("first_partner"),
            (n_partners - 1).alias("last_partner"),
        )

    def _multiply(
        self, assignments: DataFrame, report: _EdgeFormatter, schema: str
    ) -> DataFrame:
        """Shuffle each row to one tile per partner block and return edges formatted by ``report``."""
        partner = F.explode(F.sequence("first_partner", "last_partner"))
        tiles = (
            assignments.join(
                self._linkable.select("row", "doc_id", "n_shingles", "columns"), "row"
            )
            .withColumn("partner", partner)
            .withColumn("left", F.least("block", "partner"))
            .withColumn("right", F.greatest("block", "partner"))
            .select(*_TILE_KEY, "block", "doc_id", "n_shingles", "columns")
            .repartition(get_shuffle_partitions(assignments), *_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY, "block")
        )
        return tiles.mapInArrow(
            partial(_find_edges, threshold=self._threshold, report=report), schema
        )


def _flag_settled_rows(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``is_settled``, which is true for rows in their group's largest component by weight."""
    with_roots = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    )
    weights = with_roots.groupBy("anchor", "root").agg(F.sum("weight").alias("weight"))
    largest_components = weights.groupBy("anchor").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main")
    )
    joined = with_roots.join(materialize(largest_components), "anchor")
    return joined.withColumn("is_settled", F.col("root") == F.col("main"))


def _find_edges(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, report: _EdgeFormatter
) -> Iterator[pa.RecordBatch]:
    """Find the edges in each tile of a partition, buffering the output into larger batches."""
    numerator, denominator = threshold.as_integer_ratio()
    buffer, n_buffered = [], 0
    for tile in iter_sorted_groups(batches, _TILE_KEY):
        is_diagonal = tile["left"][0] == tile["right"][0]
        n_left = int(
            np.searchsorted(tile["block"].to_numpy(), tile["left"][0].as_py(), "right")
        )
        right_offset = 0 if is_diagonal else n_left
        left = Block.of(tile["columns"][:n_left])
        overlaps = overlap_counts(
            left, left if is_diagonal else Block.of(tile["columns"][n_left:])
        )
        sizes = tile["n_shingles"].to_numpy()
        size_sums = np.add.outer(sizes[:n_left], sizes[right_offset:])
        is_edge = overlaps * (numerator + denominator) >= numerator * size_sums
        left_rows, right_rows = np.nonzero(
            np.triu(is_edge, 1) if is_diagonal else is_edge
        )
        buffer.append(
            report(
                tile,
                left_rows,
                right_rows + right_offset,
                overlaps[left_rows, right_rows],
            )
        )
        if (n_buffered := n_buffered + len(buffer[-1]) + 1) >= _EDGES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_pair_batch(
    tile: pa.RecordBatch, ones: np.ndarray, others: np.ndarray, overlaps: np.ndarray
) -> pa.RecordBatch:
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    return pa.record_batch(
        {
            "doc_a": np.minimum(ids[ones], ids[others]),
            "doc_b": np.maximum(ids[ones], ids[others]),
            "overlap": overlaps,
            "jaccard": overlaps / (sizes[ones] + sizes[others] - overlaps),
        }
    )


def _to_forest_batch(
    tile: pa.RecordBatch, ones: np.ndarray, others: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    ids = tile["doc_id"].to_numpy()
    roots = ids[find_component_roots(len(ids), ones, others)]
    return pa.record_batch({"source": ids[ids != roots], "target": roots[ids != roots]})
