"""Graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

All algorithms run until convergence, with no iteration limit. Intermediate state is written to the
checkpoint directory, which truncates lineage and lets them survive the loss of any executor.
"""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators import graph_tasks
from kerbside.operators.joins import (
    laid_out_in_lists,
    get_shuffle_partitions,
    prepare_for_skew_join,
)
from kerbside.sources.scratch import materialize

# Iterations chained into one job before the state is checkpointed and tested for convergence.
STEPS_PER_JOB = 8

# A contracted graph with at most this many edges is finished in a single task.
MAX_LAST_EDGES = 100_000

# A node with at least this many outgoing edges is re-expanded only if its label has improved.
JUNCTION_MIN_EDGES = 32

JOBS_BEFORE_SHORTCUTS = 6
# Shortcuts only bypass nodes up to this degree, so each bypassed node adds at most four shortcuts.
_MAX_BYPASSED_EDGES = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``root`` that identifies its connected component.

    Edges are treated as undirected; pass an isolated node as a self-loop. Each task computes the
    components of its own edges, and conflicting root assignments form the next, contracted graph.
    Roots are chosen by a new hash at every level, so even a long chain needs only O(log n) levels.
    """
    schema = edges.select(
        F.col("source").alias("node"), F.col("source").alias("root")
    ).schema
    # The first level uses every shuffle partition; Spark sizes later levels by bytes.
    partition_args = [get_shuffle_partitions(edges)]
    edges, levels = materialize(edges.select("source", "target")), []
    for level in count():
        rank_cols = {
            f"{endpoint}_rank": F.xxhash64(F.lit(level), endpoint)
            for endpoint in edges.columns
        }
        if level and edges.count() <= MAX_LAST_EDGES:
            remaining_edges = edges.coalesce(1).withColumns(rank_cols)
            levels.append(
                materialize(remaining_edges.mapInArrow(graph_tasks.all_roots, schema))
            )
            break
        # Range partitioning co-locates a node's edges but can still split a high-degree node.
        undirected_edges = (
            edges.union(edges.select("target", "source"))
            .repartitionByRange(*partition_args, "source", "target")
            .sortWithinPartitions("source")
            .withColumns(rank_cols)
        )
        candidate_roots = materialize(
            undirected_edges.mapInArrow(graph_tasks.local_roots, schema)
        )
        parents = candidate_roots.groupBy("node").agg(F.min("root").alias("parent"))
        levels.append(parents)
        edges = materialize(
            candidate_roots.join(parents, "node")
            .filter(F.col("root") != F.col("parent"))
            .select(F.col("root").alias("source"), F.col("parent").alias("target"))
            .distinct()
        )
        partition_args = []
    roots = levels.pop().toDF("node", "root")
    for parents in reversed(levels):
        resolved = parents.join(
            prepare_for_skew_join(roots.toDF("parent", "root")), "parent", "left"
        )
        roots = resolved.select("node", F.coalesce("root", "parent").alias("root"))
    return roots


def shortest_paths(
    edges: DataFrame, start_nodes: DataFrame, max_cost: int | None = None
) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to each ``node``, with ties by ``hops``.

    ``edges`` must be materialized and have a non-negative integer ``cost``. ``start_nodes`` maps
    each origin to one or more nodes. Unreachable nodes and those beyond ``max_cost`` are omitted.

    Between checkpoints, only the frontier around newly improved labels is shuffled, not the edges
    or the full label set, and the edges of high-degree nodes are salted. The frontier includes the
    labels of junctions (see ``JUNCTION_MIN_EDGES``), so reaching one by a longer path does not
    re-expand everything downstream of it. Long-running searches add progressively longer shortcut
    edges, so a chain takes O(log n) jobs.
    """
    shortcuts = edges.select("source", "target", "cost", F.lit(1).alias("hops"))
    out_edges = shortcuts.withColumnRenamed("source", "node")
    junctions = materialize(
        out_edges.groupBy("node").count().filter(F.col("count") >= JUNCTION_MIN_EDGES)
    )

    def make_label(cost: Column, hops: Column, is_new: Column) -> Column:
        return F.struct(cost.alias("cost"), hops.alias("hops"), is_new.alias("is_new"))

    # On a tie the existing label sorts first, so a node is re-expanded only if its label improved.
    cost, hops, is_new = (F.col(f"label.{name}") for name in ("cost", "hops", "is_new"))
    is_real_edge = F.col("hops") > 0
    relaxed_label = F.min(
        make_label(cost + F.col("cost"), hops + F.col("hops"), is_real_edge)
    ).alias("label")
    within_max_cost = (
        F.lit(True) if max_cost is None else cost + F.col("cost") <= max_cost
    )
    self_loop = F.expr("array(struct(node AS target, 0 AS cost, 0 AS hops))")
    candidate_edges = F.inline(
        F.coalesce(F.when(is_new, F.concat("moves", self_loop)), self_loop)
    )

    initial_label = make_label(F.lit(0).cast("long"), F.lit(0), F.lit(True)).alias(
        "label"
    )
    labels = materialize(start_nodes.select("origin", "node", initial_label))
    with ExitStack() as stack:
        join_edges = stack.enter_context(laid_out_in_lists(out_edges, "node", "moves"))
        for n_jobs in count():
            if (frontier := labels.filter(is_new)).isEmpty():
                return labels.select("origin", "node", cost, hops)
            if n_jobs >= JOBS_BEFORE_SHORTCUTS and not shortcuts.isEmpty():
                shortcuts = materialize(_build_shortcut_edges(shortcuts))
                out_edges = out_edges.union(
                    shortcuts.select("source", "target", "cost", "hops")
                )
                stack.close()
                join_edges = stack.enter_context(
                    laid_out_in_lists(out_edges, "node", "moves")
                )
            frontier = frontier.unionByName(
                labels.filter(~is_new).join(junctions, "node", "left_semi")
            )
            for _ in range(STEPS_PER_JOB):
                expanded = (
                    join_edges(frontier)
                    .select("origin", "label", candidate_edges)
                    .filter(within_max_cost)
                )
                frontier = expanded.groupBy(
                    "origin", F.col("target").alias("node")
                ).agg(relaxed_label)
            candidate_labels = labels.withColumn(
                "label", make_label(cost, hops, F.lit(False))
            ).union(frontier)
            best_labels = candidate_labels.groupBy("origin", "node").agg(
                F.min("label").alias("label")
            )
            labels = materialize(best_labels)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's PageRank ``score`` from edge ``weight``, to a relative ``tolerance``.

    Pass an isolated node as a self-loop of weight 0. The iteration solves x = 1 + Ax, where A is
    the damped transition matrix. Redistributing the rank of dangling nodes uniformly only scales
    that solution, so normalizing by the sum accounts for it. Iteration stops once no node changes
    by more than d(1 + A1) in one step. This bounds each node's relative error by 2d, or about 4d
    after normalization, and d is derived from ``tolerance`` accordingly.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    edges = materialize(edges.select("source", "target", "weight"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = edges.select(F.explode(F.array("source", "target")).alias("node"))
    damped_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    transitions = materialize(
        edges.filter(F.col("weight") > 0)
        .join(prepare_for_skew_join(out_weights), "source")
        .select("source", "target", damped_weight, F.lit(True).alias("moves"))
        .unionByName(
            _build_self_loops(nodes).withColumns(
                {"share": F.lit(0.0), "moves": F.lit(False)}
            )
        )
    ).withColumnRenamed("source", "node")
    new_rank = 1 + F.sum(F.col("rank") * F.col("share"))
    old_rank = F.max(F.when(~F.col("moves"), F.col("rank")))
    scaled_change = F.abs(new_rank - old_rank) / (1 + F.sum("share"))

    ranks = transitions.filter(~F.col("moves")).select(
        "node", F.lit(1 / (1 - damping)).alias("rank")
    )
    while True:
        for _ in range(STEPS_PER_JOB):
            contributions = ranks.join(transitions, "node").groupBy(
                F.col("target").alias("node")
            )
            ranks = contributions.agg(
                new_rank.alias("rank"), scaled_change.alias("change")
            )
        ranks = materialize(ranks)
        max_change, total_rank = ranks.agg(F.max("change"), F.sum("rank")).first()
        if max_change is None or max_change <= tolerance / (4 + 2 * tolerance):
            return ranks.select(
                "node", (F.col("rank") / (total_rank or 1.0)).alias("score")
            )


def _build_self_loops(nodes: DataFrame) -> DataFrame:
    """Build a self-loop for each node, which carries its state to the next iteration."""
    return nodes.distinct().select("node", "node").toDF("source", "target")


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Build a shortcut edge for each two-edge path through a low-degree node, as in a chain."""
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("via"))
    low_degree_nodes = (
        endpoints.groupBy("via").count().filter(F.col("count") <= _MAX_BYPASSED_EDGES)
    )
    return (
        edges.withColumnRenamed("target", "via")
        .join(prepare_for_skew_join(low_degree_nodes), "via", "left_semi")
        .join(edges.toDF("via", "target", "more_cost", "more_hops"), "via")
        .filter(F.col("source") != F.col("target"))
        .selectExpr(
            "source", "target", "cost + more_cost AS cost", "hops + more_hops AS hops"
        )
    )
