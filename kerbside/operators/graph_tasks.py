"""Executor-side functions for one partition of graph edges. Pickled by value, like ``zip_tasks``."""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCHES_PER_CHUNK = 64


def local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component, per bounded chunk of edges."""
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        edges = pa.concat_batches(chunk)
        nodes = pa.concat_arrays([edges["source"], edges["target"]]).dictionary_encode()
        endpoints = nodes.indices.to_numpy()
        ranks = np.empty(len(nodes.dictionary), dtype=np.int64)
        ranks[endpoints] = np.concatenate([edges["source_rank"], edges["target_rank"]])
        rank_order = np.argsort(ranks)
        node_ids = nodes.dictionary.take(rank_order)
        roots = find_component_roots(
            len(node_ids), *np.argsort(rank_order)[endpoints].reshape(2, len(edges))
        )
        yield pa.record_batch({"node": node_ids, "root": node_ids.take(roots)})


def all_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run ``local_roots`` on all edges as a single chunk. The graph must fit in memory."""
    if batches := list(batches):
        yield from local_roots(iter([pa.concat_batches(batches)]))


def find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
