import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm import definitions, queries
from kerbside.llm.incidence import hash_shingle_sets
from kerbside.llm.jaccard import BlockingConfig, JaccardJoin
from kerbside.llm.sparse_product import Block, overlap_counts
from tests.llm import samples
from tests.llm.samples import make_document, make_df, generate_text

TINY_BLOCKING = BlockingConfig(text_bytes=4000, rows=8, entries=400)


def make_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in samples.split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    shingles: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], int]:
    return {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(threshold) * len(shingles[a] | shingles[b])
    }


def reference_components(ids, edges) -> dict[int, int]:
    component_ids = {n: n for n in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_near_duplicate_corpus(seed: int) -> dict[int, str]:
    """Generate near-duplicate clusters from chained edits, with one large cluster and text shared across clusters."""
    rng, texts = random.Random(seed), []
    for cluster_id, size in enumerate([90, 20, 8, 5, 3, 2, 2, 1, 1, 1]):
        members = [
            (
                generate_text(0, 12)
                + " "
                + generate_text(cluster_id + 1, rng.randrange(5, 90), 40)
            ).split()
        ]
        while len(members) < size:
            words = list(rng.choice(members))
            for _ in range(rng.randrange(3)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randrange(3)] = generate_text(
                    rng.random(), 1, 6
                ).split()
            members.append(words)
        texts += map(" ".join, members)
    texts += [generate_text(n, rng.randrange(12), 2) for n in range(40)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@given(
    st.lists(st.none() | st.text("aAÉé \n", max_size=14), max_size=5), st.integers(1, 4)
)
def test_shingle_hashing_preserves_set_cardinality(texts, width):
    hashes, sizes = hash_shingle_sets(pa.array(texts, pa.string()), width)
    shingles = [make_shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, shingles))
    assert len(set(hashes.tolist())) == len(frozenset().union(*shingles))


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    matrix = np.random.default_rng(8).random((150, 3000)) < np.linspace(0, 0.3, 3000)
    packed = pa.array([np.flatnonzero(row).tobytes() for row in matrix])
    expected = matrix[:40].astype(int) @ matrix[40:].T
    assert np.array_equal(
        overlap_counts(Block.of(packed[:40]), Block.of(packed[40:])), expected
    )


@pytest.mark.parametrize(
    ("width", "threshold", "blocking"),
    [
        (3, "0.9", TINY_BLOCKING),
        (5, "0.8", BlockingConfig()),
        (2, "0.6", TINY_BLOCKING),
    ],
)
def test_pairs_and_components_match_brute_force(spark, width, threshold, blocking):
    texts = make_near_duplicate_corpus(width)
    shingles = {n: make_shingles(text, width) for n, text in texts.items()}
    similar_pairs = reference_similar_pairs(shingles, threshold)
    documents = make_df(spark, [make_document(n, text) for n, text in texts.items()])
    join = JaccardJoin(documents, width, float(threshold), blocking)

    component_ids = reference_components(texts, similar_pairs)
    expected = sorted((n, len(shingles[n]), component_ids[n]) for n in texts)
    assert sorted(join.components().collect()) == expected
    canonical_ids = {
        n: min(m for m in shingles if shingles[m] == shingles[n])
        for n in shingles
        if shingles[n]
    }
    assert dict(join.copies().collect()) == {
        n: m for n, m in canonical_ids.items() if n != m
    }
    expected_pairs = [
        (a, b, n)
        for (a, b), n in similar_pairs.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(row[:3] for row in join.pairs().collect()) == expected_pairs != []


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 12).split()
    documents = make_df(
        spark, [make_document(n, " ".join(words[:n])) for n in (10, 11, 12)]
    )
    assert JaccardJoin(documents, 3, 0.9).pairs().collect() == [(11, 12, 9, 0.9)]


def test_query_matches_reference_sql(spark):
    actual = queries.jaccard_components(spark, samples.get_sample_folder()).collect()
    assert sorted(actual) == samples.run_sql(
        definitions.JACCARD_COMPONENTS, "documents"
    )


def test_clusters_and_deduplicates_edge_case_documents(spark):
    edge_cases = [
        *samples.make_edge_case_documents(),
        make_document(20, generate_text(5, 59_000)),
        make_document(21, "ONE\n"),
        make_document(22, generate_text(11, 30)),
        make_document(23, generate_text(12, 30)),
    ]
    join = JaccardJoin(samples.add_colliding_columns(make_df(spark, edge_cases)))
    duplicate_of = {8: 7, 20: 5, 21: 4, 22: 10}
    expected = Counter(
        (n, len(make_shingles(text, 5)), duplicate_of.get(n, n))
        for n, text, *_ in edge_cases
    )
    assert Counter(map(tuple, join.components().collect())) == expected
    deduplicated_rows = join.deduplicated().collect()
    expected_ids = [None, *({row[0] for row in edge_cases} - duplicate_of.keys())]
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(expected_ids)
    samples.assert_colliding_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_corpus_and_blank_texts(spark, texts):
    documents = make_df(spark, [make_document(n, text) for n, text in enumerate(texts)])
    expected = [(n, 0, n) for n in range(len(texts))]
    assert sorted(JaccardJoin(documents).components().collect()) == expected
