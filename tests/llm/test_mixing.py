import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from kerbside.llm import mixing, queries
from kerbside.llm.settings import MIX_CONFIG
from tests.llm import samples
from tests.llm.samples import make_document, make_df, split_words


def reference_targets(sizes: dict) -> dict:
    """Split a 150% budget by weights 5, 2, 1, redistributing any excess over twice a source's size."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: remaining * w / sum(weights.values()) for name, w in weights.items()
        }
        if not (capped := [name for name in shares if shares[name] > 2 * sizes[name]]):
            return targets | shares
        for name in capped:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def assert_valid_plan(plan: list, documents: list[tuple]) -> None:
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, _, source, _ in documents:
        sizes[source] += len(split_words(text))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in documents
    )
    for row in plan:
        by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        rows, rate = by_source[source], target / max(sizes[source], 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate)
            for row in rows
            if row.size
        )
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows)


def test_sample_corpus_meets_source_targets(spark):
    plan = queries.source_mix(spark, samples.get_sample_folder()).collect()
    assert_valid_plan(
        plan,
        samples.read_sample_rows("documents", "doc_id, text, lang, source, n_chars"),
    )
    assert all(row.taken == row.size * row.copies for row in plan)


def test_skewed_source_plan_is_independent_of_partitioning(spark, settings):
    documents = [
        make_document(n, "w " * (n % 37), "web" if n % 2 else f"s{n % 8}")
        for n in range(900)
    ]
    baseline = sorted(mixing.plan_mix(make_df(spark, documents), MIX_CONFIG).collect())
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        sorted(mixing.plan_mix(make_df(spark, documents[::-1]), MIX_CONFIG).collect())
        == baseline
    )
    assert_valid_plan(baseline, documents)


def test_samples_are_evenly_spaced_and_depend_on_seed(spark):
    df = make_df(
        spark,
        [make_document(n, "w " * n, s) for n in range(1, 101) for s in ("a", "b")],
    )
    config = mixing.MixConfig(mixing.named_weights({"a": 1.0}), budget=0.05)
    first_ids = set()
    for seed in (1, 2):
        sampled = sorted(mixing.mix_documents(df, replace(config, seed=seed)).collect())
        assert [row.doc_id for row in sampled] == list(
            range(sampled[0].doc_id, 101, 10)
        )
        assert len(sampled) == 10 and {row.source for row in sampled} == {"a"}
        first_ids.add(sampled[0].doc_id)
    assert len(first_ids) == 2


def test_mix_matches_plan_for_edge_case_rows(spark):
    documents = [
        *samples.make_edge_case_documents(),
        make_document(30, "", source="wordless"),
    ]
    df = samples.add_colliding_columns(make_df(spark, documents)).withColumn(
        "copies", F.lit("mine")
    )
    plan = mixing.plan_mix(df, MIX_CONFIG).collect()
    assert_valid_plan(plan, documents)
    mixed_df = mixing.mix_documents(df, MIX_CONFIG)
    result = mixed_df.collect()
    expected = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in result) == expected
        and mixed_df.dtypes == df.dtypes
    )
    samples.assert_colliding_columns_preserved(result)


@pytest.mark.parametrize("budget", [0.25, 1.5])
def test_duplicate_rows_are_sampled_at_source_rate(spark, budget):
    documents = [make_document(None, "the same words")] * 200 + [
        make_document(n, "w") for n in range(100)
    ]
    df = make_df(spark, documents).withColumn("serial", F.monotonically_increasing_id())
    config = mixing.MixConfig(mixing.named_weights({"web": 1.0}), budget)
    mixed = mixing.mix_documents(df, config).collect()
    assert sum(row.doc_id is None for row in mixed) == 200 * budget
    assert max(Counter(row.serial for row in mixed).values()) == math.ceil(budget)
    assert sum(row.copies for row in mixing.plan_mix(df, config).collect()) == len(
        mixed
    )


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix_documents(make_df(spark, []), MIX_CONFIG).isEmpty()
