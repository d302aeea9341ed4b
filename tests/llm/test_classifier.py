import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import classifier, queries
from kerbside.llm.settings import train_quality_model
from tests.llm import samples
from tests.llm.samples import make_document, make_df, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def make_synthetic_text(n: int) -> str:
    """Return clean text for even ``n``, and one of two kinds of low-quality text for odd ``n``."""
    text = generate_text(n, 20 + n % 50)
    return [text, text.upper().replace(" ", "!! "), text, f"{text.split()[0]} " * 30][
        n % 4
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents = make_df(
        spark, [make_document(n, make_synthetic_text(n)) for n in range(200)]
    )
    return classifier.train(
        documents, make_df(spark, [(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)
    )


def test_features_are_unigrams_bigrams_and_within_word_char_ngrams():
    _, weights = classifier.SubwordConfig(bucket_bits=24).bag(pa.array(["aé\tbus  aé"]))
    padded_words = [f" {word} " for word in ("aé", "bus", "aé")]
    char_ngrams = [
        w[i : i + n]
        for w in padded_words
        for n in (2, 3, 4)
        for i in range(len(w) - n + 1)
    ]
    expected = Counter([*char_ngrams, "<aé>", "<bus>", "<aé>", "<aé bus>", "<bus aé>"])
    assert sorted(weights * expected.total()) == pytest.approx(
        sorted(expected.values())
    )


def test_scores_unseen_texts_with_softmax_of_mean_embedding(spark, model):
    texts = {n: make_synthetic_text(n) for n in range(1000, 1060)} | {
        2000: generate_text(1, 40_000)
    }
    documents = make_df(spark, [make_document(n, text) for n, text in texts.items()])
    for row in classifier.score_documents(documents, model).collect():
        buckets, weights = model.subwords.bag(pa.array([row.text]))
        exp_logits = np.exp(
            weights @ model.embeddings[buckets] @ model.output + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
        assert row.predicted == 1 - row.doc_id % 2


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = classifier.QualityModel.load(spark, str(tmp_path))
    np.testing.assert_equal(vars(loaded), vars(model))


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.9), ("sf0.1", 0.98)])
def test_held_out_accuracy_per_label_on_sample_corpus(spark, scale, least):
    scored = queries.quality_scores(spark, samples.get_sample_folder(scale)).collect()
    labels = dict(samples.read_sample_rows("labels", "doc_id, quality", scale))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= least


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = make_df(
        spark, [make_document(n, make_synthetic_text(n)) for n in range(60)]
    )
    models = []
    for flip in (0, 1):
        labels = [
            (n, (n + 1 + flip * (zlib.crc32(b"%d" % n) % 3 == 1)) % 2)
            for n in range(60)
        ]
        labels_df = make_df(spark, labels, "doc_id long, quality int")
        labels_df.write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        models.append(train_quality_model(documents, f"{tmp_path}/{flip}"))
    assert np.array_equal(models[0].embeddings, models[1].embeddings)


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    documents = make_df(spark, [make_document(n, "x" * 10) for n in [*range(50), 7, 7]])
    labels = [
        *((n, 1) for n in range(3, 99)),
        (0, None),
        (1, 5),
        (2, 0),
        (2, 1),
        (None, 1),
        (7, 1),
    ]

    def sample_doc_ids(max_examples: int, max_bytes: int) -> list[int]:
        labels_df = make_df(spark, labels, LABELS_SCHEMA)
        sample = classifier.sample_training_examples(
            documents, labels_df, max_examples, max_bytes, seed=0
        )
        return sample["doc_id"].to_pylist()

    assert sample_doc_ids(100, 1000) == list(range(3, 50))
    assert len(sample_doc_ids(20, 1000)) == 20
    assert len(sample_doc_ids(20, 55)) == 5


def test_large_texts_do_not_exhaust_sample_byte_budget(spark):
    documents = make_df(
        spark, [make_document(n, "x" * (10 if n % 5 else 40_000)) for n in range(200)]
    )
    labels = make_df(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    sample = classifier.sample_training_examples(
        documents, labels, 200, 100_000, seed=0
    )
    length_counts = Counter(map(len, sample["text"].to_pylist()))
    assert length_counts[10] >= 150 and length_counts[40_000] == 2


def test_scores_all_edge_case_documents(spark, model):
    documents = samples.add_colliding_columns(
        make_df(spark, samples.make_edge_case_documents())
    )
    scored = classifier.score_documents(
        documents.withColumn("score", F.lit("old")), model
    ).collect()
    assert len(scored) == len(samples.make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if not samples.split_words(row.text)}) == 1
    assert len({row.score for row in scored if row.doc_id in (7, 8)}) == 1
    samples.assert_colliding_columns_preserved(scored)


def test_empty_training_set_gives_neutral_score(spark):
    untrained_model = classifier.train(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        classifier.score_documents(
            make_df(spark, [make_document(1, "a")]), untrained_model
        )
        .first()
        .score
        == 0.5
    )
    assert classifier.score_documents(make_df(spark, []), untrained_model).isEmpty()
