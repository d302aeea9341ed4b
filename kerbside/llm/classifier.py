"""A quality classifier on supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

A text is represented by the mean embedding of its hashed words, word bigrams and character n-grams,
and a softmax layer predicts the label. Case and punctuation are preserved because they help identify
low-quality text. Training runs stochastic gradient descent on a bounded sample; scoring processes
every text in full, in a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.support.arrays import (
    to_binary_column,
    slice_by_weight,
    byte_lengths,
    flatten_column,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from kerbside.llm.support.words import (
    GOLDEN_RATIO_64,
    hash_words,
    is_space,
    mix_bits,
    word_bounds,
)
from kerbside.sources.scratch import materialize
from kerbside.sources.tables import VersionedTable

# Features are extracted in chunks of this many bytes or characters, to fit in the CPU cache.
_CHUNK_SIZE = 1 << 17
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_LAYERS = ("embeddings", "output", "bias")


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings: ``2 ** bucket_bits`` buckets and the character n-gram range."""

    bucket_bits: int = 18
    min_chars: int = 2
    max_chars: int = 4

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hashed features of all texts as (row index, bucket) array pairs."""
        word_hashes, n_words = hash_words(texts)
        rows = np.repeat(np.arange(len(texts)), n_words)
        has_previous = ~is_run_start(rows)
        # Replace any word that repeats the previous word with a single shared sentinel hash.
        is_repeat = has_previous & ~is_run_start(word_hashes)
        word_hashes = np.where(is_repeat, GOLDEN_RATIO_64, word_hashes)
        bigram_hashes = mix_bits(
            np.roll(word_hashes, 1) * GOLDEN_RATIO_64 + word_hashes
        )
        for feature_rows, hashes in (
            (rows, word_hashes),
            (rows[has_previous], bigram_hashes[has_previous]),
        ):
            yield feature_rows, (hashes >> (64 - self.bucket_bits)).astype(np.uint32)
        yield from self._character_grams(_apply_word_dropout(texts, is_repeat))

    def bag(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of one text and their relative frequencies."""
        features = np.concatenate([buckets for _, buckets in self.features(text)])
        buckets, counts = np.unique(features, return_counts=True)
        return buckets, (counts / max(len(features), 1)).astype(np.float32)

    def _character_grams(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each word's hashed character n-grams, using spaces as word boundary markers."""
        padded = [f" {text} " for text in texts]
        offsets = lengths_to_offsets(np.array([len(text) for text in padded], np.int64))
        stream = "".join(padded) + " " * self.max_chars
        for start in range(0, offsets[-1], _CHUNK_SIZE):
            size = min(_CHUNK_SIZE, offsets[-1] - start)
            chunk = stream[start : start + size + self.max_chars]
            codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
            in_word = ~is_space(codes)
            codes = (codes * in_word + 1) * _GOLDEN_RATIO_32
            codes ^= codes >> 15
            rows = np.repeat(
                np.arange(len(texts)), np.diff(offsets.clip(start, start + size))
            )
            ngrams = codes[:size] * _GOLDEN_RATIO_32
            is_valid = in_word[:size] | in_word[1 : size + 1]
            for n in range(2, self.max_chars + 1):
                last_chars = slice(n - 1, size + n - 1)
                ngrams = (ngrams + codes[last_chars]) * _GOLDEN_RATIO_32
                if n >= self.min_chars:
                    yield rows[is_valid], ngrams[is_valid] >> (32 - self.bucket_bits)
                is_valid = is_valid & in_word[last_chars]


@dataclass(frozen=True)
class QualityModel:
    """One embedding per bucket, and a softmax layer mapping the mean embedding to label 0 or 1."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1. A text with no words is scored by the bias alone.

        Both layers are linear, so they are collapsed into one weight per bucket before broadcasting.
        """
        subwords = self.subwords
        bias = float(self.bias[1] - self.bias[0])
        weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        broadcast_weights = spark.sparkContext.broadcast(weights)

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            sums, counts = np.zeros((2, len(texts)))
            for batch in slice_by_weight(byte_lengths(texts), _CHUNK_SIZE):
                n_texts = batch.stop - batch.start
                for rows, buckets in subwords.features(texts[batch]):
                    sums[batch] += np.bincount(
                        rows, broadcast_weights.value.take(buckets), n_texts
                    )
                    counts[batch] += np.diff(
                        np.searchsorted(rows, np.arange(n_texts + 1))
                    )
            return pa.array(
                (1 + np.tanh((sums / np.maximum(counts, 1) + bias) / 2)) / 2
            )

        return probability(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table, atomically replacing any previous version."""
        layers = {name: [getattr(self, name).ravel()] for name in _LAYERS}
        row = pa.table({"subwords": [astuple(self.subwords)], **layers})
        VersionedTable(spark, path).replace(spark.createDataFrame(row))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        row = VersionedTable(spark, path).read().toArrow()
        embeddings, output, bias = (row[name][0].values.to_numpy() for name in _LAYERS)
        subwords = SubwordConfig(*row["subwords"][0].as_py())
        output = output.reshape(-1, len(bias))
        return cls(subwords, embeddings.reshape(-1, len(output)), output, bias)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 20 << 20,
    subwords: SubwordConfig = SubwordConfig(),
    dimensions: int = 8,
    steps: int = 12_000,
    max_epochs: int = 20,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Train a text classifier on the ``label`` (0 or 1) that ``labels`` assigns to each ``doc_id``.

    Documents are sampled by a hash of their id and are never truncated. Only this sample, limited
    to ``max_examples`` and ``max_bytes``, is collected to the driver. When the byte limit applies,
    longer texts are less likely to be sampled, so a few very large ones cannot use up the budget.

    Other label values, null ids and ids with conflicting labels are ignored, and duplicate rows
    count once. With no examples, every text scores 0.5. Training uses class-balanced sampling and
    stops after ``steps`` or ``max_epochs``, whichever comes first.
    """
    sample = sample_training_examples(documents, labels, max_examples, max_bytes, seed)
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    bags = [subwords.bag(texts[row : row + 1]) for row in range(len(texts))]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << subwords.bucket_bits, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    sampling_probs = 1 / np.bincount(targets)[targets] / len(set(targets))
    n_steps = min(steps, max_epochs * len(bags))
    example_indices = rng.choice(len(bags), n_steps, p=sampling_probs) if bags else []
    # Each embedding contributes little to the mean, so embeddings use a higher learning rate than
    # the output layer.
    embedding_lr_scale = 1 / np.median(
        [freqs @ freqs for _, freqs in bags if len(freqs)] or [1.0]
    )
    for step, example_idx in enumerate(example_indices):
        buckets, freqs = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        logits = mean @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[targets[example_idx]] -= 1
        error *= learning_rate * (1 - step / len(example_indices))
        vectors -= np.outer(freqs, embedding_lr_scale * (output @ error))
        embeddings[buckets] = vectors
        output -= np.outer(mean, error) / (1 + mean @ mean)
        bias -= error
    return QualityModel(subwords, embeddings, output, bias)


def score_documents(
    documents: DataFrame, model: QualityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= cutoff``, else 0) without dropping rows."""
    scored = documents.withColumn(
        "score", model.score(documents.sparkSession, F.col("text"))
    )
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``cutoff``, leaving the schema unchanged."""
    return documents.filter(
        model.score(documents.sparkSession, F.col("text")) >= cutoff
    )


def sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Collect the ``doc_id``, ``label`` and ``text`` of the training sample; see ``train``."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter(F.col("label") == F.col("other"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes)
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    # The unpartitioned window is safe: it handles text lengths for at most ``max_examples`` rows.
    priority = F.octet_length("text") * (1 + F.pmod(sample_hash, F.lit(1 << 20)))
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.orderBy(priority, "doc_id")
    )
    within_budget = examples.select("doc_id", cumulative_bytes.alias("bytes")).filter(
        F.col("bytes") <= max_bytes
    )
    return (
        examples.join(F.broadcast(within_budget), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )


def _apply_word_dropout(texts: pa.Array, is_dropped: np.ndarray) -> list[str]:
    """Return the texts with the words flagged in ``is_dropped`` replaced by spaces."""
    data, offsets = flatten_column(texts)
    starts, ends = (bounds[is_dropped] for bounds in word_bounds(data, offsets))
    data = data.copy()
    data[concat_ranges(starts, ends - starts)] = ord(" ")
    return [
        text.decode(errors="replace")
        for text in to_binary_column(data, offsets).to_pylist()
    ]
