"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve the input schema,
including extra columns. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import classifier, mixing, secret_scan
from kerbside.llm.jaccard import JaccardJoin
from kerbside.llm.settings import MIX_CONFIG, pack_documents, train_quality_model
from kerbside.llm.support.tables import read_repartitioned
from kerbside.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled ``docs`` and keep rows scoring at least 0.5.

    Rows are scored on their text only. If no rows are labelled, all rows are kept.
    """
    return classifier.filter_by_quality(docs, train_quality_model(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over 5-word shingles. A repeated
    id is kept once. Rows with no words or no id are never treated as duplicates.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. All rows are kept, and clean rows are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, emitting each row at most twice with its original id.

    Rows with no words are dropped. A null source is treated as a separate source.
    """
    return mixing.mix_documents(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences. A document that appears twice is packed twice."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
