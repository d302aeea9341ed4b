"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import classifier, mixing, settings, sharding
from kerbside.llm.hamming import nearest_by_hamming, sign_code
from kerbside.llm.html_text import extract_text
from kerbside.llm.jaccard import JaccardJoin
from kerbside.llm.neighbours import nearest_by_cosine
from kerbside.llm.support.tables import read_repartitioned, read_table
from kerbside.llm.url_filter import classify_urls
from kerbside.sources.scratch import materialize


def hilbert_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve, balancing shards by bytes."""
    sizes_df = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            sharding.stored_size(F.col("text")).alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            *settings.SHARD_DIMENSIONS,
        )
    )
    layout = sharding.fit_layout(
        sizes_df, settings.SHARD_DIMENSIONS, n_shards, weight=F.col("size")
    )
    return sharding.assign_slots(layout.assign(sizes_df)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is held out."""
    model = settings.train_quality_model(
        read_table(spark, data_dir, "documents"), data_dir
    )
    scored_df = classifier.score_documents(
        read_repartitioned(spark, data_dir, "documents"), model
    )
    return scored_df.select(
        "doc_id", settings.is_held_out().alias("held_out"), "score", "predicted"
    )


def cosine_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours by cosine for embeddings with an id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page, preserving its layout."""
    return extract_text(read_repartitioned(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement."""
    return settings.pack_documents(
        read_repartitioned(spark, data_dir, "documents"), tokenizer_dir
    )


def hamming_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run an exact Hamming k-NN search on sign codes for embeddings with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = materialize(
        vectors.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    )
    return nearest_by_hamming(codes, codes.filter(F.col("vec_id") % 20 == 0), k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan_df = mixing.plan_mix(
        read_repartitioned(spark, data_dir, "documents"), settings.MIX_CONFIG
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from them."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rule = F.when(F.isnull("rule"), F.col("mined_rule"))
    return classify_urls(urls, settings.SITE_RULES).select(
        *("page_id", "host", "path", "rule", "verdict"),
        F.array_join(mined_rule["tokens"], " ").alias("mined_tokens"),
        mined_rule["confidence"].alias("mined_confidence"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on 3-word shingles."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return JaccardJoin(documents, width=3, threshold=0.9).components()
