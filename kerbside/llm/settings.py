"""Production settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import classifier, mixing
from kerbside.llm.packing import pack_pieces
from kerbside.llm.support.tables import read_table
from kerbside.llm.tokens import tokenize_documents
from kerbside.llm.url_filter import ALLOW, BLOCK, SiteRule

SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
MIX_CONFIG = mixing.MixConfig(
    mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_repeats=2
)
SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def is_held_out() -> Column:
    """Return a predicate for the evaluation split: one third of the ids, selected by hash."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_quality_model(documents: DataFrame, data_dir: str) -> classifier.QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out split."""
    labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return classifier.train(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packing plan, with each piece's token ids replaced by their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(documents, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
