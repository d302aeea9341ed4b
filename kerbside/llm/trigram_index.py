"""An inverted index from trigrams to documents, implemented in pure Spark SQL.

Posting lists are stored as bitmaps: each row has a ``trigram``, a ``block`` of 64 consecutive ids
and a ``members`` bitmap of the documents in that block that contain the trigram. Rows therefore
stay small even for the most frequent trigrams, and Boolean queries reduce to bitwise operations
within a block.

Rows with duplicate ids share a bit, and null ids share the bit of id 0. This can only add false
positives to the candidates.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.support.columns import bind_once, shift_left
from kerbside.llm.trigram_queries import AllOf, Query, trigrams_of

# Split texts into overlapping chunks first, so exploding does not copy the full text per byte.
_CHUNK_SIZE = 1024


def doc_block_id(doc_id: Column) -> Column:
    return F.shiftright(F.coalesce(doc_id.cast("long"), F.lit(0)), 6)


def doc_bitmask(doc_id: Column) -> Column:
    bit_position = F.coalesce(doc_id.cast("long"), F.lit(0)).bitwiseAND(63).cast("int")
    return shift_left(F.lit(1).cast("long"), bit_position)


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings over the lowercased texts for ``trigrams``, or all ASCII trigrams if None.

    Persist the full index to evaluate future rules without reindexing the texts.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(data) - 2, F.lit(_CHUNK_SIZE))
        chunks = F.transform(
            starts, lambda start: F.substring(data, start, _CHUNK_SIZE + 2)
        )
        return F.when(F.length(data) > 2, chunks)

    doc_id = F.col("doc_id")
    trigram = F.col("trigram")
    chunks_df = documents.select(
        doc_block_id(doc_id).alias("block"),
        doc_bitmask(doc_id).alias("bit"),
        F.explode(bind_once(F.lower("text").cast("binary"), split_into_chunks)).alias(
            "stretch"
        ),
    )
    positions_df = chunks_df.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("stretch") - 2))
    )
    occurrences_df = positions_df.withColumn(
        "trigram", F.substring("stretch", "at", 3).cast("string")
    )
    if trigrams is None:
        should_index = F.is_valid_utf8(trigram) & (F.length(trigram) == 3)
    else:
        should_index = trigram.isin(sorted(trigrams))
    postings = occurrences_df.filter(should_index).groupBy("trigram", "block")
    return postings.agg(F.bit_or("bit").alias("members"))


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return the blocks matching any query, with one bitmap per query in ``candidates``."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    blocks_df = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("lists"))
    )

    def evaluate_query(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.col("lists")[query], F.lit(0))
        bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
        return reduce(
            lambda acc, x: getattr(acc, bitwise_op)(x), map(evaluate_query, query.parts)
        )

    candidates = (
        F.array(*map(evaluate_query, queries)).cast("array<long>").alias("candidates")
    )
    return blocks_df.select("block", candidates).filter(
        F.exists("candidates", lambda bitmap: bitmap != 0)
    )
