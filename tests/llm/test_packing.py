import math
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import queries
from kerbside.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from kerbside.llm.settings import TOKENIZER_FILE, pack_documents
from kerbside.llm.tokens import Encoder, tokenize_documents
from tests.llm import samples
from tests.llm.samples import make_document, make_df

TOKENIZER_FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILE = str(TOKENIZER_FOLDER / TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
FRAGMENTS = [
    *(
        "the",
        "'s",
        "'",
        "é",
        "à",
        "12",
        "!",
        "\N{BUS}",
        "<|endoftext|>",
        " ",
        " ",
        "\n",
        "\t",
    ),
    *("\r\n", "\x1c", "\x85", "\xa0", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\0"),
]


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:stop].tolist()
        for ids, offsets in batches
        for start, stop in pairwise(offsets)
    ]


def count_sequences(packed: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(TOKENIZER_FILE).read_text())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == [reference_token_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = TOKENIZER_FOLDER / "word_bpe_49k.json"
    texts = ["The  last BUS", None, "é\n"]
    tokenizer = Tokenizer.from_file(str(path))
    assert encode_texts(Encoder(path.read_text()), texts) == [
        reference_token_ids(text, tokenizer) for text in texts
    ]


def test_best_fit_selects_tightest_bin():
    bins, offsets = pack_best_fit(np.array([1, 8, 5, 4, 2]), capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2, 1], [9, 0, 0, 5, 8])


def test_sample_corpus_is_split_correctly_and_packed_efficiently(spark):
    packed = queries.packed_sequences(spark, samples.get_sample_folder()).collect()
    expected = []
    for doc_id, text in samples.read_sample_rows("documents", "doc_id, text"):
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        for piece, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -2048)[::-1]])
        ):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert count_sequences(packed, 2048) <= 1.02 * math.ceil(
        sum(p[3] for p in expected) / 2048
    )


def test_later_rounds_merge_underfilled_bins_across_partitions(spark):
    rng = random.Random(6)
    lengths = [rng.randrange(1, 8) for _ in range(1500)]
    pieces_df = make_df(spark, list(enumerate(lengths)), "n int, length int")
    packed = pack_pieces(
        pieces_df, capacity=32, partition_pieces=48, fan_in=3
    ).collect()
    assert sorted(row.n for row in packed) == list(range(1500))
    # Without merging, each of the 32 partitions would waste about half a sequence.
    assert count_sequences(packed, 32) <= sum(lengths) / 32 + 6


def test_unmergeable_bins_are_preserved(spark):
    packed = pack_pieces(
        make_df(spark, [(6,)] * 400, "length int"), 10, partition_pieces=32
    ).collect()
    assert count_sequences(packed, 10) == 400


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    documents = [
        *samples.make_edge_case_documents(),
        make_document(20, " a" * 511),
        make_document(21, " a" * 512),
    ]
    df = samples.add_colliding_columns(make_df(spark, documents))
    packed_df = pack_pieces(
        tokenize_documents(df, TOKENIZER_FILE, 512, end_id=50256), 512
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    pieces = sorted(packed_df.collect(), key=lambda row: row.piece)
    for row in pieces:
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
            : row.length
        ]
        ids_by_doc[row.doc_id] += ids.tolist()
    for doc_id, ids in ids_by_doc.items():
        decoded = TOKENIZER.decode(ids, skip_special_tokens=False).split(
            "<|endoftext|>"
        )[:-1]
        assert sorted(decoded) == sorted(
            row[1] or "" for row in documents if row[0] == doc_id
        )
    assert ids_by_doc.keys() == {row[0] for row in documents}
    assert [row.length for row in pieces if row.doc_id == 20] == [512]
    assert [row.length for row in pieces if row.doc_id == 21] == [1, 512]


def test_pack_pieces_edge_cases(spark):
    pieces_df = samples.add_colliding_columns(
        make_df(spark, [(None,), (0,), (5,), (5,)], "length int")
    )
    packed = pack_pieces(pieces_df.withColumn("offset", F.lit("old")), 10).collect()
    assert len(packed) == 4 and count_sequences(packed, 10) == 1
    samples.assert_colliding_columns_preserved(packed)
    assert pack_documents(make_df(spark, [])).isEmpty()
    with pytest.raises(PythonException, match="length from 0 to 4"):
        pack_pieces(pieces_df, 4).collect()
