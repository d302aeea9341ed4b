"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from kerbside.llm.support.arrays import (
    to_binary_column,
    slice_by_weight,
    byte_lengths,
    flatten_column,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
)
from kerbside.llm.support.words import is_space

ID_TYPE = np.dtype("<u4")

# Words are deduplicated per _VOCABULARY_BYTES of text; token ids are emitted per _CHUNK_BYTES.
_VOCABULARY_BYTES = 32 << 20
_CHUNK_BYTES = 1 << 17
_WORDS_PER_CALL = 256

# Whether a byte can end a UTF-8 whitespace character. U+180E was whitespace before Unicode 6.3.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e"],
)


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces.

    Returns the columns ``doc_id, piece, start, length, ids``. Only documents longer than
    ``max_tokens`` are split, and only their first piece may be shorter than that. ``start`` is the
    piece's token offset in the document, and ``ids`` holds its token ids as little-endian uint32.
    A null or empty text yields only ``end_id``. Every row produces its own pieces, even with a null
    or duplicate id. The tokenizer's JSON file is read on the driver and broadcast to the executors.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _tokenize_batches(
            batches, Encoder(tokenizer_json.value), max_tokens, end_id
        )
        release_memory()

    texts_df = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """A tokenizer wrapper that encodes each distinct word once when this cannot change the ids.

    The byte-level pre-tokenizer never merges a non-whitespace character with the whitespace after
    it, so a text can be split at those boundaries and its words encoded individually or
    concatenated with other words.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._is_wordwise = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and not getattr(tokenizer.model, "continuing_subword_prefix", None)
            and not getattr(tokenizer.model, "end_of_word_suffix", None)
            and all(
                token.content.isascii()
                and token.content.split() == [token.content]
                and not (token.lstrip or token.rstrip)
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for consecutive chunks of texts."""
        for chunk in slice_by_weight(byte_lengths(texts), _VOCABULARY_BYTES):
            sanitized = _sanitize_utf8(texts[chunk])
            yield from (
                self._by_words(sanitized)
                if self._is_wordwise
                else self._whole(sanitized)
            )

    def _whole(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in slice_by_weight(byte_lengths(texts), _CHUNK_BYTES):
            strings = texts[chunk].cast(pa.large_string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
            )
            yield ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))

    def _by_words(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        chunks = slice_by_weight(byte_lengths(texts), _CHUNK_BYTES)
        word_chunks, offsets_by_chunk = zip(*(_words(texts[chunk]) for chunk in chunks))
        words = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
        del word_chunks
        release_memory()
        ids, id_offsets = self._word_ids(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(id_offsets)
        for text_offsets in offsets_by_chunk:
            chunk_indices = word_indices[: text_offsets[-1]]
            word_indices = word_indices[text_offsets[-1] :]
            lengths = token_counts[chunk_indices]
            yield ids[
                concat_ranges(id_offsets[chunk_indices], lengths)
            ], lengths_to_offsets(lengths)[text_offsets]

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated groups and recover their offsets from token byte lengths."""
        data, offsets = flatten_column(words)
        is_group_boundary = ~_safe_split_mask(data)[offsets]
        is_group_boundary[::_WORDS_PER_CALL] = True
        encoded = (
            ids
            for ids, _ in self._whole(
                to_binary_column(data, offsets[is_group_boundary])
            )
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *encoded])
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for ids, offsets in encoder.encode(batch["text"]):
            doc_ids = batch["doc_id"][
                row_offset : (row_offset := row_offset + len(offsets) - 1)
            ]
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                doc_ids, ids_with_eos, np.diff(offsets) + 1, max_tokens
            )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without copying; return the words and each text's word offset."""
    data, offsets = flatten_column(texts)
    is_boundary = _safe_split_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_column(data, boundaries).cast(pa.binary()), np.searchsorted(
        boundaries, offsets
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over the ``len(data) + 1`` byte offsets where whitespace definitely starts."""
    space_indices = np.flatnonzero(is_space(data[1:]))
    can_split = np.zeros(len(data) + 1, bool)
    can_split[1:][space_indices] = ~_IS_WHITESPACE_LAST_BYTE[data[space_indices]]
    return can_split


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in raw.to_pylist()])


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_column(ids, lengths_to_offsets(ends - starts)),
        }
    )
