"""Tokenize documents and split them into pieces no longer than a training sequence."""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from dugout.llm.arrays import (
    binary_array,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    text_bytes,
)
from dugout.llm.documents import text_or_empty
from dugout.llm.workers import map_partitions, text_slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_SLICE_BYTES = 3 << 20
_WORD_CACHE_SIZE = 400_000

# Matches a word of Latin, Greek or Cyrillic letters, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# Byte-level tokenizers map visible Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 0xFF + (~_IS_VISIBLE).cumsum()
).astype("<u2")


@dataclass(frozen=True)
class TokenizationConfig:
    """Settings for converting text to token ids.

    ``path`` is a ``tokenizers`` JSON file on the submitting machine, and defaults to the byte-level
    tokenizer in ``$TOKENIZER_DIR``. ``end_id`` is the EOS token appended to every document. If
    ``special_strings_as_text`` is set, special token strings in the input are encoded as ordinary
    text.
    """

    path: str | None = None
    end_id: int = 2
    sequence_length: int = 1024
    special_strings_as_text: bool = False

    def definition(self) -> str:
        """Read the tokenizer's JSON definition."""
        path = self.path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return Path(path).read_text(encoding="utf-8")

    def narrowest_type(self) -> str:
        """Return the smallest little-endian NumPy dtype (16 or 32 bits) that fits every id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition()).get_vocab().values()
        )
        return "<u2" if max_id < 1 << 16 else "<u4"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenization: TokenizationConfig = TokenizationConfig(),
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each text in full, append the EOS token, and split it to fit the sequence length.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (an ``id_type`` array as bytes). Only a document's first piece can be
    shorter than a sequence, and concatenating its pieces in order reproduces its ids exactly. A
    null or empty text produces only the EOS token. Rows are processed independently, including
    those with null or duplicate ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenization.definition())

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value, tokenization.special_strings_as_text)
        for batch in text_slices(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], tokenization.end_id).astype(id_type)
            yield _build_piece_batch(
                batch["doc_id"], ids, np.diff(offsets) + 1, tokenization.sequence_length
            )

    text = make_valid_utf8(text_or_empty()).alias("text")
    return map_partitions(
        docs.select(col("doc_id").cast("bigint"), text),
        tokenize_partition,
        PIECES_SCHEMA,
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // seq_len)
    doc_idx = counts_to_run_ids(n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    stop = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * seq_len
    start = np.maximum(stop - seq_len, 0)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": start,
    }
    length = stop - start
    return pa.record_batch(
        columns
        | {"length": length, "ids": binary_array(ids, counts_to_offsets(length))}
    )


class BatchEncoder:
    """A tokenizer wrapper that produces identical ids, several times faster for byte-level models.

    Byte-level tokenizers never merge a word with the whitespace or punctuation that follows it.
    Texts are split at those boundaries, and only distinct, uncached words are tokenized.
    """

    def __init__(self, definition: str, special_strings_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_strings_as_text
        self._by_words = _preserves_word_boundaries(self._tokenizer)
        self._remembered = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if not self._by_words:
            return _flatten_token_ids(map(self._ids, texts.to_pylist()))
        data, offsets = text_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        indices, ids, id_offsets = self._look_up(binary_array(data, boundaries))
        counts = np.diff(id_offsets)[indices]
        return (
            ids[concat_ranges(id_offsets[indices], counts)],
            counts_to_offsets(counts)[boundaries.searchsorted(offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's dictionary index, plus the token ids and offsets of all entries."""
        cached_words, ids, offsets = self._remembered
        encoded = pa.concat_arrays([cached_words, words]).dictionary_encode()
        new_ids, new_offsets = _flatten_token_ids(
            self._word_ids(encoded.dictionary[len(cached_words) :].cast("string"))
        )
        ids = np.append(ids, new_ids)
        offsets = np.append(offsets, offsets[-1] + new_offsets[1:])
        n_cached = min(len(encoded.dictionary), _WORD_CACHE_SIZE)
        self._remembered = (
            encoded.dictionary[:n_cached],
            ids[: offsets[n_cached]],
            offsets[: n_cached + 1],
        )
        return encoded.indices.to_numpy()[len(cached_words) :], ids, offsets

    def _word_ids(self, words: pa.Array) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        Most of the speedup comes from passing plain words directly to the tokenizer's model.
        """
        data, offsets = text_bytes(words)
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        for i, (start, stop) in enumerate(pairwise(offsets.tolist())):
            if is_plain[i]:
                yield [token.id for token in tokenize(mapped_text[start:stop])]
            else:
                yield self._ids(words[i].as_py())

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str, special_strings_as_text: bool) -> BatchEncoder:
    return BatchEncoder(definition, special_strings_as_text)


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of word boundaries that no token can span."""

    def peek(positions: np.ndarray, shift: int) -> np.ndarray:
        return data.take(positions + shift, mode="clip")

    def is_letter(byte_values: np.ndarray) -> np.ndarray:
        return (byte_values | 0x20) - ord("a") < 26

    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
    prev1, prev2, prev3 = (peek(whitespace, -distance) for distance in (1, 2, 3))
    whitespace = whitespace[
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
    line_starts = (
        whitespace[(data[whitespace] == ord("\n")) & is_letter(peek(whitespace, 1))] + 1
    )
    punctuation = np.flatnonzero((data >= ord("!")) & (data <= ord(".")))
    is_boundary = np.zeros(len(data) + 1, bool)
    for boundaries in (
        offsets,
        whitespace,
        line_starts,
        punctuation[is_letter(peek(punctuation, -1))],
    ):
        is_boundary[boundaries] = True
    return np.flatnonzero(is_boundary)
