import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dugout.llm.documents import read_corpus
from dugout.llm.packing import (
    pack_pieces,
    packed_document_pieces,
    build_packing_plan,
    pack_sum_of_squares,
)
from dugout.llm.token_matrices import as_matrix, pack_best_fit, write_token_matrices
from dugout.llm.tokens import BatchEncoder, TokenizationConfig, tokenize_into_pieces
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

ROWS = [(n, generate_text(n, n * 7 % 90)) for n in range(120)] + make_edge_case_rows()
SHORT_TOKENIZATION = TokenizationConfig(sequence_length=64)


def expected_pieces(rows, ids_of, sequence_length):
    """Count the (doc_id, piece, start, ids) tuples from chunking each document from its end."""
    pieces = Counter()
    for doc_id, text in rows:
        ids = ids_of(text)
        for piece, stop in enumerate(reversed(range(len(ids), 0, -sequence_length))):
            start = max(stop - sequence_length, 0)
            pieces[doc_id, piece, start, tuple(ids[start:stop])] += 1
    return pieces


def check_sequence_lengths(packed_rows):
    """Assert that each sequence is contiguous from offset 0 and return the sequence lengths."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_batch_encoder_matches_reference_tokenizer(tokenizer_dir, vocabulary, as_text):
    tokenizer_json = (tokenizer_dir / vocabulary).read_text()
    encoder = BatchEncoder(tokenizer_json, as_text)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = as_text
    parts = [*"  \n\t\r\x1c\x85\xa0   　aéíÿ×Ωя7.,'野😀\x00"]
    parts += ["'s", "the", "<|endoftext|>"]
    rng = random.Random(0)
    for size in (1, 1, 1, 2, 300, 300):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(size + 1) % 25))
            for _ in range(size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_each_bin_assignment_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    lengths, gaps = np.random.default_rng(0).integers(1, 21, 400), []
    for length, bin_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        options = [[*gaps, 20 - length]]
        feasible_bins = [n for n, gap in enumerate(gaps) if gap >= length]
        options += [
            [*gaps[:n], gaps[n] - length, *gaps[n + 1 :]] for n in feasible_bins
        ]
        gaps += [20] * int(bin_id == len(gaps))
        assert offset == 20 - gaps[bin_id]
        gaps[bin_id] -= length
        assert gaps[bin_id] >= 0 and sum_of_squares(gaps) == min(
            map(sum_of_squares, options)
        )


@pytest.mark.parametrize("capacity", [1, 16, 100])
def test_best_fit_selects_smallest_sufficient_gap(capacity):
    lengths, gaps = np.random.default_rng(1).integers(1, capacity + 1, 500), []
    for length, bin_id in zip(lengths, pack_best_fit(lengths, capacity)):
        best_gap = min((gap for gap in gaps if gap >= length), default=capacity)
        gaps += [capacity] * int(bin_id == len(gaps))
        assert gaps[bin_id] == best_gap
        gaps[bin_id] -= length


def test_sharded_packing_preserves_pieces_and_token_ids(spark, ids_of):
    pieces_df = tokenize_into_pieces(make_documents_df(spark, ROWS), SHORT_TOKENIZATION)
    packed_rows = pack_pieces(pieces_df, 64, shard_pieces=500).coalesce(1).collect()
    actual = Counter(
        (*row[:3], tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in packed_rows
    )
    assert actual == expected_pieces(ROWS, ids_of, 64)
    assert (
        max(check_sequence_lengths(packed_rows)) == 64
        and len({row.sequence_id >> 32 for row in packed_rows}) > 1
    )


def test_packing_udf_excludes_token_ids_and_packs_each_duplicate_once(spark, capsys):
    rows = [(1, 0, 4, b"a"), (1, 0, 4, b"a"), (1, 0, 4, b"b"), (None, 0, 4, b"c")]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, ids binary"
    )
    packed_df = pack_pieces(pieces_df, 8)
    packed_df.explain("formatted")
    [udf_input] = re.findall(r"\) MapInArrow\nInput (.*)", capsys.readouterr().out)
    assert "length#" in udf_input and "ids#" not in udf_input
    packed_rows = packed_df.collect()
    assert Counter((*row[:3], bytes(row.ids)) for row in packed_rows) == Counter(rows)
    assert check_sequence_lengths(packed_rows) == [8, 8]


def test_pieces_with_invalid_length_get_null_offset(spark):
    rows = [(1, 0, length, "old") for length in (None, 0, 9, 8)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string"
    )
    offset_by_length = {
        row.length: row.offset for row in pack_pieces(pieces_df, 8).collect()
    }
    assert offset_by_length == {None: None, 0: None, 9: None, 8: 0}


def test_sample_corpus_packs_close_to_lower_bound(spark, sample_dir, ids_of):
    packed_rows = packed_document_pieces(spark, sample_dir).collect()
    rows = read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece_key, ids in expected_pieces(rows, ids_of, 1024)
    )
    lengths = check_sequence_lengths(packed_rows)
    assert max(lengths) == 1024 and len(lengths) <= 1.01 * sum(lengths) / 1024


def test_matrices_contain_all_tokens_and_position_ids(spark, ids_of, out):
    write_token_matrices(
        make_documents_df(spark, ROWS),
        out,
        SHORT_TOKENIZATION,
        pad_id=7,
        shard_bytes=80_000,
    )
    actual = Counter()
    files = list(Path(out).glob("*.parquet"))
    for sequences in map(pq.read_table, files):
        ids = as_matrix(sequences)
        positions = as_matrix(sequences, "position_ids")
        assert (
            ids.shape == positions.shape == (len(sequences), 64)
            and ids.dtype == np.uint16
        )
        for n, row in enumerate(sequences.to_pylist()):
            offsets = row["cu_seqlens"]
            assert offsets[0] == 0 and offsets[-1] == row["n_tokens"]
            assert (
                set(ids[n, offsets[-1] :]) <= {7}
                and not positions[n, offsets[-1] :].any()
            )
            for doc_id, doc_start, start, stop in zip(
                row["doc_ids"], row["starts"], offsets, offsets[1:]
            ):
                assert positions[n, start:stop].tolist() == list(range(stop - start))
                actual[
                    doc_id,
                    -(-doc_start // 64),
                    doc_start,
                    tuple(ids[n, start:stop].tolist()),
                ] += 1
    assert len(files) > 1 and actual == expected_pieces(ROWS, ids_of, 64)


def test_token_ids_above_uint16_widen_matrix_dtype(spark, tokenizer_dir, out):
    config = TokenizationConfig(end_id=70_000, sequence_length=2)
    sequences_df = write_token_matrices(
        make_documents_df(spark, [(1, None)]), out, config
    )
    assert as_matrix(sequences_df.toArrow()).tolist() == [[70_000, 0]]


def test_empty_input_produces_no_sequences(spark, tokenizer_dir, out):
    assert build_packing_plan(make_documents_df(spark, [])).count() == 0
    assert write_token_matrices(make_documents_df(spark, []), out).count() == 0
