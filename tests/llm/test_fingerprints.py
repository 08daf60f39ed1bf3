from collections import Counter
from itertools import combinations, pairwise
from statistics import mean

import numpy as np
import pytest

from dugout.llm.arrays import RollingHash, splitmix64_mix
from dugout.llm.fingerprints import (
    CONTEXT_BYTES,
    MIN_CHUNKS,
    SYMBOLS_PER_REPEAT,
    MAX_BLOCKS_PER_CHUNK,
    MAX_CHUNKS,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

BASE64_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"


def reference_hash(data):
    [(_, [value])] = RollingHash(np.frombuffer(data, np.uint8)).windows(len(data))
    return int(value)


def reference_signature(data, block_size):
    stops = range(CONTEXT_BYTES, len(data))
    hashes = {stop: reference_hash(data[stop - CONTEXT_BYTES : stop]) for stop in stops}

    def is_boundary(stop):
        nearby_hashes = (
            hashes.get(pos)
            for pos in range(stop - block_size + 1, stop + block_size)
            if pos != stop
        )
        return (
            hashes[stop] < (2**64 - 1) // block_size
            and hashes[stop] not in nearby_hashes
        )

    def split_chunks(start, stop):
        if stop - start <= MAX_BLOCKS_PER_CHUNK * block_size:
            return [data[start:stop]] if data else []
        candidates = {
            pos: hashes.get(pos, 2**64 - 1)
            for pos in range(start + block_size, stop - block_size)
        }
        counts = Counter(hashes[pos] for pos in candidates if pos in hashes)
        repeated_hashes = [
            window_hash for window_hash, count in counts.items() if count > 1
        ]
        min_hash = min(repeated_hashes or candidates.values())
        boundaries = [start]
        for pos, window_hash in candidates.items():
            if window_hash == min_hash and pos >= boundaries[-1] + block_size:
                boundaries.append(pos)
        return [
            chunk
            for bounds in pairwise([*boundaries, stop])
            for chunk in split_chunks(*bounds)
        ]

    signature, chunk_counts = "", Counter()
    for bounds in pairwise([0, *filter(is_boundary, stops), len(data)]):
        for chunk in split_chunks(*bounds):
            salt = chunk_counts[chunk] % SYMBOLS_PER_REPEAT
            [value] = splitmix64_mix(
                np.array([reference_hash(chunk)], np.uint64) + salt
            )
            signature += BASE64_ALPHABET[value % 64]
            chunk_counts[chunk] += 1
    return signature


def stuffed_words(seed):
    return "".join(f"{word}{seed} " * 650 for word in generate_text(seed, 8).split())


def repeated_line(seed):
    return f"{generate_text(seed, 8)}\n" * (150 + 20 * seed)


def repeated_word(seed):
    return f"w{seed} " * 5000


def repeated_letter(seed):
    return BASE64_ALPHABET[seed] * 20_000


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(*map(piecewise_hash, "ab"))
        ).collect()
    ]


def test_rolling_hash_is_independent_of_buffer_offset():
    data = np.random.default_rng(0).integers(256, size=5_000_000, dtype=np.uint8)
    hasher = RollingHash(data)
    starts = np.array([0, 2**21 - 4, 2**21, 2**22 + 1, len(data) - 9])
    window_hashes = np.concatenate([block for _, block in hasher.windows(9)])
    expected = [reference_hash(data[start : start + 9].tobytes()) for start in starts]
    assert (
        window_hashes[starts].tolist()
        == hasher.slices(starts, starts + 9).tolist()
        == expected
    )


def test_batched_signatures_match_reference_implementation(spark):
    rows = [(n, generate_text(n, n * 9)) for n in range(25)] + make_edge_case_rows(
        long_words=2000
    )
    rows += [(n, f"w{n} " * 700) for n in range(30, 45)]
    actual = make_documents_df(spark, rows).select("text", piecewise_hash("text"))
    for text, fingerprint in actual.collect():
        block_size, fine, coarse = fingerprint.split(":")
        data = (text or "").encode()
        assert (
            fine == reference_signature(data, int(block_size))
            and len(fine) <= MAX_CHUNKS
        )
        assert coarse == reference_signature(data, 2 * int(block_size))


def test_similarity_decreases_with_fraction_of_text_changed(spark):
    texts = [
        (generate_text(n, 150 + 40 * n), generate_text(-n - 100, 150 + 40 * n))
        for n in range(20)
    ]
    shifted = compute_similarities(spark, [(a, "New start. " + a) for a, _ in texts])
    half_replaced = compute_similarities(
        spark, [(a, a[: len(a) // 2] + b[: len(a) // 2]) for a, b in texts]
    )
    doubled = compute_similarities(spark, [(a, a + b[: len(a) - 50]) for a, b in texts])
    unrelated = compute_similarities(spark, texts)
    assert min(shifted) > 0.85 and max(unrelated) < 0.2
    assert 0.4 < mean(half_replaced) < 0.6 and 0.4 < mean(doubled) < 0.6


@pytest.mark.parametrize(
    "make", [stuffed_words, repeated_line, repeated_word, repeated_letter]
)
def test_similarity_distinguishes_edited_from_unrelated_repetitive_texts(spark, make):
    texts = [make(n) for n in range(20)]
    halves = [(text[: len(text) // 2], text[len(text) // 2 :]) for text in texts]
    replacement = generate_text(100, 8000)
    one_byte_edits = [
        (a + b, edited)
        for a, b in halves
        for edited in (f"!{a}{b}", f"{a}!{b}", f"{a}{b}!")
    ]
    half_replaced = compute_similarities(
        spark, [(a + b, a + replacement[: len(b)]) for a, b in halves]
    )
    half_replaced += compute_similarities(
        spark, [(a + b, replacement[: len(a)] + b) for a, b in halves]
    )
    assert min(compute_similarities(spark, one_byte_edits)) > 0.85
    assert min(half_replaced) > 0.2 and 0.4 < mean(half_replaced) < 0.6
    unrelated = compute_similarities(spark, list(combinations(texts, 2)))
    assert mean(unrelated) < 0.1 and max(unrelated) < 0.3


def test_block_size_is_halved_until_min_chunks_is_reached(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 200 + n)) for n in range(100)]
    )
    for (fingerprint,) in docs.select(piecewise_hash("text")).collect():
        assert MIN_CHUNKS <= len(fingerprint.split(":")[1]) <= MAX_CHUNKS


def test_detects_change_at_end_of_very_long_text(spark):
    text = generate_text(1, 400_000)
    same, changed = compute_similarities(
        spark, [(text, text), (text, text[:-40] + "another ending")]
    )
    assert same == 1 and 0.9 < changed < 1


def test_handles_empty_texts_and_incompatible_block_sizes(spark):
    pairs = [
        (None, ""),
        ("", "some text"),
        (generate_text(1, 50), generate_text(1, 5000)),
    ]
    assert compute_similarities(spark, pairs) == [1, 0, 0]
    assert compute_similarities(spark, []) == []
    null_fingerprint_df = spark.sql("SELECT '3:a:a' AS a, string(NULL) AS b")
    assert (
        null_fingerprint_df.select(fingerprint_similarity("a", "b")).first()[0] is None
    )
