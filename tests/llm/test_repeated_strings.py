import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dugout.llm.documents import read_corpus
from dugout.llm.repeated_strings import remove_repeated_strings, repeated_string_report
from dugout.llm.suffix_arrays import build_suffix_arrays
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

SMALL_ALPHABET_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff"]), max_size=60
)


def reference_deduplicate(rows, width):
    """Return (doc_id, n_bytes, removed spans, kept bytes) per row by indexing every byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids, results = {}, []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[pos : pos + width], doc_id)
    for doc_id, data in texts:
        removed_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if doc_id is not None and first_doc_ids[data[pos : pos + width]] < doc_id:
                removed_mask[pos : pos + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        spans = tuple(match.span() for match in re.finditer(b"x+", removed_mask))
        results.append((doc_id, len(data), spans, kept_bytes))
    return results


def assert_matches_reference(spark, rows, width, **options):
    cleaned = remove_repeated_strings(
        make_documents_df(spark, rows), width, **options
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in cleaned
    ]
    assert Counter(actual) == Counter(reference_deduplicate(rows, width))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.binary(max_size=60) | SMALL_ALPHABET_STRATEGY.map(b"".join),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_arrays_match_naive_suffix_sort(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + pos
            for pos in sorted(range(len(text)), key=lambda n: text[n:])
        ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert build_suffix_arrays(data, np.array([*map(len, texts)])).tolist() == expected


def test_removes_50_byte_repeats_but_keeps_49_byte_repeats(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        (1, passage),
        (2, f"é{passage}!"),
        (3, f"{passage[:49]}!{passage[1:]}"),
        (0, "é" * 99),
    ]
    cleaned = (
        remove_repeated_strings(make_documents_df(spark, rows))
        .filter("size(removed) > 0")
        .collect()
    )
    assert cleaned == [(2, 53, [(2, 52)], "é!".encode())]


@pytest.mark.parametrize("topic_bytes, per_hop", [(1 << 17, 4096), (700, 2)])
def test_handles_frequent_passages_near_duplicates_and_edge_cases(
    spark, monkeypatch, topic_bytes, per_hop
):
    monkeypatch.setattr("dugout.llm.anchors.MOST_BUCKETS_PER_HOP", per_hop)
    rng = random.Random(0)
    line = generate_text(-1, 14)
    page = generate_text(-2, 300)
    rows = [
        (n * 37 % 401, f"{generate_text(n % 150, 5)}\n{line}\n{generate_text(n, 9)}")
        for n in range(400)
    ]
    for n in range(500, 560):
        pos = rng.randrange(0, len(page), 90)
        rows.append((n, f"{page[:pos]}{n % 3}{page[pos + 5 :]}"))
    rows += make_edge_case_rows() + [
        (950, "z" * 2500 + "b"),
        (951, generate_text(904, 30_000)[1234:-999]),
    ]
    assert_matches_reference(spark, rows, 50, topic_bytes=topic_bytes)


def test_finds_repeats_in_text_spanning_multiple_slices(spark):
    text = random.Random(0).randbytes(1_200_000).hex()
    rows = [
        (1, text),
        (2, f"!{text[2**20 - 25 : 2**20 + 25]}!{text[-50:]}"),
        (0, text[-999:-900]),
    ]
    cleaned = (
        remove_repeated_strings(make_documents_df(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    assert dict(cleaned) == {
        0: [],
        1: [(2_399_001, 2_399_100)],
        2: [(1, 51), (52, 102)],
    }


@pytest.mark.parametrize("width", [1, 3, 13])
def test_matches_reference_on_binary_alphabet(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("a\x00", k=rng.randrange(90)))) for n in range(150)]
    assert_matches_reference(spark, rows, width)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert_matches_reference(spark, rows, 50)


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    rows = read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    assert sorted(repeated_string_report(spark, sample_dir).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_deduplicate(rows, 50)
    )
