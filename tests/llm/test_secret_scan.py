"""All credentials in this file are fake test values."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from dugout.llm.documents import read_corpus
from dugout.llm.secret_scan import (
    SecretScanner,
    redact_secrets,
    secret_report,
    find_secret_spans,
    window_entropies,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows

RANDOM_KEY = "q7Zp2LmX9vRt4KcW8bNy3HdF6sGj"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def find_secrets(text, scanner=SecretScanner()):
    return [(kind, text[start:end]) for kind, start, end in scanner.spans(text)]


def test_incremental_entropy_matches_naive_computation():
    text = "".join(random.Random(0).choices("aaaabbc0123XYZ", k=500))
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in Counter(text[pos : pos + 20]).values())
        for pos in range(481)
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


def test_known_patterns_require_minimum_length():
    assert find_secrets("API_Key' : \"abc.de token=short") == [("assign", "abc.de")]
    assert find_secrets("token:token:abcdef paſsword=abcdef") == []
    assert find_secrets(f"AKIA{'A' * 15} xAKIA{'A' * 16}") == [
        ("access", "AKIA" + "A" * 16)
    ]
    assert find_secrets(f"{'a' * 23} secret={'0' * 24}") == [
        ("assign", "0" * 24),
        ("hex", "0" * 24),
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + "0123456789+/",
    ],
)
def test_entropy_detection_has_high_recall_on_random_keys(alphabet):
    keys = ["".join(random.Random(n).choices(alphabet, k=40)) for n in range(300)]
    assert (
        sum(("entropy", key) in find_secrets(f"use {key} here") for key in keys) >= 294
    )


@pytest.mark.parametrize(
    "length, at_least", [(20, 900), (22, 950), (24, 970), (32, 990)]
)
@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_letters + "+/"], ids=len
)
def test_detects_short_keys_with_lowercase_letters(letters, length, at_least):
    alphabet = letters + string.digits
    keys = ["".join(random.Random(n).choices(alphabet, k=length)) for n in range(1000)]
    assert (
        sum(find_secrets(f"Bearer {key}") == [("entropy", key)] for key in keys)
        >= at_least
    )


def test_redacts_short_keys(spark):
    docs_df = make_documents_df(
        spark, [(1, "Bearer k3x9q7w2m5z8r4t6k3x9"), (2, f"Bearer {RANDOM_KEY[:20]}")]
    )
    assert [row.text for row in redact_secrets(docs_df).collect()] == [
        "Bearer <REDACTED>"
    ] * 2


def test_detects_high_entropy_window_in_low_entropy_token():
    token = "z" * 200 + RANDOM_KEY + "z" * 200
    assert find_secrets(token) == [("entropy", token)]


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns():
    benign_text = (
        "thequickbrownfoxjumpsoverthelazydog QuickBrownFoxJumpsOverLazyDogs"
        " org/wiki/Quick_Brown_Fox-jumps/2024/v2 31415926535897932384026"
    )
    assert (
        find_secrets(benign_text) == []
        and len(find_secrets(benign_text, SecretScanner(allow_list=()))) == 4
    )
    text = f"{RANDOM_KEY} token={RANDOM_KEY}"
    assert find_secrets(text) == [("entropy", RANDOM_KEY), ("assign", RANDOM_KEY)]
    assert find_secrets(text, SecretScanner(allow_list=("q7.*",))) == [
        ("assign", RANDOM_KEY)
    ]


def test_spans_use_code_point_offsets_in_long_text(spark):
    docs_df = make_documents_df(
        spark, [(1, "😀é " * 500_000 + RANDOM_KEY), (2, None), (3, "")]
    )
    spans = dict(docs_df.select("doc_id", find_secret_spans("text")).collect())
    assert spans == {1: [("entropy", 1_500_000, 1_500_028)], 2: [], 3: []}


def test_redacts_secrets_and_preserves_other_rows(spark):
    secret_rows = [(1, f"é token={'ab12' * 8} and {RANDOM_KEY}"), (2, f"{RANDOM_KEY}!")]
    expected_rows = [(1, "é token=<REDACTED> and <REDACTED>"), (2, "<REDACTED>!")]
    redacted_df = redact_secrets(
        make_documents_df(spark, secret_rows + make_edge_case_rows())
    )
    assert (
        redacted_df.collect()
        == make_documents_df(spark, expected_rows + make_edge_case_rows()).collect()
    )
    assert redact_secrets(make_documents_df(spark, [])).collect() == []


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, f'😀 Token = "{"ab12" * 6}" passwd=short'),
        (2, "api_key:abc.de"),
        (3, None),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 1, 0, 1, "assign:2:35,hex:11:35"),
        (2, 1, 0, 0, "assign:0:14"),
        (3, 0, 0, 0, ""),
    ]
    assert sorted(secret_report(spark, str(tmp_path)).collect()) == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    report = {row.doc_id: row for row in secret_report(spark, sample_dir).collect()}
    for doc_id, text in (
        read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    ):
        spans_by_kind = {
            "assign": [
                m.span()
                for m in re.finditer(ASSIGNMENT_PATTERN, text)
                if len(m[2]) >= 6
            ],
            "access": [
                m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
            ],
            "hex": [
                m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
            ],
        }
        spans = sorted(
            ((k, *span) for k in spans_by_kind for span in spans_by_kind[k]),
            key=lambda span: span[1],
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert report[doc_id] == (
            doc_id,
            *map(len, spans_by_kind.values()),
            digest,
            serialized,
        )
