"""Detect and redact credentials in text using known patterns and entropy.

The patterns match assignments to names such as password (``assign``), cloud access keys
(``access``) and long hex strings (``hex``). Any long run of a character class is also a candidate.
It is reported (``entropy``) if one of its windows has high Shannon entropy and it is not allow-listed.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from dugout.llm.documents import read_corpus
from dugout.llm.workers import map_texts

Span = tuple[str, int, int]

# Maps each kind to (regex, minimum secret length). The regex's only capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
ENTROPY_KIND = "entropy"

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class CharacterClass:
    """A run of ``characters`` is high-entropy if any ``window`` reaches ``min_bits`` per character."""

    characters: str
    window: int
    min_bits: float

    @property
    def candidates(self) -> str:
        return f"[{self.characters}]{{{self.window},}}"


HEX = CharacterClass("0-9A-Fa-f", 20, 3.0)
BASE32 = CharacterClass("0-9A-Z", 20, 3.5)
BASE36 = CharacterClass("0-9a-z", 20, 3.5)
BASE64 = CharacterClass("0-9A-Za-z+/_-", 20, 3.8)
# Some keys repeat too many characters in every short window and are only detected with a longer one.
LONG_BASE64 = CharacterClass(BASE64.characters, 24, 4.0)

# Common false positives: numbers, words, camelCase identifiers, delimited words and numbers (such
# as paths), UUIDs, alphabet or digit sequences, and placeholders.
ALLOW_LIST = (
    r"[0-9]+|[A-Z]+|[A-Z]?[a-z]+",
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*",
    r"[+/_-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++[0-9]{0,4}|[A-Z]++|[a-z]?[0-9]*+)(?:[+/_-]++|$))++",
    r"(?:.*[/_-])?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r".*(?i:abcdefghij|0123456789|example|placeholder).*",
)


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector configured with character classes for entropy checks and an allow-list.

    The allow-list matches whole entropy candidates and does not apply to the known patterns. An
    assignment's span covers only the value to redact; with ``whole_matches`` it starts at the name.
    """

    classes: tuple[CharacterClass, ...] = (BASE64, LONG_BASE64, BASE36, BASE32, HEX)
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: str) -> list[Span]:
        """Return (kind, start, end) sorted by start, then in ``SECRET_PATTERNS`` order, entropy last.

        A high-entropy run is skipped if previously detected spans fully cover it.
        """
        findings = [
            (kind, *match.span(0 if self.whole_matches else 1))
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end in findings:
            covered[start:end] = True
        for char_class in self.classes:
            for match in re.finditer(char_class.candidates, text):
                match_slice = slice(*match.span())
                if not covered[match_slice].all() and self._is_secret(
                    match[0], char_class
                ):
                    covered[match_slice] = True
                    findings.append((ENTROPY_KIND, *match.span()))
        return sorted(findings, key=lambda span: span[1])

    def suspects(self, texts: pa.Array) -> np.ndarray:
        """Return a prefilter mask of texts that may contain a secret; in most corpora, few do."""
        patterns = [pattern for pattern, _ in SECRET_PATTERNS.values()]
        patterns += [char_class.candidates for char_class in self.classes]
        match_masks = [
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in patterns
        ]
        return np.any(
            [mask.to_numpy(zero_copy_only=False) for mask in match_masks], axis=0
        )

    def _is_secret(self, candidate: str, char_class: CharacterClass) -> bool:
        if any(re.fullmatch(pattern, candidate) for pattern in self.allow_list):
            return False
        entropies = window_entropies(candidate, char_class.window)
        return any(entropy >= char_class.min_bits - 1e-9 for entropy in entropies)


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield each sliding window's Shannon entropy in bits per character, computed incrementally."""
    entropy_terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for i, incoming in enumerate(text):
        if i >= window_size:
            counts[outgoing := text[i - window_size]] -= 1
            total -= (
                entropy_terms[counts[outgoing] + 1] - entropy_terms[counts[outgoing]]
            )
        counts[incoming] += 1
        total += entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if i >= window_size - 1:
            yield math.log2(window_size) - total / window_size


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a hash of the known-pattern spans.

    Known-pattern spans cover the whole match, so an assignment's span includes the name.
    """

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in SECRET_PATTERNS
    ]
    pattern_spans_expr = format_spans_sql(
        f"filter(spans, s -> s.kind <> '{ENTROPY_KIND}')"
    )
    spans = find_secret_spans("text", SecretScanner(whole_matches=True))
    scanned = read_corpus(spark, data_dir).select("doc_id", spans.alias("spans"))
    return scanned.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({pattern_spans_expr}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def find_secret_spans(
    text: Column | str, scanner: SecretScanner = SecretScanner()
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret in the full text, in code points.

    Spans of different kinds may overlap. Null or empty text produces an empty array.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = dict(_map_candidate_texts(texts, scanner, scanner.spans))
        return pa.array(
            [spans_by_row.get(row_idx, []) for row_idx in range(len(texts))],
            _SPANS_ARROW_TYPE,
        )

    return map_texts(scan_batch, make_valid_utf8(text), _SPANS_TYPE)


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "<REDACTED>"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping secrets into one.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = dict(
            _map_candidate_texts(
                texts, scanner, partial(_redact_text, scanner=scanner, mask=mask)
            )
        )
        is_candidate = pa.array(np.isin(np.arange(len(texts)), list(redacted_by_row)))
        return pc.replace_with_mask(
            texts, is_candidate, pa.array(redacted_by_row.values(), texts.type)
        )

    return docs.withColumn(
        "text", map_texts(redact_batch, make_valid_utf8("text"), "string")
    )


def _map_candidate_texts(
    texts: pa.Array, scanner: SecretScanner, func: Callable[[str], object]
) -> Iterator[tuple[int, object]]:
    for row_idx in np.flatnonzero(scanner.suspects(texts)).tolist():
        yield row_idx, func(texts[row_idx].as_py())


def _redact_text(text: str, scanner: SecretScanner, mask: str) -> str:
    segments, cursor = [], 0
    for _, start, end in scanner.spans(text):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])
