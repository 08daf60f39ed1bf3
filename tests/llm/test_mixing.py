import random
from collections import Counter

import numpy as np
import pytest

from dugout.llm.cube import run_flight_phase, run_landing_phase
from dugout.llm.documents import read_corpus
from dugout.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    source_mix,
    report_sampled_words,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        capped |= {source: 2 * sizes[source] for source in over_cap}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng, n_groups = np.random.default_rng(0), 3000
    words = np.array([0, 1, 5, 5, 5, 5, 40, 41, 300, 9000])
    rows = np.array([1] * 8 + [2, 3])
    probs = rng.uniform(0.1, 0.9, 10)
    group_ids = np.arange(n_groups).repeat(10)
    seeds = rng.integers(2**63, size=10 * n_groups)
    result = run_flight_phase(
        group_ids, *(np.tile(a, n_groups) for a in (probs, words, rows)), seeds
    )
    result = result.reshape(n_groups, 10)
    assert np.allclose(result @ words, probs @ words) and np.allclose(
        result @ rows, probs @ rows
    )
    assert (
        (result % 1 != 0).sum(axis=1).max() == 2
        and 0 <= result.min()
        and result.max() <= 1
    )
    assert np.allclose(result.mean(axis=0), probs, atol=0.035)


def test_landing_phase_minimizes_word_count_error():
    group_ids = np.array([0, 0, 0, 1])
    probs = np.array([0.4, 1, 0.4, 0.7])
    assert run_landing_phase(group_ids, probs, np.array([10, 5, 12, 3])).tolist() == [
        1,
        1,
        0,
        1,
    ]


def test_plan_pools_blocks_of_skewed_source_deterministically(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "￿", None]
    rows = [
        (n, "w " * rng.randrange(60), rng.choice(sources)) for n in range(1000, 2500)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows(long_words=3000)] + [
        (5, None, "wordless")
    ]
    docs_df = make_documents_df(spark, rows)
    config = MixConfig(block_size=16)
    plan = plan_mix(docs_df, config).collect()
    assert sum(row.n_rows for row in plan) == len(rows)
    assert Counter(plan) == Counter(plan_mix(docs_df.repartition(5), config).collect())
    for source, target in reference_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / max(source_rows[0].source_size, 1)
        assert source_rows[0].target == pytest.approx(target)
        assert all(abs(row.copies - rate) < 1 for row in source_rows)
        word_error = (
            sum(row.size * row.n_rows * row.copies for row in source_rows) - target
        )
        assert abs(word_error) <= max(row.size * row.n_rows for row in source_rows) / 2
        assert abs(sum(row.n_rows * (row.copies - rate) for row in source_rows)) < 3


def test_sample_corpus_mix_is_within_tolerance_of_targets(spark, sample_dir):
    rows = read_corpus(spark, sample_dir).select("doc_id", "text", "source").collect()
    mixed_rows = source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    for row in mixed_rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert len(mixed_rows) == len(rows) and sampled_words == pytest.approx(
        reference_targets(rows), rel=0.02
    )


def test_reports_sampled_words_for_each_duplicate_row(spark):
    rows = (
        [(1, "one two three", "a")] * 3
        + [(None, None, "a")] * 2
        + [(2, "w " * 90, "b")]
    )
    report_df = report_sampled_words(make_documents_df(spark, rows)).filter(
        "source = 'a'"
    )
    actual = Counter(
        map(tuple, report_df.select("doc_id", "size", "target", "taken").collect())
    )
    assert actual == {(1, 3, 18.0, 6): 3, (None, 0, 18.0, 0): 2}


def test_named_weights_upsample_and_downsample_whole_rows(spark):
    docs_df = make_documents_df(
        spark, [(n, "two words", ["a", None, "c"][n % 3]) for n in range(30)]
    )
    mixed_df = mix_sources(docs_df, MixConfig({"a": 5, None: 1}, share=1, max_copies=3))
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 25, None: 5}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    assert mix_sources(make_documents_df(spark, rows)).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
