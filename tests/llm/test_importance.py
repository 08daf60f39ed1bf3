import math
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from dugout.llm.documents import read_corpus
from dugout.llm.importance import (
    ResamplingConfig,
    hashed_ngrams,
    filter_resampled,
    resample,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

HIGH_QUALITY_DOCS = [(n, generate_text(n, 200)) for n in range(60)]
# Synthetic text, deliberately corrupted for the tests.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 200).replace(" ", "!!! ")) for n in range(100, 110)
]
LOW_QUALITY_DOCS += [(n, f"word{n} " * 200) for n in range(110, 120)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(1)


def make_partial_labels_df(spark):
    edge_case_labels = [(None, 1), (1, None), (0, 1), (100, 1), (5555, 0)]
    return make_labels_df(
        spark,
        [(n, int(n < 100)) for n, _ in (HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)[::2]]
        + edge_case_labels,
    )


def test_predicts_held_out_labels(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels")
    resampled_df = resample(
        read_corpus(spark, sample_dir), labels_df.filter("doc_id % 2 = 0")
    )
    held_out_df = resampled_df.select("document.doc_id", "keep").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(keep) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_log_weights_match_target_to_raw_likelihood_ratio(spark):
    config = ResamplingConfig(n_buckets=512, smoothing=1)
    features = {
        n: hashed_ngrams(pa.array([text]), 512)[1].ravel().tolist()
        for n, text in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    }
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_sample = (
        spark.range(0, len(HIGH_QUALITY_DOCS), 2)
        .orderBy(xxhash64("id", lit(0)))
        .take(20)
    )
    target_counts = Counter(bucket for (n,) in target_sample for bucket in features[n])
    scale = target_counts.total() / raw_counts.total()
    for row in resample(
        make_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
        make_partial_labels_df(spark),
        config,
    ).collect():
        ratios = [
            (target_counts[b] + 1) / (raw_counts[b] * scale + 1)
            for b in features[row.document.doc_id]
        ]
        assert row.log_weight == pytest.approx(2 * 256 * mean(map(math.log, ratios)))


def test_gumbel_sampling_selects_exactly_k_deterministically(spark):
    docs_df = make_documents_df(spark, [(n, "same") for n in range(3000)])
    labels_df = make_labels_df(spark, [(0, 1)])
    ranked_rows = (
        resample(docs_df, labels_df, ResamplingConfig(k=700)).orderBy("rank").collect()
    )
    noise = [row.draw - row.log_weight for row in ranked_rows]
    assert noise == sorted(noise, reverse=True)
    assert sum(noise) / 3000 == pytest.approx(0.5772, abs=0.08)
    assert [row.keep for row in ranked_rows] == [True] * 700 + [False] * 2300
    rerun_df = resample(docs_df.repartition(5), labels_df, ResamplingConfig(k=700))
    assert rerun_df.orderBy("rank").collect() == ranked_rows


def test_filter_drops_low_quality_docs_and_preserves_other_rows(spark):
    docs_df = make_documents_df(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + make_edge_case_rows()
    )
    filtered_df = filter_resampled(
        docs_df,
        make_partial_labels_df(spark),
        ResamplingConfig(max_target_documents=25),
    )
    counts = Counter(row.doc_id for row in filtered_df.collect())
    assert filtered_df.dtypes == docs_df.dtypes
    assert all(counts[n] == 1 for n, _ in HIGH_QUALITY_DOCS) and not any(
        counts[n] for n, _ in LOW_QUALITY_DOCS
    )
    assert (counts[900], counts[904], counts[907], counts[None]) == (1, 1, 3, 2)


@pytest.mark.parametrize(
    "rows, known",
    [([], [(1, 1)]), (LOW_QUALITY_DOCS, []), (LOW_QUALITY_DOCS, [(100, 0)])],
)
def test_filter_keeps_all_rows_without_target_documents(spark, rows, known):
    assert filter_resampled(
        make_documents_df(spark, rows), make_labels_df(spark, known)
    ).count() == len(rows)
