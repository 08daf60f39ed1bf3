import random

import duckdb
import numpy as np
import pytest

from dugout.llm.top_k import (
    NEAREST_EMBEDDINGS_SQL,
    SortedLists,
    nearest_embeddings,
    quantize,
    top_inner_products,
)
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    return df.selectExpr(
        "*", "'extra' AS score", "'extra' AS query_block", "'extra' AS rank"
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), 1 - 2**63
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").to_view("embeddings")
        expected = conn.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize("largest, k", [(2, 7), (40, 1), (10**6, 500), (2**32, 7)])
def test_blocked_top_k_matches_brute_force_with_ties_duplicates_and_overflow(
    spark, largest, k
):
    rng = random.Random(largest)
    rows = [
        (
            n,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([6, 6, 6, 3, 0]))
            ],
        )
        for n in range(200)
    ]
    rows += [(n, [largest] * 6) for n in range(200, 300)] + [rows[0], rows[0], rows[9]]
    invalid_rows = [(None, [1]), (400, None), (401, [1, None])]
    queries = rows[:300:3]
    top_k_df = top_inner_products(
        make_vectors_df(spark, queries + queries[:2] + invalid_rows),
        make_vectors_df(spark, rows + invalid_rows),
        k,
        70,
    )
    assert sorted(top_k_df.collect()) == list(brute_force_top_k(queries, rows, k))


def test_query_terminates_early_when_no_unseen_candidate_can_reach_top_k():
    candidates = np.random.default_rng(0).integers(-3, 4, (800, 8)).astype(np.float32)
    candidates[:5] = 100
    queries = np.array([[1] * 8, [-1] * 8], np.float32)
    batches = list(SortedLists(candidates).contenders(queries, 5))
    assert [indices.tolist() for indices in batches[0]] == [[0] * 5, [0, 1, 2, 3, 4]]
    assert len(batches) > 1 and set(batches[-1][0]) == {1}


def test_only_finite_embeddings_are_quantized(spark):
    rows = [
        [-0.01, 0.5],
        [],
        [3e38],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(rows), "vec_id long, embedding array<float>"
    )
    assert dict(quantize(embeddings_df).collect()) == {
        0: [-1, 32],
        1: [],
        2: [2**63 - 1],
    }


def test_returns_no_rows_for_empty_inputs_or_self_matches(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    for queries_df, candidates_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(queries_df, candidates_df, 3).count() == 0
