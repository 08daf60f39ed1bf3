"""Exact top-k maximum inner product search using the no-random-access (NRA) algorithm.

The method is from Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003).
Each dimension has a list of candidates sorted by descending magnitude, which supports queries of
either sign. Scanning the lists in order accumulates a partial score for each candidate, and the
magnitudes at the current depth bound the remaining contribution. A query terminates early once no
other candidate can enter its top ``k``, and only those ``k`` are scored in full.

Each task searches one candidate block for one query block, and Spark merges the per-block results.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from dugout.llm.documents import read_corpus
from dugout.llm.workers import ship_library

# Equivalent brute-force query in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY s.score DESC, c.vec_id)::INT AS rank,
       c.vec_id, s.score
FROM vectors q, vectors c, (SELECT list_inner_product(q.vector, c.vector)::BIGINT AS score) s
WHERE q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
QUALIFY rank <= 20
"""

# Scan depths, as fractions of the list length, at which the score bounds are checked.
_SCAN_DEPTHS = (0, 1 / 8, 1 / 2, 7 / 8, 15 / 16, 31 / 32, 1)
_QUERY_BATCH_SIZE = 64
_MAX_SCORE = 2**63 - 1


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches among all embeddings for each one whose id is divisible by 20."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` of ``floor(scale * x)`` for each ``embedding``.

    Embeddings that are null or contain a null or non-finite component are dropped. Components are
    clamped to the 64-bit range.
    """
    is_finite = "coalesce(abs(double(x)) < double('inf'), false)"
    return embeddings.filter(f"forall(embedding, x -> {is_finite})").selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Rows with a null in either are dropped,
    and extra columns are ignored. A query never matches its own id, and ties go to the smaller id.
    Shorter vectors are zero-padded. Candidates are not deduplicated; queries are deduplicated by
    id, keeping the smallest vector. Scores are clamped to the 64-bit range.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        return df.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )

    def count_blocks(df: DataFrame) -> int:
        return max(1, -(-df.count() // block_rows))

    def group_by_block_pair(
        df: DataFrame, n_blocks: int, block_col: str, n_other: int, other_col: str
    ) -> DataFrame:
        # Round-robin partitioning bounds the block size even when a row is heavily duplicated.
        blocks = df.repartition(n_blocks).withColumn(block_col, spark_partition_id())
        blocks = blocks.withColumn(
            other_col, explode(sequence(lit(0), lit(n_other - 1)))
        )
        return blocks.groupBy("query_block", "candidate_block")

    ship_library(candidates.sparkSession)
    queries = (
        select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = select_valid_vectors(candidates)
    query_axis = (count_blocks(queries), "query_block")
    candidate_axis = (count_blocks(candidates), "candidate_block")
    block_top_k = (
        group_by_block_pair(queries, *query_axis, *candidate_axis)
        .cogroup(group_by_block_pair(candidates, *candidate_axis, *query_axis))
        .applyInArrow(
            lambda query_block, candidate_block: _search_block(
                query_block, candidate_block, k
            ),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = block_top_k.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """A candidate block stored as one sorted list per dimension, split into scan ranges."""

    def __init__(self, vectors: np.ndarray):
        self._size = len(vectors)
        order = (-abs(vectors.T)).argsort(axis=1, kind="stable")
        entries = np.take_along_axis(vectors.T, order, axis=1)
        self._stretches = []
        for start, stop in pairwise(
            int(np.ceil(depth * self._size)) for depth in _SCAN_DEPTHS
        ):
            scanned = np.zeros_like(entries)
            unscanned_bounds = np.zeros_like(entries)
            np.put_along_axis(
                scanned, order[:, start:stop], entries[:, start:stop], axis=1
            )
            np.put_along_axis(
                unscanned_bounds,
                order[:, stop:],
                abs(entries[:, stop : stop + 1]),
                axis=1,
            )
            self._stretches.append((scanned, unscanned_bounds))

    def contenders(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield top-``k`` (query, candidate) indices for queries that finish in each scan range.

        Candidates still tied for rank ``k`` after a full scan are also included.
        """
        active = np.arange(len(queries))
        partial_scores = np.zeros((len(queries), self._size), queries.dtype)
        kth_idx = max(self._size - k, 0)
        for scanned, unscanned_bounds in self._stretches:
            partial_scores += queries[active] @ scanned
            slack = abs(queries[active]) @ unscanned_bounds
            lower = _clip_scores(partial_scores - slack)
            upper = _clip_scores(partial_scores + slack)
            lower.partition(kth_idx, axis=1)
            qualifies = upper >= lower[:, kth_idx, None]
            is_done = (np.count_nonzero(qualifies, axis=1) <= k) | (
                not unscanned_bounds.any()
            )
            query_idx, candidate_idx = qualifies[is_done].nonzero()
            yield active[is_done][query_idx], candidate_idx
            if is_done.all():
                return
            active = active[~is_done]
            partial_scores = partial_scores[~is_done]


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        query_matrix, candidate_matrix = _to_padded_matrices(
            queries["vector"], candidates["vector"]
        )
        sorted_lists = SortedLists(candidate_matrix)
        sorted_ids = np.sort(candidate_ids)
        n_self_matches = sorted_ids.searchsorted(
            query_ids, "right"
        ) - sorted_ids.searchsorted(query_ids)
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for query_idx, candidate_idx in sorted_lists.contenders(
                query_matrix[batch], k + n_self_matches[batch].max()
            ):
                query_idx += start
                pairs = np.flatnonzero(
                    query_ids[query_idx] != candidate_ids[candidate_idx]
                )
                for group in np.split(
                    pairs, np.flatnonzero(np.diff(query_idx[pairs])) + 1
                ):
                    products = (
                        query_matrix[query_idx[group]]
                        * candidate_matrix[candidate_idx[group]]
                    )
                    scores = _clip_scores(products.sum(axis=1)).astype(np.int64)
                    matches = np.stack(
                        [
                            query_ids[query_idx[group]],
                            candidate_ids[candidate_idx[group]],
                            scores,
                        ]
                    )
                    results.append(matches[:, np.lexsort([matches[1], -scores])[:k]])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vectors to a common width, in the fastest dtype that keeps inner products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    score_bound = width = int(max(1, *map(np.max, lengths)))
    matrices = []
    for column, sizes in zip(columns, lengths):
        matrices.append(matrix := np.zeros((len(column), width), np.int64))
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
        score_bound *= max(int(matrix.max()), -int(matrix.min()), 1)
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-_MAX_SCORE, _MAX_SCORE) if scores.dtype == object else scores
