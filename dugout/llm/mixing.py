"""Mix sources to target weights using a sample balanced on both word and document counts.

A source's sampling rate (target / size) is the expected number of copies of each of its documents.
The integer part is always taken, and the fractional part is sampled with the cube method. The
flight phase runs on bounded-size blocks; the undecided units (up to two per block) are merged into
far fewer blocks and processed again, until one block per source remains for the landing phase.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from dugout.llm.arrays import mark_run_starts
from dugout.llm.cube import run_flight_phase, run_landing_phase
from dugout.llm.documents import (
    WORD_PATTERN,
    document_key,
    nest_rows_with_key,
    read_corpus,
    text_or_empty,
)
from dugout.llm.workers import bucket_count, hash_bucket, map_buckets
from dugout.operators.joins import lookup_join
from dugout.operators.ranks import with_rank
from dugout.sources.storage import stage

_UNITS_PER_BUCKET = 200_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping of source to weight (unlisted sources get 0) or a list assigned
    cyclically to sources in code point order, nulls last. The total budget, ``share`` times the
    corpus word count, is split by weight. Each target is capped at ``max_copies`` times its
    source's word count, and the excess is redistributed to the other sources. ``block_size``
    bounds the number of documents per flight-phase block.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (3, 1, 2)
    share: float = 1.5
    max_copies: int = 2
    seed: int = 0
    block_size: int = 512

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.share, self.max_copies) < 0
            or self.block_size < 4
        ):
            raise ValueError(
                "a mix needs weights, no negative number, and blocks of 4 or more"
            )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target under the default mix."""
    return report_sampled_words(read_corpus(spark, data_dir))


def report_sampled_words(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Report ``plan_mix`` and the words ``taken`` for each row of ``docs``, including duplicates."""
    word_counts = _stage_word_counts(docs)
    plan = _plan_from_word_counts(word_counts, config).drop("size")
    return lookup_join(
        word_counts, plan, ["document", "source"], nulls_match=True
    ).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row according to ``plan_mix``, preserving all columns and its original id."""
    plan = (
        plan_mix(docs, config)
        .filter("copies > 0")
        .select("document", "source", "copies")
    )
    keyed_rows = nest_rows_with_key(docs, document_key(), col("source"))
    sampled = lookup_join(
        keyed_rows, plan, ["document", "source"], "inner", nulls_match=True
    )
    return sampled.select(inline(array_repeat("row", col("copies"))))


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many ``copies`` of each ``document`` to include in the mix.

    Also returns ``source``, ``size`` in words, ``source_size``, the source's ``target`` and
    ``n_rows``: rows with the same id, text and source are all counted and sampled as one unit. A
    source deviates from its target by at most half the words of one unit, usually a small one.

    Null or empty text has size 0, a null source is treated as its own source, and sources with no
    words are not sampled. Sampling is deterministic for the same rows and seed. Extra columns are
    ignored, and empty input produces empty output.
    """
    return _plan_from_word_counts(_stage_word_counts(docs), config)


def _stage_word_counts(docs: DataFrame) -> DataFrame:
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    return stage(docs.select(document_key(), "source", word_count), "mix")


def _plan_from_word_counts(word_counts: DataFrame, config: MixConfig) -> DataFrame:
    units = stage(
        word_counts.groupBy(*word_counts.columns).agg(count("*").alias("n_rows")), "mix"
    )
    source_targets = compute_source_targets(units, config)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    seed = xxhash64("document", "source", lit(config.seed))
    n_blocks = ceil(col("n_units") / config.block_size)
    pending = lookup_join(
        units, source_targets, "source", "inner", nulls_match=True
    ).withColumns(
        {
            "certain": floor(sampling_rate),
            "chance": sampling_rate % 1,
            "seed": seed,
            "n_blocks": n_blocks,
            "block": hash_bucket(n_blocks, seed),
        }
    )
    return _draw_balanced_sample(
        pending, units.count(), config.block_size // 2
    ).selectExpr(
        "document",
        "source",
        "size",
        "source_size",
        "target",
        "n_rows",
        "CAST(certain + chance AS INT) AS copies",
    )


def compute_source_targets(units: DataFrame, config: MixConfig) -> DataFrame:
    """Return each ``source`` with its ``place``, ``n_units``, ``source_size`` and ``target``."""
    sources = units.groupBy("source").agg(
        count("*").alias("n_units"), expr("sum(size * n_rows) AS source_size")
    )
    sources = with_rank(sources, [asc_nulls_last("source")], "place")
    weight = _source_weight(config.weights)
    max_target = col("source_size") * float(config.max_copies)
    # Water-filling: each source that hits its cap leaves more of the budget for the others.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > max_target
        n_capped, remaining_budget, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size") * config.share
            - F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_target)
            )
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))
    weight_array = lit([float(weight) for weight in weights])
    return weight_array[((col("place") - 1) % len(weights)).cast("int")]


def _draw_balanced_sample(
    pending: DataFrame, n_pending: int, merge_factor: int
) -> DataFrame:
    """Resolve every inclusion probability (``chance``) to 0 or 1."""
    schema = pending.schema.toNullable().toDDL()
    decided = []
    while True:
        n_buckets = bucket_count(pending.sparkSession, n_pending, _UNITS_PER_BUCKET)
        bucketed = pending.withColumn(
            "bucket", hash_bucket(n_buckets, "place", "block")
        )
        updated = stage(map_buckets(bucketed, _run_block_flight_phase, schema), "mix")
        decided.append(updated.filter("chance IN (0, 1)"))
        pending = updated.filter("chance NOT IN (0, 1)").withColumns(
            {
                "n_blocks": ceil(col("n_blocks") / merge_factor),
                "block": floor(col("block") / merge_factor),
            }
        )
        if not (n_pending := pending.count()):
            return reduce(DataFrame.unionByName, decided)


def _run_block_flight_phase(units: pa.Table) -> pa.Table:
    sort_keys = [(name, "ascending") for name in ("place", "block", "seed")]
    units = units.drop_columns("bucket").sort_by(sort_keys)
    source_rank, block, n_blocks, size, n_rows, seed = (
        units[name].to_numpy()
        for name in ("place", "block", "n_blocks", "size", "n_rows", "seed")
    )
    group_ids = mark_run_starts(source_rank, block).cumsum()
    n_words = size * n_rows
    is_final = n_blocks == 1
    probs = run_flight_phase(
        group_ids, units["chance"].to_numpy(), n_words, n_rows, seed
    )
    probs[is_final] = run_landing_phase(
        group_ids[is_final], probs[is_final], n_words[is_final]
    )
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs)
    )
