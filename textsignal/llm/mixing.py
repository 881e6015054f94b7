"""Mix sources to target weights using systematic sampling.

Within each source, the documents' expected copy counts are accumulated into a running total that
starts at a random offset. A document is emitted once for each integer boundary its contribution
crosses, so its copy count is the expected value rounded up or down. Documents are sorted by size,
which keeps a source's total within one document's size of its target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from textsignal.defaults import SEED
from textsignal.llm.texts import word_count
from textsignal.operators.execution import create_small_dataframe
from textsignal.operators.frames import (
    left_join_lookup,
    add_row_ids,
    add_running_total,
    unique_column_name,
    materialize_narrow,
)

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so adjacent tasks round the running total the same way at their shared boundary.
_DECIMAL_TYPE = "decimal(18, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times each document is sampled.

    A budget of ``total_share`` times the corpus size is split across sources by weight. Each target is
    capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other sources.
    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence that is
    cycled over the sources in code point order. ``size`` defaults to the word count.

    A null source is treated as a separate source and sorts last. Null and empty texts have size zero and are
    sampled like the rest of their source; a source of size zero gets no copies. Duplicate rows are sampled
    separately, ties in size are broken by a seeded hash of the id, and empty input yields empty output.
    Existing columns with the same names are overwritten. The result does not depend on the partitioning.
    """
    df, row_id_col = add_row_ids(docs)
    return left_join_lookup(
        df,
        col(row_id_col),
        _build_mix_plan(df, row_id_col, weights, total_share, max_repeats, size, seed),
    ).drop(row_id_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Emit each document as many times as ``plan_mix`` specifies, leaving its columns unchanged."""
    df, row_id_col = add_row_ids(docs)
    copies_col = unique_column_name("copies", df)
    plan = _build_mix_plan(
        df, row_id_col, weights, total_share, max_repeats, size, seed
    )
    with_copies = left_join_lookup(
        df, col(row_id_col), plan.select("row_no", col("copies").alias(copies_col))
    )
    return with_copies.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(row_id_col, copies_col)


def _build_mix_plan(
    df: DataFrame,
    row_id_col: str,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if total_share < 0 or max_repeats < 1:
        raise ValueError(
            "total_share must not be negative, and max_repeats must be at least 1"
        )
    size = (
        word_count(col("text")) if size is None else coalesce(size.cast("long"), lit(0))
    )
    tiebreaker = array(
        *(
            xxhash64(lit(seed), name)
            for name in ("doc_id", "text")
            if name in df.columns
        )
    )
    doc_sizes = materialize_narrow(
        df.select(row_id_col, "source", size, tiebreaker).toDF(
            "row_no", "source", "size", "tie"
        ),
        "sizes",
    )

    sources = materialize_narrow(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = _compute_source_targets(
        materialize_narrow(_with_source_weights(sources, weights), "weights"),
        total_share,
        max_repeats,
    )
    doc_sizes = materialize_narrow(
        left_join_lookup(
            doc_sizes, struct("source"), materialize_narrow(targets, "targets")
        ),
        "line",
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )
    offset = (pmod(xxhash64(lit(seed), "source"), lit(10**12)) / 10**12).cast(
        _DECIMAL_TYPE
    )
    with_totals = add_running_total(
        doc_sizes,
        ["source"],
        ["size", "tie", "row_no"],
        expected_copies,
        "expected_so_far",
    )
    cumulative = offset + col("expected_so_far")
    copies = (floor(cumulative) - floor(cumulative - expected_copies)).cast("int")
    return with_totals.select(
        "row_no", "size", "source_size", "target", copies.alias("copies")
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be at least one weight, and none may be negative")
    if isinstance(weights, Mapping):
        weights_df = create_small_dataframe(
            sources.sparkSession,
            list(zip(weights, values)),
            "source string, weight double",
        )
        return left_join_lookup(
            sources, struct("source"), weights_df.select(struct("source"), "weight")
        ).fillna(0.0, "weight")
    with_null_flag = sources.withColumn("is_null", col("source").isNull())
    ranked = add_running_total(
        with_null_flag, [], ["is_null", "source"], lit(1), "rank"
    )
    return ranked.withColumn(
        "weight", lit(values)[((col("rank") - 1) % len(values)).cast("int")]
    )


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the target per unit weight until uncapped sources absorb the remaining budget."""
    cap = col("source_size").cast("double") * max_repeats
    target_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= target_per_weight * col("weight")
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            total_share * F.sum("source_size")
            - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(cap, target_per_weight * col("weight"))
            return sources.select(
                struct("source").alias("key"), "source_size", target.alias("target")
            )
        target_per_weight = max(target_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
