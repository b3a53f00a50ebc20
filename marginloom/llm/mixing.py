"""Resample sources to target weights by entropy balancing, using only built-in Spark functions.

Among the sampling rates that meet each source's target word count, those closest in relative entropy to a
uniform rate of 1 have the form `min(max_repeats, exp(tilt * size))`, with one tilt per source (Hainmueller,
2012). The tilts minimise a convex dual, solved by Newton's method from aggregates over the documents. The
rates of long documents change the most, so the fewest documents are duplicated or dropped.

Texts are not shuffled. The plan is computed from document sizes and applied as three parameters per source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from marginloom.llm.frames import WORD_PATTERN, text_or_empty, unique_column_name
from marginloom.operators.ordering import with_global_row_number
from marginloom.operators.relational import join_lookup
from marginloom.sources.scratch import checkpoint, staged

Weights = Mapping[str | None, float] | Sequence[float]
SourceJoin = Callable[[DataFrame, DataFrame, str], DataFrame]

_BROADCAST_BYTES = 16 << 20
_NEWTON_STEPS = 60
_NEWTON_TOLERANCE = 1e-4
_PRIORITY_BUCKETS = 4096


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add the sampling plan: `size` in words, per-source `source_size` and `target`, `rate` and `copies`.

    `budget` times the total word count is allocated across sources in proportion to `weights`. Pass either a
    mapping by source name, where missing sources get zero weight, or a sequence that is assigned round-robin
    to the sources in code point order. Each target is capped at `max_repeats` times the source size, and
    the excess is redistributed to the other sources by weight.

    Rates are rounded up or down so that a source is within half a document of its target, or about 0.01%
    for a large source. Sampling depends only on the seed, id and text, so reruns are deterministic and
    duplicate rows get the same result. Null is treated as a separate source and sorts last. Rows with no
    words get zero copies.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if budget < 0 or max_repeats < 1 or min(weight_values, default=-1) < 0:
        raise ValueError(
            "give a budget and weights of 0 or more, and allow a document at least once"
        )
    key = coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 32) + 0.5
    ) / 2.0**32

    with staged(
        docs.select(key.alias("key"), size.alias("size"), draw.alias("draw"))
    ) as doc_sizes:
        histogram = checkpoint(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
        )
        sources = checkpoint(_assign_source_weights(histogram, weights))
        table_bytes = sources.agg(F.sum(octet_length("key") + 128)).first()[0] or 0
        join = partial(_join_sources, small=table_bytes <= _BROADCAST_BYTES)
        sources = _with_targets(sources, budget, max_repeats)
        sources = _with_tilts(sources, histogram, max_repeats, join)
        sources = checkpoint(
            _with_priority_cutoffs(sources, doc_sizes, max_repeats, join)
        )

    key_col = unique_column_name(docs, "source_key")
    plan_col = unique_column_name(docs, "source_plan")
    plans = sources.select(col("key").alias(key_col), struct("*").alias(plan_col))
    plan, rate = col(plan_col), col("rate")
    priority = _sampling_priority(rate, draw)
    extra_copy = when(
        (priority <= plan["last_ticket"]) | (priority == plan["extra_ticket"]), 1
    ).otherwise(0)
    return (
        join(docs.withColumns({key_col: key, "size": size}), plans, key_col)
        .withColumns({"source_size": plan["source_size"], "target": plan["target"]})
        .withColumn("rate", _sampling_rate(plan["tilt"], max_repeats))
        .withColumn("copies", (floor(rate) + extra_copy).cast("int"))
        .drop(key_col, plan_col)
    )


def apply_mix(planned_docs: DataFrame) -> DataFrame:
    """Emit each row `copies` times, with a zero-based `copy` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return planned_docs.withColumn("copy", explode(copy_indices))


def _join_sources(
    rows: DataFrame, sources: DataFrame, key: str, small: bool
) -> DataFrame:
    return (
        rows.join(broadcast(sources), key, "left")
        if small
        else join_lookup(rows, sources, [key], "left")
    )


def _assign_source_weights(histogram: DataFrame, weights: Weights) -> DataFrame:
    sources = histogram.groupBy("key").agg(
        F.sum("words").alias("source_size"),
        F.min(nullif("size", lit(0))).alias("shortest"),
    )
    if isinstance(weights, Mapping):
        keys = lit(["-" if source is None else f"+{source}" for source in weights])
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "key"), lit(0.0))
        )
    weight_index = ((col("ranking") - 1) % len(weights)).cast("int")
    return with_global_row_number(sources, ["key"]).withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add each source's `target` word count by water-filling.

    Increase the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    capacity = col("source_size").cast("double") * max_repeats
    weight = col("weight")
    words_per_weight, previous_count = 0.0, None
    while True:
        is_uncapped = capacity > weight * words_per_weight
        total_words, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_uncapped, 0.0).otherwise(capacity)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == previous_count:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        previous_count = uncapped_count


def _sampling_rate(tilt: Column, max_repeats: int) -> Column:
    size = col("size")
    return when(size > 0, least(exp(tilt * size), lit(float(max_repeats)))).otherwise(
        0.0
    )


def _with_tilts(
    sources: DataFrame, histogram: DataFrame, max_repeats: int, join: SourceJoin
) -> DataFrame:
    """Add each source's `tilt` by minimising the dual with Newton's method.

    The gradient is the expected word count minus the target, and the Hessian is diagonal. Capped rates make
    the gradient non-smooth, so each source brackets its root and falls back to bisection whenever a Newton
    step would leave the bracket.
    """
    target = col("target")
    tilt = col("tilt")
    gradient = col("gradient")
    is_capped = target >= col("source_size").cast("double") * max_repeats
    state = sources.select(
        "key",
        "source_size",
        "target",
        when(target == 0, -math.inf)
        .when(is_capped, math.inf)
        .otherwise(0.0)
        .alias("tilt"),
        least(log(try_divide(target, "source_size")) / col("shortest"), lit(0.0)).alias(
            "low"
        ),
        (math.log(max_repeats) / col("shortest")).alias("high"),
    )
    expected_words = col("words") * _sampling_rate(tilt, max_repeats)
    curvature = when(
        tilt * col("size") <= math.log(max_repeats), expected_words * col("size")
    )
    converged = F.abs(gradient) <= _NEWTON_TOLERANCE * target
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, "hessian")
    next_tilt = (
        when(converged, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_NEWTON_STEPS):
        derivatives = checkpoint(
            join(histogram, state, "key")
            .groupBy(state.columns)
            .agg(
                (F.sum(expected_words) - target).alias("gradient"),
                F.sum(curvature).alias("hessian"),
            )
        )
        state = derivatives.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(state.columns)
        if derivatives.where(~converged).isEmpty():
            break
    return state.drop("low", "high")


def _sampling_priority(rate: Column, draw: Column) -> Column:
    """Return a document's priority bucket for rounding up (lowest first), or null if its rate is an integer.

    Uses Pareto sampling (Rosén, 1997): the probability of falling in the lower half of the buckets equals
    the fractional part of the rate.
    """
    fraction = rate - floor(rate)
    down_weight = draw * (1 - fraction)
    up_weight = fraction * (1 - draw)
    return when(
        fraction > 0, floor(_PRIORITY_BUCKETS * down_weight / (down_weight + up_weight))
    )


def _with_priority_cutoffs(
    sources: DataFrame, doc_sizes: DataFrame, max_repeats: int, join: SourceJoin
) -> DataFrame:
    """Select priority buckets in order while they fit the target, plus the one that best fills the gap."""
    rate = _sampling_rate(col("tilt"), max_repeats)
    priority = col("ticket")
    words = col("words")
    # Window partitions hold one row per priority bucket, regardless of the source's document count.
    source_window = Window.partitionBy("key")
    cumulative_words = F.sum(when(priority.isNotNull(), words)).over(
        source_window.orderBy(priority)
    )
    words_needed = col("target") - F.sum("certain").over(source_window)
    is_selected = col("called") <= col("wanted")
    shortfall = col("wanted") - F.sum(when(is_selected, words).otherwise(0)).over(
        source_window
    )
    extra_candidate = when(
        ~is_selected & (words < 2 * col("left")),
        struct(F.abs(words - col("left")), priority),
    )
    return (
        join(doc_sizes, sources, "key")
        .groupBy(
            *sources.columns, _sampling_priority(rate, col("draw")).alias("ticket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.sum(col("size") * floor(rate)).alias("certain"),
        )
        .withColumns({"called": cumulative_words, "wanted": words_needed})
        .withColumn("left", shortfall)
        .groupBy(sources.columns)
        .agg(
            F.max(when(is_selected, priority)).alias("last_ticket"),
            F.min(extra_candidate)["ticket"].alias("extra_ticket"),
        )
    )
