"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count, the mix uses those with the
lowest relative entropy from sampling every document once. They have the form
``min(max_copies, exp(tilt * size))``, with one exponential tilt per source. The tilts minimise the
convex dual problem and are found by Newton's method, with one Spark aggregation per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.frames import scratch_name, stored, get_shuffle_partitions
from spendscope.llm.texts import document_id, document_text, word_count

# Per-source statistics are collected to the driver and broadcast, so the source count is limited.
MAX_SOURCES = 500_000
MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-6
# At this tilt the sampling rate underflows to 0, even for a one-word document.
VANISHING_TILT = -1000.0

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Compute each document's copy count in the mix from its ``doc_id``, ``text`` and ``source``.

    ``budget`` times the corpus word count is allocated to sources by weight. Each target is capped
    at ``max_copies`` times the source size, and any excess is redistributed to the other sources.
    ``weights`` maps sources to weights (0 if absent), or is a list that is cycled over the
    sources in code point order. Null is treated as a regular source and sorts last.

    Returns every input row with its ``size`` in words, its source's ``source_size`` and ``target``,
    its ``rate``, and ``copies``: the rate rounded up or down. A source deviates from its target by
    at most half its longest document, and usually by a few words. Existing columns with these names
    are overwritten and others are preserved. Documents without words get one copy. Duplicate rows
    count separately. Ties are broken by a hash of id, text and seed, so the result is deterministic.
    Empty input produces empty output.
    """
    ranked_df, plan_exprs, temp_cols = _build_plan(
        documents, weights, budget, max_copies, seed
    )
    return ranked_df.withColumns(plan_exprs).drop(*temp_cols)


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, leaving its columns unchanged."""
    ranked_df, plan_exprs, temp_cols = _build_plan(
        documents, weights, budget, max_copies, seed
    )
    copy_col = scratch_name("copy")
    replicated_df = ranked_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), plan_exprs["copies"]))
    )
    return replicated_df.drop(copy_col, *temp_cols)


def _build_plan(
    documents: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> tuple[DataFrame, dict[str, Column], list[str]]:
    """Return the ranked documents, the plan's column expressions and the temporary column names."""
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative and max_copies must be at least 1"
        )
    key_col, hash_col, quota_col, rank_col = map(
        scratch_name, ("key", "ticket", "share", "place")
    )
    keyed_df = documents.withColumn(
        hash_col, F.xxhash64(F.lit(seed), document_id(), document_text())
    )
    # Rank each (source, size) group by hash in about one slice per task, so that a large group does
    # not land in a single task. Slices are hash ranges, so the slice count does not affect ranks.
    slice_id = F.shiftright(
        hash_col, 64 - get_shuffle_partitions(documents).bit_length()
    )
    slice_key = F.struct("source", word_count(document_text()), slice_id)
    keyed_df = keyed_df.withColumn(
        key_col, slice_key.cast("struct<source: string, size: long, slice: long>")
    )
    counts_df = (
        keyed_df.select(f"{key_col}.*").groupBy("source", "size", "slice").count()
    )
    slices = stored(counts_df, "mix-slices")
    sizes = slices.groupBy("source", "size").agg(F.sum("count").alias("documents"))
    rates = _balanced_rates(stored(sizes, "mix-sizes"), weights, budget, max_copies)
    quotas = rates.groupBy("number").applyInArrow(
        _round_source_rates, f"{rates.schema.toDDL()}, up long"
    )

    slice_quotas = _allocate_slice_quotas(slices, quotas).toDF(key_col, quota_col)
    ranked_df = keyed_df.join(slice_quotas, key_col, "left").withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(hash_col))
    )
    quota = F.col(quota_col)
    plan_exprs = {
        "size": F.col(key_col)["size"],
        **{name: quota[name] for name in ("source_size", "target", "rate")},
        "copies": F.floor(quota["rate"]).cast("int")
        + (F.col(rank_col) <= quota["up"]).cast("int"),
    }
    return ranked_df, plan_exprs, [key_col, hash_col, quota_col, rank_col]


def allocate_source_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, cap: float
) -> np.ndarray:
    """Allocate ``total`` by weight, limiting each source to ``cap`` times its size."""
    targets = np.zeros(len(sizes))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > cap * sizes
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = cap * sizes[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def _balanced_rates(
    sizes: DataFrame, weights: Weights, budget: float, cap: int
) -> DataFrame:
    """Solve for the sampling rate per (source, size). The dual needs only the document counts."""
    spark = sizes.sparkSession
    total_words = F.col("size") * F.col("documents")
    source_totals = sizes.groupBy("source").agg(F.sum(total_words).alias("source_size"))
    if source_totals.count() > MAX_SOURCES:
        raise ValueError(f"A mix can weigh at most {MAX_SOURCES} sources")
    sources = (
        source_totals.toArrow()
        .sort_by("source")
        .rename_columns(["name", "source_size"])
    )
    source_sizes = sources["source_size"].to_numpy().astype(float)
    source_weights = _resolve_source_weights(sources["name"].to_pylist(), weights)
    targets = allocate_source_targets(
        source_sizes, source_weights, budget * source_sizes.sum(), cap
    )
    sources = sources.append_column("number", [np.arange(len(sources))])
    sources = sources.append_column("target", [targets])

    def compute_rates(tilts: np.ndarray) -> DataFrame:
        tilts_df = spark.createDataFrame(sources.append_column("tilt", [tilts]))
        joined_df = sizes.join(
            F.broadcast(tilts_df), F.col("source").eqNullSafe(F.col("name"))
        )
        return joined_df.withColumn(
            "rate", F.least(_uncapped_rate(), F.lit(float(cap)))
        )

    # The dual's gradient is the sampled word count minus the target. The cap makes it non-smooth,
    # so fall back to bisection when a Newton step leaves the bracket around the root.
    low = np.full(len(targets), VANISHING_TILT)
    high = np.full(len(targets), math.log(cap) + 1)
    tilts = np.select([targets >= cap * source_sizes, targets == 0], [high, low], 0.0)
    sampled_words = total_words * F.col("rate")
    slope = F.when(_uncapped_rate() <= cap, sampled_words * F.col("size")).otherwise(
        0.0
    )
    for _ in range(MAX_NEWTON_STEPS):
        rates = compute_rates(tilts)
        sums = (
            rates.groupBy("number")
            .agg(F.sum(sampled_words), F.sum(slope))
            .toArrow()
            .sort_by("number")
        )
        gradient = sums[1].to_numpy() - targets
        curvature = sums[2].to_numpy()
        has_converged = np.abs(gradient) <= TOLERANCE * targets
        if has_converged.all():
            return rates.drop("name", "tilt")
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        next_tilts = tilts - gradient / np.maximum(curvature, 1e-200)
        next_tilts = np.where(
            (low < next_tilts) & (next_tilts < high), next_tilts, (low + high) / 2
        )
        tilts = np.where(has_converged, tilts, next_tilts)
    raise ArithmeticError(f"The mix's rates did not settle in {MAX_NEWTON_STEPS} steps")


def _uncapped_rate() -> Column:
    return F.exp(F.col("tilt") * F.col("size"))


def _resolve_source_weights(sources: list[str | None], weights: Weights) -> np.ndarray:
    if isinstance(weights, Mapping):
        resolved = np.array([weights.get(source, 0.0) for source in sources], float)
    else:
        resolved = np.array(list(islice(cycle(weights), len(sources))), float)
    if (
        len(resolved) < len(sources)
        or not (np.isfinite(resolved) & (resolved >= 0)).all()
    ):
        raise ValueError("Every source needs a finite weight of at least 0")
    return resolved


def _round_source_rates(rates: pa.Table) -> pa.Table:
    """Add ``up``: the number of documents of each size whose rate is rounded up.

    Sizes are processed in descending order, each compensating for the accumulated rounding error
    in words. A source of ``n`` words has fewer than ``sqrt(2 n) + 1`` distinct sizes.
    """
    rates = rates.sort_by([("size", "descending")])
    sizes, doc_counts = (rates[name].to_numpy() for name in ("size", "documents"))
    base_copies = np.floor(rates["rate"].to_numpy())
    # Round off floating-point noise from the tilt, which depends on summation order.
    fractions = (rates["rate"].to_numpy() - base_copies).round(9)
    remaining_words = rates["target"][0].as_py() - math.fsum(
        sizes * doc_counts * base_copies
    )
    expected, capacity = (
        sizes * doc_counts * fraction for fraction in (fractions, fractions > 0)
    )
    expected_after, capacity_after = (
        words.sum() - words.cumsum() for words in (expected, capacity)
    )

    round_up_counts = np.zeros(len(rates), np.int64)
    for i in np.flatnonzero(fractions):
        ideal_count = round((remaining_words - expected_after[i]) / sizes[i], 6)
        candidates = np.clip(
            [math.floor(ideal_count), math.ceil(ideal_count)], 0, doc_counts[i]
        )
        residuals = remaining_words - candidates * sizes[i]
        # Prefer the closer candidate, unless shorter documents cannot absorb its residual.
        uncorrectable_error = np.abs(residuals - residuals.clip(0, capacity_after[i]))
        best = np.lexsort([np.abs(candidates - ideal_count), uncorrectable_error])[0]
        round_up_counts[i], remaining_words = candidates[best], residuals[best]
    return rates.append_column("up", [round_up_counts])


def _allocate_slice_quotas(slices: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each slice's key with its rate and the ``up`` quota remaining after earlier slices."""
    group_key = F.struct("source", "size").alias("kind")
    preceding_window = (
        Window.partitionBy("kind")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = slices.select(group_key, "slice", "count").withColumn(
        "passed", F.coalesce(F.sum("count").over(preceding_window), F.lit(0))
    )
    slice_quotas = offsets_df.join(quotas.withColumn("kind", group_key), "kind")
    return slice_quotas.select(
        F.struct("source", "size", "slice"),
        F.struct(
            "source_size", "target", "rate", (F.col("up") - F.col("passed")).alias("up")
        ),
    )
