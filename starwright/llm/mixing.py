"""Mix sources to target weights using hash-based sampling.

Each document's key is hashed to a `draw` value. A source is repeated for as many full epochs as its target allows, and
the remainder is filled with documents whose hash is below a threshold. The threshold comes from a histogram of sizes
by hash prefix, refining only the bucket that contains it, so the documents never need to be sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.columns import (
    ColumnOrName,
    as_column,
    or_default,
    named_struct,
)
from starwright.llm.columns import pack, unpack
from starwright.operators.ordered import (
    max_before,
    with_window_measures,
    position,
    sum_before,
)
from starwright.operators.skew import salted_join
from starwright.storage.scratch import materialize, materialize_and_measure

DRAW_BITS = 60
# Each refinement splits a bucket into 4,096 sub-buckets, so three rounds distinguish 69 billion documents per source.
BUCKET_BITS = 12

MixWeights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    size: ColumnOrName,
    weights: MixWeights,
    budgets: Mapping[str, float],
    max_epochs: int = 3,
    key: ColumnOrName = "doc_id",
    source: ColumnOrName = "source",
    seed: int = 0,
) -> DataFrame:
    """Add `source_size` and, for each named budget, a struct of the source's `target` and the document's `copies`.

    A budget is a multiple of the total corpus `size`, allocated according to `weights`. Weights are either a mapping
    by source name (0 for missing sources) or a sequence assigned round-robin to sources in code point order, nulls
    last. Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others. Each source's
    sampled size is within half a document of its target. Results are deterministic and nested: a smaller budget's
    sample is a subset of a larger budget's.

    A null source is treated as a regular source. Null or negative sizes count as 0, and sources of size 0 are not
    sampled. Rows with equal keys, such as duplicates or null keys, are counted individually but included or excluded
    together. Empty input produces an empty result.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights) < 0
        or min(budgets.values()) < 0
    ):
        raise ValueError("weights and budgets cannot be negative")
    packed = pack(
        docs,
        # Wrap the join key in a struct to make joins null-safe.
        source=named_struct(name=source),
        draw=F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 64 - DRAW_BITS),
        size=F.greatest(as_column(size).cast("bigint"), F.lit(0)),
    )
    sizes = materialize(packed.drop("row"))
    sources, totals = materialize_and_measure(
        _assign_source_weights(sizes, weights).withColumn(
            "weight", F.col("weight") * F.sign("source_size")
        ),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    budget_sizes = {
        name: float(multiplier) * (totals["size"] or 0)
        for name, multiplier in budgets.items()
    }
    targets = _allocate_targets(
        sources.filter("weight > 0"), totals["weight"] or 0.0, budget_sizes, max_epochs
    )
    cutoff_entry = F.struct("budget", F.struct("target", "epochs", "threshold"))
    cutoffs = (
        _compute_sampling_thresholds(sizes, targets)
        .groupBy("source")
        .agg(F.collect_list(cutoff_entry).alias("cuts"))
    )
    sampling_plan = materialize(sources.join(cutoffs, "source", "left"))
    docs_with_plan = salted_join(
        packed.drop("size"), sampling_plan, ["source"], probe=sizes
    )
    mix_columns = {
        name: _sampling_decision(F.map_from_entries("cuts")[name], max_epochs)
        for name in budgets
    }
    return unpack(docs_with_plan, source_size="source_size", **mix_columns)


def repeat_rows(df: DataFrame, copies: ColumnOrName) -> DataFrame:
    """Repeat each row `copies` times, dropping rows where `copies` is 0 or null."""
    return unpack(pack(df, copy=F.explode(F.array_repeat(F.lit(True), copies))))


def _assign_source_weights(sizes: DataFrame, weights: MixWeights) -> DataFrame:
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_name = F.col("source.name")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source_name.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    with_window_keys = sources.withColumns(
        {"line": F.lit(0), "is_null": source_name.isNull()}
    )
    ranked = with_window_measures(
        with_window_keys, ["line"], ["is_null", "source"], {"place": position()}
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def _allocate_targets(
    sources: DataFrame,
    total_weight: float,
    budget_sizes: Mapping[str, float],
    max_epochs: int,
) -> DataFrame:
    """Compute each source's `target` for each `budget` using weighted max-min fair allocation.

    Sources are ordered by capacity per unit of weight. For each source, `level` is the remaining budget per unit of
    remaining weight, assuming all preceding sources are exhausted. It increases while that assumption holds, so its
    maximum is the actual allocation per unit of weight.
    """
    budgets = F.array(
        *(
            named_struct(budget=F.lit(name), amount=F.lit(amount))
            for name, amount in budget_sizes.items()
        )
    )
    capacity = F.col("source_size") * max_epochs
    source_budgets = sources.select(
        "*", (capacity / F.col("weight")).alias("lasts"), F.inline(budgets)
    )
    order_by = ["lasts", "source"]
    prefix_sums = with_window_measures(
        source_budgets,
        ["budget"],
        order_by,
        {"supplied": sum_before(capacity), "spent": sum_before("weight")},
    )
    level = F.try_divide(
        F.col("amount") - F.col("supplied"), total_weight - F.col("spent")
    )
    with_running_max = with_window_measures(
        prefix_sums.withColumn("level", level),
        ["budget"],
        order_by,
        {"peak": max_before("level")},
    )
    target = F.least(
        capacity.cast("double"), F.col("weight") * F.greatest("level", "peak")
    )
    return with_running_max.select(
        "source", "source_size", "budget", target.alias("target")
    )


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full `epochs` and the hash `threshold` below which a document gets an extra copy."""
    rounded_target = F.round("target").cast("bigint")
    cutoffs = targets.select(
        "*",
        F.call_function("div", rounded_target, F.col("source_size")).alias("epochs"),
        (rounded_target % F.col("source_size")).alias("wanted"),
        F.lit(0).cast("bigint").alias("bucket"),
    )
    candidates = sizes.filter("size > 0")
    remaining_bits = DRAW_BITS
    while True:
        remaining_bits -= BUCKET_BITS
        bucket = F.shiftright("draw", remaining_bits)
        refined = _refine_cutoffs(cutoffs, candidates.withColumn("part", bucket))
        cutoffs, metrics = materialize_and_measure(
            refined, undecided=F.count_if(F.col("least") != F.col("greatest"))
        )
        if not metrics["undecided"]:
            # Include the last remaining hash value if that brings the sampled size closer to the target.
            return cutoffs.withColumn(
                "threshold",
                F.col("least") + (2 * F.col("wanted") >= F.col("size")).cast("int"),
            )
        boundaries = cutoffs.select("source", "bucket").distinct()
        candidates = materialize(
            salted_join(
                candidates.withColumn("bucket", bucket), boundaries, boundaries.columns
            )
        )


def _refine_cutoffs(cutoffs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Narrow each cutoff's `bucket` to the sub-bucket (`part`) where the cumulative size first exceeds `wanted`."""
    histogram = candidates.groupBy("source", "part").agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("least"),
        F.max("draw").alias("greatest"),
    )
    sub_buckets = histogram.withColumn("bucket", F.shiftright("part", BUCKET_BITS))
    sub_buckets = sub_buckets.join(
        cutoffs.drop("size", "least", "greatest"), ["source", "bucket"]
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source", "budget").orderBy("part")
    ) - F.col("size")
    refined = sub_buckets.withColumns(
        {"wanted": F.col("wanted") - preceding_size, "bucket": F.col("part")}
    )
    return refined.filter("wanted >= 0 AND wanted < size").drop("part")


def _sampling_decision(cutoff: Column, max_epochs: int) -> Column:
    copies = or_default(
        cutoff["epochs"] + (F.col("draw") < cutoff["threshold"]).cast("int"), 0
    )
    return named_struct(
        target=or_default(cutoff["target"], 0.0),
        copies=F.least(copies, F.lit(max_epochs)).cast("int"),
    )
