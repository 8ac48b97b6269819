"""Flatten and roll up parent-child hierarchies of any depth, including those with cycles or missing parents.

Uses pointer jumping: each iteration advances every node to its ancestor's ancestor, so depth d takes about
log2(d) iterations and the state stays at one row per node. No ancestor-descendant closure table is built.
Input tables must have a unique `node` column and a `parent` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import first_matching_label, or_default
from starwright.operators.skew import salted_join
from starwright.storage.scratch import materialize_and_measure

PATH_SEPARATOR = ">"


def flatten(nodes: DataFrame) -> DataFrame:
    """Return each node's `status`, `root`, `depth`, `path` and `is_leaf`.

    The status is `ok` if the ancestor chain ends at a node with no parent, `dangling` if it ends at a node that
    references a missing parent, and `cycle` if it enters a cycle, in which case root, depth and path are null.
    """
    # `path` runs from `root` down to the node; `jump` points to that root's parent, the next ancestor to visit.
    state = nodes.select(
        "node",
        F.col("parent").alias("jump"),
        F.col("node").alias("root"),
        F.lit(0).alias("depth"),
        F.col("node").cast("string").alias("path"),
        F.lit(False).alias("dangling"),
    )
    ancestor = F.col("_above")
    assignments = {
        "jump": ancestor["jump"],
        "root": F.coalesce(ancestor["root"], "root"),
        "depth": F.col("depth") + or_default(ancestor["depth"] + 1, 0),
        "path": F.concat_ws(PATH_SEPARATOR, ancestor["path"], "path"),
        "dangling": F.coalesce(
            ancestor["dangling"], F.col("dangling") | F.col("jump").isNotNull()
        ),
    }
    while True:
        joined = _with_ancestor_state(state).withColumn(
            "_ended", F.col("jump").isNotNull() & ancestor["jump"].isNull()
        )
        state, metrics = materialize_and_measure(
            joined.withColumns(assignments).drop("_above"),
            ended=F.count_if("_ended"),
            unfinished=F.count("jump"),
        )
        state = state.drop("_ended")
        # Each iteration resolves at least one remaining acyclic chain, so no progress means the rest reach a cycle.
        if not metrics["ended"] or not metrics["unfinished"]:
            break

    reaches_cycle = F.col("jump").isNotNull()
    parents = nodes.select(
        F.col("parent").alias("node"), F.lit(False).alias("is_leaf")
    ).distinct()
    return state.join(parents, "node", "left").select(
        "node",
        first_matching_label(
            {"cycle": reaches_cycle, "dangling": F.col("dangling")}, otherwise="ok"
        ).alias("status"),
        *(
            F.when(~reaches_cycle, F.col(name)).alias(name)
            for name in ("root", "depth", "path")
        ),
        or_default("is_leaf", True).alias("is_leaf"),
    )


def roll_up(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures`, which must be non-null, over each node and all its descendants, counting each once.

    After k iterations, a node holds the sum of all nodes fewer than 2**k levels below it. The next iteration adds
    the partial sums of the nodes exactly 2**k levels below. Nodes that never stop receiving partial sums are on a
    cycle and get the total of their connected component, which is identified by the cycle's minimum node ID.
    `nodes` is read several times, so pass a materialized DataFrame.
    """
    state = nodes.select(
        "node", F.col("parent").alias("jump"), F.col("node").alias("least"), *measures
    )
    ancestor = F.col("_above")
    descendant_sums = F.col("_below")
    prev_receiver_count = None
    while True:
        sums = F.struct(*(F.sum(name).alias(name) for name in measures))
        partial_sums = state.groupBy(F.col("jump").alias("node")).agg(
            sums.alias("_below")
        )
        joined = _with_ancestor_state(state, ["jump", "least"]).join(
            partial_sums, "node", "left"
        )
        next_state, metrics = materialize_and_measure(
            joined.select(
                "node",
                ancestor["jump"].alias("jump"),
                F.least("least", ancestor["least"]).alias("least"),
                *(
                    (F.col(name) + or_default(descendant_sums[name], 0)).alias(name)
                    for name in measures
                ),
                ancestor["least"].alias("component"),
                descendant_sums.isNotNull().alias("received"),
                (
                    descendant_sums.isNotNull()
                    & ~ancestor["least"].eqNullSafe(F.col("least"))
                ).alias("unnamed"),
            ),
            receivers=F.count_if("received"),
            unnamed=F.count_if("unnamed"),
            jumping=F.count("jump"),
        )
        if not metrics["jumping"]:
            return next_state.select("node", *measures)
        if metrics["receivers"] == prev_receiver_count and not metrics["unnamed"]:
            return _with_cycle_totals(next_state, nodes, measures)
        state = next_state.select(*state.columns)
        prev_receiver_count = metrics["receivers"]


def _with_ancestor_state(
    state: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add `_above`, the state of the ancestor that each row's `jump` points to.

    The join is salted because most rows point to the same ancestor as they approach the root.
    """
    fields = columns or [name for name in state.columns if name != "node"]
    ancestors = state.select(
        F.col("node").alias("jump"), F.struct(*fields).alias("_above")
    )
    return salted_join(state, ancestors, ["jump"], "left")


def _with_cycle_totals(
    state: DataFrame, nodes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    component_nodes = (
        state.filter(F.col("jump").isNotNull())
        .select("node", "component")
        .join(nodes, "node")
    )
    totals = component_nodes.groupBy("component").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    cycle_nodes = salted_join(
        state.filter("received").select("node", "component"), totals, ["component"]
    )
    return (
        state.filter(~F.col("received"))
        .select("node", *measures)
        .unionByName(cycle_nodes.drop("component"))
    )
