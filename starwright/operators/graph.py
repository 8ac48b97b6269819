"""Path algorithms for directed graphs that may contain cycles, given as edges from `source` to `target`.

Each iteration doubles the path length covered, so depth d takes about log2(d) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.skew import salted_many_to_many_join
from starwright.storage.scratch import materialize, materialize_and_measure


def join_paths(left: DataFrame, right: DataFrame) -> DataFrame:
    """Extend each path in `left` with every path in `right` that starts at its target, summing their `depth`."""
    prefixes = left.select(
        "source", F.col("target").alias("_via"), F.col("depth").alias("_head_depth")
    )
    suffixes = right.select(F.col("source").alias("_via"), "target", "depth")
    joined = salted_many_to_many_join(prefixes, suffixes, ["_via"])
    return joined.select(
        "source", "target", (F.col("_head_depth") + F.col("depth")).alias("depth")
    )


def keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Return the minimum `depth` for each source and target pair, excluding paths from a node to itself."""
    return (
        paths.filter("source != target")
        .groupBy("source", "target")
        .agg(F.min("depth").alias("depth"))
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all other nodes reachable from each node, with the shortest path length as `depth`."""
    paths = edges.select("source", "target", F.lit(1).alias("depth"))
    frontier_depth = 1
    while True:
        is_frontier = F.col("depth") == frontier_depth
        paths, metrics = materialize_and_measure(
            keep_shortest_paths(paths), at_the_edge=F.count_if(is_frontier)
        )
        if not metrics["at_the_edge"]:
            return paths
        # Any longer shortest path must start with a shortest path of exactly the frontier depth.
        paths = paths.union(join_paths(paths.filter(is_frontier), paths))
        frontier_depth = frontier_depth * 2


def longest_path_lengths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the longest path length from each `source` in `nodes` as `depth`, or null if it can reach a cycle."""
    # A walk that has terminated at a sink node has a null target.
    is_active = F.col("target").isNotNull()
    initial_edges = nodes.select("source").join(edges, "source", "left")
    walks = initial_edges.select(
        "source", "target", is_active.cast("int").alias("depth")
    )
    prev_active_count = None
    while True:
        walks = materialize(
            walks.groupBy("source", "target").agg(F.max("depth").alias("depth"))
        )
        active_count = walks.filter(is_active).select("source").distinct().count()
        # Each iteration resolves at least one node if any can be resolved, so no progress means the rest reach a cycle.
        if active_count in (0, prev_active_count):
            return walks.groupBy("source").agg(
                F.when(F.count("target") == 0, F.max("depth")).alias("depth")
            )
        walks = walks.filter(~is_active).union(
            join_paths(walks.filter(is_active), walks)
        )
        prev_active_count = active_count
