"""Connected components by iterative contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. The hash is reseeded each
time, so even a long chain shrinks by a constant factor, and the next iteration processes only the contracted graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.skew import salted_join
from starwright.storage.scratch import materialize, materialize_and_measure


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to its component's `leader`. `links` has bigint `node` and `neighbour` columns."""
    bidirectional = F.array(F.array("node", "neighbour"), F.array("neighbour", "node"))
    edges = links.select(F.explode(bidirectional).alias("ends")).selectExpr(
        "ends[0] AS node", "ends[1] AS neighbour"
    )
    leader_maps: list[DataFrame] = []
    while True:
        edges, metrics = materialize_and_measure(
            edges.filter("node != neighbour").distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        leader_maps.append(materialize(_choose_leaders(edges, len(leader_maps))))
        edges = _relabel_and_reverse_edges(
            _relabel_and_reverse_edges(edges, leader_maps[-1], edges),
            leader_maps[-1],
            edges,
        )
    components = leader_maps.pop() if leader_maps else edges.toDF("node", "leader")
    for leaders in reversed(leader_maps):
        joined = salted_join(
            leaders, components.toDF("leader", "next_leader"), ["leader"], "left"
        )
        components = joined.select(
            "node", F.coalesce("next_leader", "leader").alias("leader")
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        "node", F.explode(F.array("node", "neighbour")).alias("choice")
    )
    return candidates.groupBy("node").agg(
        F.min_by("choice", F.xxhash64(F.lit(seed), "choice")).alias("leader")
    )


def _relabel_and_reverse_edges(
    edges: DataFrame, leaders: DataFrame, skew_probe: DataFrame
) -> DataFrame:
    """Replace each edge's source node with its leader, then reverse the edge."""
    return salted_join(edges, leaders, ["node"], probe=skew_probe).selectExpr(
        "neighbour AS node", "leader AS neighbour"
    )
