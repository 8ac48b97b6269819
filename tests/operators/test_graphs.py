"""Tests for graph and hierarchy operators on long chains and cycles, which the sample tables do not cover."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starwright.operators.graph import longest_path_lengths, transitive_closure
from starwright.operators.hierarchy import flatten, roll_up
from starwright.storage.scratch import materialize
from tests.support.frames import collect_sorted_tuples


@pytest.fixture
def parents():
    """Return a parent map with a 70-node chain, an 11-node cycle with a tail, a self-loop and a missing parent."""
    chain = {i: i - 1 for i in range(1, 70)} | {0: None}
    cycle = {100 + i: 100 + (i + 1) % 11 for i in range(11)}
    tail = {120 + i: 121 + i for i in range(20)} | {140: 105}
    return chain | cycle | tail | {200: 200, 300: 999, 301: 300}


def get_node_and_ancestors(parents, node):
    """Return the node followed by its ancestors, without duplicates."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_flatten(spark, parents):
    rows = flatten(
        spark.createDataFrame(parents.items(), "node int, parent int")
    ).collect()
    assert sorted(row.node for row in rows) == sorted(parents)
    for node, *actual in rows:
        path = get_node_and_ancestors(parents, node)
        next_parent = parents[path[-1]]
        expected_if_acyclic = [
            "ok" if next_parent is None else "dangling",
            path[-1],
            len(path) - 1,
            ">".join(map(str, path[::-1])),
        ]
        assert actual == [
            *(
                ["cycle", None, None, None]
                if next_parent in parents
                else expected_if_acyclic
            ),
            node not in parents.values(),
        ]


def test_roll_up(spark, parents):
    nodes_df = spark.createDataFrame(
        parents.items(), "node int, parent int"
    ).withColumn("weight", F.col("node") + 1)
    expected = {
        node: sum(
            other + 1
            for other in parents
            if node in get_node_and_ancestors(parents, other)
        )
        for node in parents
    }
    assert collect_sorted_tuples(roll_up(materialize(nodes_df), ["weight"])) == sorted(
        expected.items()
    )


def test_transitive_closure_returns_shortest_path_lengths(spark):
    edges = [(node, (node + 1) % 25) for node in range(25)] + [(0, 20), (3, 3)]
    expected = []
    for source in range(25):
        seen, frontier, depth = {source}, {source}, 0
        while (
            frontier := {target for start, target in edges if start in frontier} - seen
        ):
            seen, depth = seen | frontier, depth + 1
            expected += [(source, target, depth) for target in frontier]
    assert collect_sorted_tuples(
        transitive_closure(spark.createDataFrame(edges, "source int, target int"))
    ) == sorted(expected)


def test_longest_path_lengths_ignore_shortcuts_and_are_null_if_cycle_is_reachable(
    spark,
):
    edges = [(node, node - 1) for node in range(1, 40)] + [
        (39, 0),
        (40, 41),
        (41, 40),
        (42, 41),
        (42, 5),
    ]
    depths_df = longest_path_lengths(
        spark.range(43).toDF("source"),
        spark.createDataFrame(edges, "source long, target long"),
    )
    assert collect_sorted_tuples(depths_df) == [
        (node, node if node < 40 else None) for node in range(43)
    ]
