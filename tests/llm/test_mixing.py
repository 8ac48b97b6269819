"""Tests that source mixing matches a reference implementation that sorts each source by hash."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.llm.mixing import mix_sources, repeat_rows
from starwright.llm.queries import source_mix
from starwright.llm.tables import DOCUMENTS
from tests.llm.samples import (
    assert_columns_preserved,
    create_stored_df,
    with_clashing_columns,
)
from tests.support.frames import collect_sorted_tuples

DDL = "doc_id bigint, source string, words bigint"


def redistribute_budget(sizes, weights, budget):
    """Allocate the budget by weight, redistributing the excess until no target exceeds three times its source size."""
    capped_sources = set()
    while True:
        remaining_budget = budget - sum(3 * sizes[source] for source in capped_sources)
        remaining_weight = sum(
            weights[source] for source in sizes if source not in capped_sources
        )
        targets = {
            source: (
                3 * sizes[source]
                if source in capped_sources
                else remaining_budget * weights[source] / remaining_weight
            )
            for source in sizes
        }
        if not (
            sources_over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


def test_thresholds_match_sort_based_reference_and_budgets_are_nested(
    spark, either_size
):
    rng = random.Random(1)
    sources = rng.choices(
        ["web", "books", "Zeta", "é", None], [60, 20, 3, 1, 5], k=9000
    )
    docs_df = create_stored_df(
        spark,
        [(n, source, rng.randint(1, 400)) for n, source in enumerate(sources)],
        DDL,
    )
    budgets = {"tenth": 0.1, "whole": 1.0, "ample": 5.0}
    weights = {"Zeta": 1, "books": 2, "web": 3, "é": 1, None: 2}
    mixed_df = mix_sources(docs_df, "words", (1, 2, 3), budgets)
    rows = mixed_df.orderBy(
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(0)), 1)
    ).collect()
    sizes = {
        source: sum(row.words for row in rows if row.source == source)
        for source in weights
    }
    for budget_name, fraction in budgets.items():
        targets = redistribute_budget(sizes, weights, fraction * sum(sizes.values()))
        cumulative_words = Counter()
        for row in rows:
            epochs, remainder = divmod(
                int(row[budget_name].target + 0.5), row.source_size
            )
            assert row[budget_name].target == pytest.approx(targets[row.source])
            assert row[budget_name].copies == epochs + (
                cumulative_words[row.source] + row.words / 2 <= remainder
            )
            cumulative_words[row.source] += row.words
    assert all(
        row.tenth.copies <= row.whole.copies <= row.ample.copies == 3 for row in rows
    )
    assert collect_sorted_tuples(
        mix_sources(docs_df.repartition(7), "words", weights, budgets)
    ) == collect_sorted_tuples(mixed_df)


def test_mix_sources_handles_edge_cases(spark, either_size):
    rows = [
        (1, "a", None),
        (2, "a", -4),
        *[(3, "b", 5)] * 4,
        (None, None, 2**40),
        (None, None, 2**40),
        (4, "c", 9),
    ]
    docs_df = with_clashing_columns(
        create_stored_df(spark, rows, DDL), "size", "draw", "cuts", "MIX"
    )
    mixed_df = mix_sources(docs_df, "words", {"a": 1, "b": 1, None: 1}, {"mix": 1.0})
    assert collect_sorted_tuples(mixed_df, "doc_id", "source_size", "mix.copies") == [
        *[(None, 2**41, 1)] * 2,
        (1, 0, 0),
        (2, 0, 0),
        *[(3, 20, 3)] * 4,
        (4, 9, 0),
    ]
    assert_columns_preserved(mixed_df, "size", "draw", "cuts")
    assert (
        collect_sorted_tuples(repeat_rows(mixed_df, "mix.copies"), "doc_id")
        == [(None,)] * 2 + [(3,)] * 12
    )
    assert mix_sources(
        create_stored_df(spark, [], DDL), "words", [1], {"mix": 1.0}
    ).isEmpty()


def test_sample_source_sizes_are_within_tolerance_of_targets(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir).collect()
    rows = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc.doc_id: len(doc.text.encode().split()) for doc in docs
    }
    sources = sorted({row.source for row in rows})
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    targets = redistribute_budget(
        sizes,
        {source: n % 3 + 1 for n, source in enumerate(sources)},
        sum(sizes.values()),
    )
    for source in sources:
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1
        )
