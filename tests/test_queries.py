"""Validate each catalog query against its reference SQL file."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starwright.catalog import all_queries, get_reference_sql
from starwright.sources.schemas import ENTRY_FEED
from tests.support.comparison import assert_query_result
from tests.support.frames import UNWANTED_OPERATORS
from tests.support.session import LARGE_INPUT_SETTINGS, settings

QUERIES = all_queries()


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    if get_reference_sql(QUERIES[name]):
        assert_query_result(name, result_df, data_dir)
    else:
        # Smoke test only; other tests verify the results.
        result_df.collect()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark):
    """Check the selected queries on one dataset and return their futures. The jobs are small, so run concurrently."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    query_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
def test_queries_without_sql_return_expected_row_count_on_empty_input(
    spark, empty_dir, name
):
    expected_counts = {
        "landing_profile_approx": len(ENTRY_FEED.columns),
        "dim_load_manual_run": 1,
        "registry_add_load": 1,
    }
    assert QUERIES[name](spark, empty_dir).count() == expected_counts.get(name, 0)


def test_every_sql_file_belongs_to_a_query():
    package_dir = Path(inspect.getfile(all_queries)).parent
    sql_names = (
        path.stem
        for folder in ("plans", "streaming")
        for path in (package_dir / folder).rglob("*.sql")
    )
    assert sorted(sql_names) == sorted(
        name for name, query in QUERIES.items() if get_reference_sql(query)
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"\[`(\w+)`\]", query_docs)) == sorted(QUERIES)
