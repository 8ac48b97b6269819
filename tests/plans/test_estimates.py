"""Tests that compare approximate aggregates with exact results and evaluate models on held-out runs."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from datetime import datetime
from statistics import fmean

import pytest

from starwright.functions.times import OPEN_END
from starwright.plans.checks.landing import landing_profile_approx
from starwright.plans.marts.ledger import mart_distinct_counts_approx
from starwright.plans.monitoring.models import (
    SCORED_FROM,
    run_duration_model,
    run_failure_risk,
)
from starwright.plans.monitoring.runs import run_duration_percentiles
from starwright.sources.schemas import AUDIT_LOG, ENTRY_FEED, ERROR_LOG
from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import run_sql
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables

RUNS_SQL = """
    SELECT
        *,
        date_diff('second', start_time, end_time) AS seconds,
        (execution_guid IN (SELECT execution_guid FROM etl_error_log)) IS TRUE AS failed
    FROM etl_audit
"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def aggregate_by_procedure(data_dir, agg_expr, condition):
    result = run_sql(
        f"SELECT sproc_name, {agg_expr} FROM ({RUNS_SQL}) WHERE {condition} GROUP BY sproc_name",
        data_dir,
    )
    return dict(zip(*result.to_pydict().values(), strict=True))


def test_approx_profile_is_within_tolerance(spark, data_dir):
    columns = run_sql("FROM gl_entry_intermediate", data_dir).to_pydict()
    expected = []
    for name, values in sorted(columns.items()):
        non_null_values = [value for value in values if value is not None]
        max_length = (
            max(map(len, non_null_values))
            if ENTRY_FEED.columns[name] == "string"
            else None
        )
        expected.append(
            (
                name,
                len(values),
                len(values) - len(non_null_values),
                max_length,
                about(len(set(non_null_values))),
            )
        )
    assert collect_sorted_tuples(landing_profile_approx(spark, data_dir)) == expected


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = """
        SELECT
            grain, date_trunc(grain, posted_datetime)::DATE, count(*), count(DISTINCT nullif(gl_string, 'UNKNOWN')),
            count(DISTINCT journal_no), count(DISTINCT nullif(payee_no, 'UNKNOWN'))
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM fact_gl_entry)
        GROUP BY ALL
        ORDER BY ALL
    """
    rows = [
        tuple(row.values()) for row in run_sql(exact_counts_sql, data_dir).to_pylist()
    ]
    assert collect_sorted_tuples(mart_distinct_counts_approx(spark, data_dir)) == [
        (*row[:3], *map(about, row[3:])) for row in rows
    ]


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    durations = aggregate_by_procedure(
        data_dir, "list(seconds ORDER BY seconds)", "end_time >= start_time"
    )
    actual = collect_sorted_tuples(run_duration_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (name, len(values), values[-1]) for name, values in sorted(durations.items())
    ]
    for name, run_count, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, seconds in enumerate(durations[name], 1)
                if seconds == estimate
            ]
            assert (
                min(abs(rank - quantile * run_count) for rank in ranks)
                <= 0.01 * run_count + 1
            )


def test_duration_model_outperforms_per_procedure_median_baseline(
    spark, large_sample_dir
):
    training_filter = (
        "start_time < '2025-06-01' AND end_time >= start_time AND NOT failed"
    )
    medians = aggregate_by_procedure(
        large_sample_dir, "median(seconds)", training_filter
    )
    runs = run_duration_model(spark, large_sample_dir).collect()

    def mean_absolute_log_error(predict):
        return fmean(
            abs(math.log1p(predict(run)) - math.log1p(run.actual_seconds))
            for run in runs
        )

    assert mean_absolute_log_error(
        lambda run: run.expected_seconds
    ) <= 0.85 * mean_absolute_log_error(lambda run: medians[run.sproc_name])


def test_failure_model_auc_is_at_least_per_procedure_rate_baseline(
    spark, large_sample_dir
):
    failure_rates = aggregate_by_procedure(
        large_sample_dir, "avg(failed::INTEGER)", "start_time < '2025-06-01'"
    )
    runs = run_failure_risk(spark, large_sample_dir).collect()

    def roc_auc(score_fn):
        negative_scores = sorted(score_fn(run) for run in runs if not run.failed)
        positive_scores = [score_fn(run) for run in runs if run.failed]
        return fmean(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        ) / (2 * len(negative_scores))

    assert roc_auc(lambda run: run.risk) >= roc_auc(
        lambda run: failure_rates[run.sproc_name]
    )


@pytest.mark.parametrize(
    ("model", "column", "greatest"),
    [(run_duration_model, "expected_seconds", 1e9), (run_failure_risk, "risk", 1)],
)
class TestPredictions:
    def test_are_in_range_without_any_training_run(
        self, spark, awkward_dir, model, column, greatest
    ):
        predictions = collect_sorted_tuples(
            model(spark, awkward_dir, scored_from=datetime(1900, 1, 1)), column
        )
        assert predictions and all(0 <= value <= greatest for (value,) in predictions)

    def test_ignore_the_outcomes_of_scored_runs_and_row_order(
        self, spark, tmp_path, model, column, greatest
    ):
        runs = [
            run | {"execution_guid": str(run["etl_audit_id"])}
            for run in generate_edge_case_tables(seed=2)[AUDIT_LOG]
        ]
        errors = [{"execution_guid": run["execution_guid"]} for run in runs[::4]]
        scored_guids = {
            run["execution_guid"] for run in runs if run["start_time"] >= SCORED_FROM
        }
        modified_tables = {
            AUDIT_LOG: [
                (
                    run | {"end_time": OPEN_END}
                    if run["execution_guid"] in scored_guids
                    else run
                )
                for run in runs[::-1]
            ],
            ERROR_LOG: [
                error for error in errors if error["execution_guid"] not in scored_guids
            ],
        }
        original_df = model(
            spark,
            write_input_tables(
                tmp_path / "first", {AUDIT_LOG: runs, ERROR_LOG: errors}
            ),
        )
        modified_df = model(
            spark, write_input_tables(tmp_path / "second", modified_tables)
        )
        assert (
            set()
            < set(collect_sorted_tuples(original_df, "etl_audit_id", column))
            <= set(collect_sorted_tuples(modified_df, "etl_audit_id", column))
        )
