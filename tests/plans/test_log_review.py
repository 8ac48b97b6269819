"""Tests that injected anomalies and error causes are detected. Accounts, servers and messages are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product

from starwright.control.audit import MESSAGE_LENGTH
from starwright.plans.ledger import DAY_END
from starwright.plans.monitoring.causes import error_cause_groups
from starwright.plans.monitoring.habits import account_activity_anomalies
from starwright.sources.schemas import AUDIT_LOG, ERROR_LOG
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables

ANOMALY_OVERRIDES = {
    "hours": lambda run: {"start_time": run["start_time"] + timedelta(hours=12)},
    "servers": lambda run: {"machinename": "laptop"},
    "procedures": lambda run: {"sproc_name": "dbo.export_all"},
    "volumes": lambda run: {"insert_count": 50_000_000},
    "errors": lambda run: {"execution_guid": "failed"},
}


def test_anomalous_accounts_rank_first_and_report_changed_feature(spark, tmp_path):
    rng, runs = random.Random(1), []
    for user, days_ago, hour in product(
        [*ANOMALY_OVERRIDES, *"abcdefghij"], range(1, 60), (1, 4)
    ):
        run = {
            "userid": user,
            "sproc_name": rng.choice(["dbo.a", "dbo.b"]),
            "machinename": rng.choice(["one", "two"]),
            "execution_guid": "failed" if rng.random() < 0.05 else "sound",
            "start_time": DAY_END - timedelta(days=days_ago, hours=-hour),
            "insert_count": rng.randrange(500, 2000),
        }
        runs.append(
            run | ANOMALY_OVERRIDES[user](run)
            if user in ANOMALY_OVERRIDES and days_ago <= 5
            else run
        )
        if user == "a" and days_ago > 7:
            runs += [run | {"sproc_name": f"dbo.gone_silent_{i}"} for i in range(5)]
    data_dir = write_input_tables(
        tmp_path, {AUDIT_LOG: runs, ERROR_LOG: [{"execution_guid": "failed"}]}
    )

    ranking = sorted(account_activity_anomalies(spark, data_dir).collect())
    assert [row.rank for row in ranking] == list(range(1, 16))
    assert [row.flagged for row in ranking] == [True] * 5 + [False] * 10
    assert all(row.main_trait == row.userid for row in ranking[:5])


def test_messages_differing_only_in_values_share_a_template(
    spark, tmp_path, either_size
):
    old_time = datetime(2025, 5, 1)
    recent_time = datetime(2025, 6, 29)
    handler_template = "Error: 2627 Severity: 14 State: 1 Line: {0} Procedure: p MSG: Duplicate key ({0}) in 'dbo.t{0}'."
    causes = [
        (old_time, [handler_template.format(i) for i in range(6)]),
        (
            old_time,
            [
                f"could not reach the {system} system in time"
                for system in ("payroll", "tax", "bank", "lease")
            ],
        ),
        (
            recent_time,
            [
                f"Login failed for {name} from 10.0.0.{len(name)}"
                for name in ("Ann", "Bo Berg", "Zoë")
            ],
        ),
        (old_time, [None, ""]),
        (recent_time, ["disk is full"]),
    ]
    errors = [
        {"error_message": message, "logged_datetime": logged_at}
        for logged_at, messages in causes
        for message in messages
    ]
    groups_df = error_cause_groups(
        spark, write_input_tables(tmp_path, {ERROR_LOG: errors})
    )
    assert collect_sorted_tuples(groups_df, "errors", "is_new", "template") == [
        (1, True, "disk is full"),
        (2, False, "(no message)"),
        (3, True, "Login failed for <*> from <*>"),
        (4, False, "could not reach the <*> system in time"),
        (6, False, "Duplicate key (<*>) in <*>."),
    ]


def test_truncated_message_is_grouped_with_full_messages(spark, tmp_path):
    def build_message(num_rows):
        return f"rejected rows {', '.join(map(str, range(num_rows)))} because their period is closed"

    truncated_message = next(
        message
        for num_rows in range(500)
        if len(message := build_message(num_rows)) > MESSAGE_LENGTH + 10
    )[:MESSAGE_LENGTH]
    errors = [
        {"error_message": message, "logged_datetime": DAY_END}
        for message in (build_message(2), build_message(5), truncated_message)
    ]
    groups_df = error_cause_groups(
        spark, write_input_tables(tmp_path, {ERROR_LOG: errors})
    )
    assert collect_sorted_tuples(groups_df, "errors", "template") == [
        (3, "rejected rows <*> because their period is closed")
    ]


def test_all_logged_errors_are_grouped_into_few_causes(spark, large_sample_dir):
    causes = error_cause_groups(spark, large_sample_dir).collect()
    error_count = ERROR_LOG.read(spark, large_sample_dir).count()
    assert sum(cause.errors for cause in causes) == error_count
    assert len({cause.cause_id for cause in causes}) == len(causes) < error_count / 50
