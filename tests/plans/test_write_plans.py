"""Tests for the physical plans and write counts of loads."""

from __future__ import annotations

import re

import pytest

from starwright.catalog import all_queries
from starwright.plans.ledger import LOAD_TIME
from starwright.plans.loads.entries import LOAD_ENTRIES
from starwright.plans.setup import attach
from starwright.sources.schemas import CHANGE_ID, CHANGE_TIME, ENTRY_FEED, REGISTRY
from tests.support.frames import (
    UNWANTED_OPERATORS,
    collect_dicts,
    recorded_writes,
    collect_sorted_tuples,
)
from tests.support.session import settings
from tests.support.tables import write_input_tables

MAX_WRITES = {
    "api_payee_load": 3,
    "fact_gl_entry_load": 4,
    "file_drop_load": 4,
    "order_line_star_load": 7,
    "stream_fact_load": 3,
    "warehouse_refresh": 12,
}


@pytest.mark.parametrize("name", MAX_WRITES)
def test_loads_stay_within_write_limit_and_use_scalable_plans(spark, sample_dir, name):
    with recorded_writes(spark) as plans:
        all_queries()[name](spark, sample_dir)
    assert 2 < len(plans) <= MAX_WRITES[name]
    unwanted = (*UNWANTED_OPERATORS, "Exchange SinglePartition")
    assert not [operator for plan in plans for operator in unwanted if operator in plan]
    if name == "api_payee_load":
        assert sum("http_status" in plan for plan in plans) == 1


def test_high_water_marks_for_same_feed_share_one_scan(spark, tmp_path):
    extract = {"table_name": ENTRY_FEED.name, "is_active": True, CHANGE_TIME: LOAD_TIME}
    extracts = [
        extract | {"etl_config_id": watermark, CHANGE_ID: watermark}
        for watermark in (1, 3, 9)
    ]
    changes = [
        {CHANGE_ID: change_id, CHANGE_TIME: LOAD_TIME} for change_id in (1, 2, 4, 4)
    ]
    data_dir = write_input_tables(tmp_path, {REGISTRY: extracts, ENTRY_FEED: changes})
    with recorded_writes(spark) as plans:
        watermarks_df = all_queries()["high_water_mark_advance"](spark, data_dir)
    assert collect_sorted_tuples(
        watermarks_df, "etl_config_id", "pending_rows", "new_record_id"
    ) == [(1, 2, 4), (3, 1, 4), (9, 0, 9)]
    assert "".join(plans).count(f"FileScan parquet [{CHANGE_ID}") == 1


def test_small_batch_with_large_dimension_does_not_shuffle_fact_table(
    spark, warehouse, sample_dir, tmp_path
):
    attach(warehouse, sample_dir)
    LOAD_ENTRIES.run(warehouse, "pkg", at=LOAD_TIME)
    (change,) = collect_dicts(warehouse.read(ENTRY_FEED).dropna().limit(1))
    attach(
        warehouse,
        write_input_tables(
            tmp_path, {ENTRY_FEED: [change | {CHANGE_ID: 2**40, "amount": 7}]}
        ),
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), recorded_writes(spark) as plans:
        assert LOAD_ENTRIES.run(warehouse, "pkg").counts.updated == 1
    change_detection_plan, rewrite_plan = (
        plan for plan in plans if re.search(r"FileScan parquet \[gl_entry_key", plan)
    )
    assert re.search(r"BroadcastHashJoin \[nk_hash.*LeftSemi", change_detection_plan)
    assert re.search(r"BroadcastHashJoin \[gl_entry_key.*LeftAnti", rewrite_plan)
    assert (
        len(re.findall(r"\bExchange", rewrite_plan)) == 1
    ), "only the changed rows are gathered"
