"""Tests for warehouses declared in JSON and run through the registry."""

from __future__ import annotations

from datetime import datetime

import pytest

from starwright.control.audit import Procedure
from starwright.control.definitions import MISSING_VALUES, DUPLICATE_KEYS, FactLoad
from starwright.control.project import Project
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import ConstraintViolation
from starwright.operators.specs import FactSpec
from starwright.plans.ledger import LOAD_TIME
from starwright.plans.loads.schedule import FAILED, SKIPPED, SUCCEEDED, run_active_loads
from starwright.plans.setup import attach
from starwright.sources.schemas import ERROR_LOG, REGISTRY
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables

DECLARATION = {
    "sources": {
        "shops": {"code": "string", "zone": "int"},
        "transfers": {
            "id": "int",
            "sender": "string",
            "receiver": "string",
            "sent": "timestamp_ntz",
        },
    },
    "tables": {
        "dim_shop": {
            "kind": "dimension",
            "owner": "retail",
            "sla_seconds": 60,
            "key": "shop_key",
            "natural_key": {"code": "string"},
            "type2": {"zone": "int"},
            "max_lengths": {"code": 7},
            "query": "SELECT * FROM {shops}",
        },
        "fact_transfer": {
            "kind": "fact",
            "key": "transfer_key",
            "natural_key": {"id": "int"},
            "values": {
                "sender": "string",
                "receiver": "string",
                "sent": "timestamp_ntz",
            },
            "references": {
                "sender_key": {
                    "dimension": "dim_shop",
                    "columns": ["sender"],
                    "as_of": "sent",
                },
                "receiver_key": {"dimension": "dim_shop", "columns": ["receiver"]},
            },
            "query": "SELECT * FROM {transfers}",
        },
    },
}
PROJECT = Project(DECLARATION)
SHOP = {"code": "a", "zone": 1}
TRANSFER = {"id": 1, "sender": "a", "receiver": "a", "sent": datetime(2025, 6, 2)}


def run_cycle(warehouse, folder, day, shops, transfers):
    tables = {PROJECT.tables["shops"]: shops, PROJECT.tables["transfers"]: transfers}
    attach(warehouse, write_input_tables(folder / str(day), tables), PROJECT.sources)
    PROJECT.register(warehouse)
    report_df = run_active_loads(
        warehouse, str(day), PROJECT.loads, datetime(2025, 6, day)
    )
    return [status for _, status in collect_sorted_tuples(report_df, "wave", "status")]


def test_role_playing_dimension_resolves_keys_across_two_batches(warehouse, tmp_path):
    run_cycle(warehouse, tmp_path, 1, [SHOP], [])
    unmatched_transfer = TRANSFER | {"id": 2, "receiver": "nobody"}
    assert run_cycle(
        warehouse, tmp_path, 3, [SHOP | {"zone": None}], [TRANSFER, unmatched_transfer]
    ) == [SUCCEEDED, SUCCEEDED]

    assert collect_sorted_tuples(
        warehouse.read(PROJECT.tables["dim_shop"]), "shop_key", "zone"
    ) == [(-1, -1), (1, 1), (2, -1)]
    fact_df = warehouse.read(PROJECT.tables["fact_transfer"])
    assert collect_sorted_tuples(fact_df, "id", "sender_key", "receiver_key") == [
        (1, 1, 2),
        (2, 1, -1),
    ]
    assert collect_sorted_tuples(
        warehouse.read(REGISTRY), "package_name", "owner", "sla_seconds", "depends_on"
    ) == [
        ("pkg_dim_shop", "retail", 60, []),
        ("pkg_fact_transfer", None, None, ["pkg_dim_shop"]),
    ]


@pytest.mark.parametrize(
    ("shops", "transfers", "statuses", "complaint"),
    [
        ([SHOP, SHOP], [TRANSFER], [FAILED, SKIPPED], DUPLICATE_KEYS),
        (
            [SHOP | {"code": "too long"}],
            [TRANSFER],
            [FAILED, SKIPPED],
            "dim_shop.code of over 7 characters: 1",
        ),
        ([SHOP], [TRANSFER | {"sent": None}], [SUCCEEDED, FAILED], MISSING_VALUES),
    ],
)
def test_constraint_violations_fail_load(
    warehouse, tmp_path, shops, transfers, statuses, complaint
):
    assert run_cycle(warehouse, tmp_path, 1, shops, transfers) == statuses
    assert complaint in warehouse.read(ERROR_LOG).first().error_message
    assert not warehouse.snapshot().has(PROJECT.tables["fact_transfer"])


def test_natural_key_matching_unknown_member_gets_own_surrogate_key(
    warehouse, tmp_path
):
    transfer = TRANSFER | {"sender": "unknown", "receiver": "nobody"}
    run_cycle(warehouse, tmp_path, 1, [{"code": "unknown", "zone": 5}], [transfer])
    versions = collect_sorted_tuples(
        warehouse.read(PROJECT.tables["dim_shop"]), "shop_key", "zone", "is_current"
    )
    assert versions == [(-1, -1, True), (1, 5, True)]
    assert collect_sorted_tuples(
        warehouse.read(PROJECT.tables["fact_transfer"]), "sender_key", "receiver_key"
    ) == [(1, -1)]


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_keys_and_values_are_compared_with_subsecond_precision(spark, warehouse, kind):
    spec = FactSpec(
        name="fact_reading",
        key="reading_key",
        natural_key={"taken": kind},
        values={"sent": kind},
    )

    def load(fraction):
        rows = [
            (f"2025-06-01 00:00:00.{taken}", f"2025-06-02 00:00:00.{fraction}")
            for taken in (1, 9)
        ]
        readings_df = spark.createDataFrame(rows, "taken string, sent string")
        return (
            Procedure("load", FactLoad(spec, lambda tables: readings_df))
            .run(warehouse, "pkg")
            .counts
        )

    assert [load(0), load(0), load(5)] == [
        ActionCounts(inserted=2),
        ActionCounts(),
        ActionCounts(updated=2),
    ]
    assert collect_sorted_tuples(warehouse.read(spec.table), "reading_key") == [
        (1,),
        (2,),
    ]


def test_fact_load_fails_when_dimension_is_missing(warehouse, tmp_path):
    attach(
        warehouse,
        write_input_tables(tmp_path, {PROJECT.tables["transfers"]: [TRANSFER]}),
        PROJECT.sources,
    )
    with pytest.raises(ConstraintViolation, match="sender_key without a member"):
        PROJECT.loads["load_fact_transfer"](warehouse.begin(), LOAD_TIME)


@pytest.mark.parametrize(
    ("kind", "complaint"), [("mart", "needs 'columns'"), ("cube", "not staging")]
)
def test_invalid_declaration_raises_descriptive_error(kind, complaint):
    with pytest.raises(ValueError, match=complaint):
        Project(
            {"sources": {}, "tables": {"sales": {"kind": kind, "query": "SELECT 1"}}}
        )
