"""Tests that enabled rules are enforced on all subsequent jobs."""

from __future__ import annotations

import pytest

from starwright.control.audit import Procedure
from starwright.control.rules import (
    ForeignKey,
    MaxLength,
    Unique,
    disable_rules,
    enable_rules,
)
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import ConstraintViolation
from starwright.plans.ledger import DIM_ACCOUNT
from starwright.plans.loads.accounts import LOAD_ACCOUNTS
from starwright.plans.loads.enforcement import ENABLE_RULES, REPAIR_AND_ENABLE_RULES
from starwright.plans.loads.entries import LOAD_ENTRIES
from starwright.plans.setup import attach
from starwright.sources.schemas import ERROR_LOG
from starwright.sources.table import Table
from starwright.storage.warehouse import ConcurrentModificationError, Warehouse
from tests.support.frames import collect_sorted_tuples

SHOPS = Table("core/shops", id="int", name="string")
SALES = Table("core/sales", shop="int")
RULES = {
    "same id": Unique(SHOPS, ["id"]),
    "long": MaxLength(SHOPS, "name", 3),
    "lost": ForeignKey(SALES, "shop", SHOPS, "id"),
}


def run(warehouse, job):
    def load(transaction, at):
        job(transaction)
        return ActionCounts()

    Procedure("job", load).run(Warehouse(warehouse.spark, warehouse.root), "pkg")


def make_append_step(table, **values):
    return lambda transaction: transaction.append(
        table, table.row(transaction.spark, **values)
    )


@pytest.fixture
def guarded(warehouse):
    for job in (
        make_append_step(SHOPS, id=1, name="äöü"),
        make_append_step(SALES, shop=1),
        lambda transaction: enable_rules(transaction, RULES),
    ):
        run(warehouse, job)
    return warehouse


def test_write_violating_rules_is_rolled_back_and_logged(guarded):
    invalid_jobs = {
        "long: 1; same id: 2": make_append_step(SHOPS, id=1, name="four"),
        "lost: 1": make_append_step(SALES, shop=2),
        "lost": lambda transaction: transaction.replace(
            SHOPS, SHOPS.row(transaction.spark, id=2)
        ),
    }
    for expected_error, job in invalid_jobs.items():
        with pytest.raises(ConstraintViolation, match=expected_error):
            run(guarded, job)
    run(guarded, make_append_step(SALES, shop=None))
    assert (
        collect_sorted_tuples(guarded.read(SHOPS)),
        collect_sorted_tuples(guarded.read(SALES)),
    ) == ([(1, "äöü")], [(None,), (1,)])
    assert guarded.read(ERROR_LOG).count() == len(invalid_jobs)
    run(guarded, lambda transaction: disable_rules(transaction, ["lost"]))
    run(guarded, make_append_step(SALES, shop=2))


def test_concurrent_jobs_cannot_insert_duplicate_key(guarded):
    def append_with_concurrent_writer(transaction):
        make_append_step(SHOPS, id=5)(transaction)
        run(guarded, make_append_step(SHOPS, id=5))

    with pytest.raises(ConcurrentModificationError):
        run(guarded, append_with_concurrent_writer)
    assert collect_sorted_tuples(guarded.read(SHOPS), "id") == [(1,), (5,)]


def test_ledger_rules_require_data_repair_then_apply_to_nightly_loads(
    warehouse, awkward_dir
):
    attach(warehouse, awkward_dir)
    with pytest.raises(ConstraintViolation):
        ENABLE_RULES.run(warehouse, "pkg")
    REPAIR_AND_ENABLE_RULES.run(warehouse, "pkg")
    folders_after_repair = warehouse.snapshot().folders(DIM_ACCOUNT)
    with pytest.raises(ConstraintViolation, match="names that are too long"):
        LOAD_ACCOUNTS.run(warehouse, "pkg")
    assert warehouse.snapshot().folders(DIM_ACCOUNT) == folders_after_repair
    assert LOAD_ENTRIES.run(warehouse, "pkg").counts.inserted
