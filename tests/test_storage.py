"""Tests for atomic commits, upserts and scratch storage."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from starwright.sources.schemas import PART
from starwright.sources.table import Table
from starwright.storage.keyed import KeyedTable
from starwright.storage.scratch import materialize, scratch_scope, get_shared_folder
from starwright.storage.warehouse import ConcurrentModificationError, Warehouse
from tests.support.frames import collect_dicts, collect_sorted_tuples

NUMBERS = Table("core/numbers", id="bigint")
MORE_NUMBERS = NUMBERS.at("core/more_numbers")
PAIRS = Table("core/pairs", key="int", value="int")


def publish(warehouse, table, row_count):
    with warehouse.transaction() as transaction:
        transaction.replace(table, warehouse.spark.range(row_count))


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(NUMBERS, spark.range(3))
        transaction.append(MORE_NUMBERS, transaction.read(NUMBERS))
        assert warehouse.read(NUMBERS).isEmpty()
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.read(NUMBERS).count() == reopened.read(MORE_NUMBERS).count() == 3


def test_snapshot_resolves_latest_version_after_each_commit(spark, warehouse):
    for version in range(1, 20):
        warehouse.publish(warehouse.begin())
        assert Warehouse(spark, warehouse.root).snapshot().version == version


def test_failed_transaction_rolls_back(spark, warehouse):
    publish(warehouse, NUMBERS, 3)
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.replace(NUMBERS, spark.range(9))
        transaction.bookmarks["ratio"] = 1 / 0
    assert (warehouse.snapshot().version, warehouse.read(NUMBERS).count()) == (1, 3)


def test_concurrent_appends_succeed_but_conflicting_overwrite_fails(spark, warehouse):
    first_append, second_append, overwrite = (warehouse.begin() for _ in range(3))
    for transaction in (first_append, second_append):
        transaction.append(NUMBERS, spark.range(2))
        warehouse.publish(transaction)
    overwrite.replace(NUMBERS, spark.range(1))
    with pytest.raises(ConcurrentModificationError):
        warehouse.publish(overwrite)
    assert warehouse.read(NUMBERS).count() == 4


def test_incremental_read_advances_bookmark_only_on_commit(spark, warehouse):
    for row_count in (2, 5):
        with warehouse.transaction() as transaction:
            transaction.append(NUMBERS, spark.range(row_count))
        assert warehouse.begin().take_unread(NUMBERS, "reader").count() == row_count
        with warehouse.transaction() as transaction:
            assert transaction.take_unread(NUMBERS, "reader").count() == row_count


def test_supports_time_travel_and_lists_superseded_folders(
    spark, warehouse, sample_dir
):
    with warehouse.transaction() as transaction:
        transaction.point(NUMBERS, [PART.location(sample_dir)])
    for row_count in (1, 2, 3):
        publish(warehouse, NUMBERS, row_count)
    assert warehouse.version(2).read(NUMBERS).count() == 1
    assert warehouse.superseded_folders(keep_versions=2) == warehouse.version(
        2
    ).folders(NUMBERS)


def test_keyed_table_compaction_rewrites_only_affected_partitions(spark, warehouse):
    table = KeyedTable(PAIRS.partitioned("value"), ["key"], fold_after=1)
    with warehouse.transaction() as transaction:
        transaction.replace(
            table.base,
            PAIRS.rows(spark, [{"key": key, "value": key or None} for key in range(4)]),
        )
    folders_before = warehouse.snapshot().folders(PAIRS)
    with warehouse.transaction() as transaction:
        table.upsert(transaction, PAIRS.row(spark, key=1, value=2))
    assert collect_sorted_tuples(warehouse.read(PAIRS)) == [
        (0, None),
        (1, 2),
        (2, 2),
        (3, 3),
    ]
    unchanged = [
        path.rpartition("=")[2]
        for path in warehouse.snapshot().folders(PAIRS)
        if path in folders_before
    ]
    assert unchanged == ["3", "none"]


def test_compaction_skips_large_existing_folder(spark, warehouse):
    publish(warehouse, NUMBERS, 100_000)
    (large_folder,) = warehouse.snapshot().folders(NUMBERS)
    for _ in range(3):
        with warehouse.transaction() as transaction:
            transaction.append(NUMBERS, spark.range(1))
            transaction.compact(NUMBERS, most_folders=3)
    first_folder, _ = warehouse.snapshot().folders(NUMBERS)
    assert (first_folder, warehouse.read(NUMBERS).count()) == (large_folder, 100_003)


@pytest.mark.parametrize("base", [PAIRS, PAIRS.partitioned("value")])
def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, warehouse, base
):
    table = KeyedTable(base, ["key"], fold_after=3)
    rng, expected = random.Random(5), {}
    for step in range(6):
        *upsert_keys, delete_key = rng.sample(range(6), 3)
        with warehouse.transaction() as transaction:
            updates_df = table.base.rows(
                spark, [{"key": key, "value": step} for key in upsert_keys]
            )
            stored_df = table.upsert(
                transaction, updates_df, removed=table.base.row(spark, key=delete_key)
            )
            assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(updates_df)
        expected = {
            k: v for k, v in expected.items() if k != delete_key
        } | dict.fromkeys(upsert_keys, step)
        assert collect_sorted_tuples(table.read(warehouse.snapshot())) == sorted(
            expected.items()
        )
    assert len(warehouse.snapshot().folders(table.changes)) < 3


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_get_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    sc = spark.sparkContext
    with (
        patch.object(spark.conf, "get", return_value=None),
        patch.object(sc, "getCheckpointDir", return_value=None),
        patch.object(sc, "master", "yarn"),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        get_shared_folder(spark)


def test_row_preserves_wall_clock_time_and_rejects_unknown_columns(spark):
    table = Table("admin/log", at="timestamp_ntz", note="string", tags="array<string>")
    record = {
        "at": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "note": 'a "b"\n\U0001f4b0',
        "tags": ["x"],
    }
    assert collect_dicts(table.row(spark, **record)) == [record]
    with pytest.raises(ValueError, match="no column nte"):
        table.row(spark, nte="typo")
