"""Tests for the shuffle volume and storage behavior of loads. All test data is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starwright.control.audit import AUDIT, Run
from starwright.control.definitions import FactLoad
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import find_hash_mismatches
from starwright.operators.fact import prefilter_by_source_keys
from starwright.operators.lookup import VersionLookup
from starwright.operators.specs import NK_HASH, UPDATE_HASH
from starwright.plans.ledger import ENTRIES, FACT_ENTRY, LOAD_TIME
from starwright.plans.loads.entries import LOAD_ENTRIES
from starwright.plans.loads.sales import DIMENSIONS
from starwright.plans.marts.ledger import aggregate_ledger_monthly
from starwright.sources.schemas import CHANGE_ID, ENTRY_FEED
from starwright.storage.loading import load_dimension, load_fact
from starwright.storage.scratch import materialize
from tests.support.frames import (
    get_physical_plan,
    count_shuffles,
    collect_sorted_tuples,
)
from tests.support.session import settings, shuffled_bytes

LINES = 20_000
HASH_BYTES = 64
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def lines(spark, num_rows=LINES, amount=1):
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "concat('J', id div 4) AS journal_no",
        "int(id % 4) AS line_no",
        "'100' AS gl_string",
        "-1L AS account_key",
        "'P1' AS payee_no",
        "timestamp_ntz '2025-03-04 05:06:07' AS posted_datetime",
        f"cast({amount} AS decimal(18,2)) AS amount",
    )
    return materialize(df)


def load(warehouse, source_df):
    with warehouse.transaction() as transaction:
        return load_fact(transaction, ENTRIES, source_df, LOAD_TIME)


def test_batch_too_large_to_broadcast_shuffles_few_fact_rows(spark, warehouse):
    load(warehouse, ENTRIES.with_hashes(lines(spark)))
    batch_df = ENTRIES.with_hashes(lines(spark, 100, amount=2))
    with settings(spark, NO_BROADCAST), shuffled_bytes(spark) as shuffle_sizes:
        assert load(warehouse, batch_df) == ActionCounts(updated=100)
        assert (
            100
            <= prefilter_by_source_keys(warehouse.read(FACT_ENTRY), batch_df).count()
            < 110
        )
    assert sum(shuffle_sizes) < 4 * LINES
    assert collect_sorted_tuples(
        warehouse.read(FACT_ENTRY).groupBy("amount").count()
    ) == [(1, LINES - 100), (2, 100)]


def test_pack_round_trip_preserves_mismatched_hashes(spark):
    hash_variant = F.array(F.col(NK_HASH), F.upper(NK_HASH), F.lit(""), F.lit(None))[
        F.col("line_no")
    ]
    df = ENTRIES.with_hashes(lines(spark, 4)).withColumn(NK_HASH, hash_variant)
    assert collect_sorted_tuples(
        FACT_ENTRY.unpack(materialize(FACT_ENTRY.pack(df)))
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_overrides(
    spark, warehouse, chosen, codec
):
    with settings(spark, chosen):
        load(warehouse, ENTRIES.with_hashes(lines(spark, 4)))
    (path,) = warehouse.read(FACT_ENTRY).inputFiles()
    assert pq.read_metadata(path).row_group(0).column(0).compression == codec


def test_load_and_rerun_do_not_shuffle_hashes(spark, warehouse):
    load(warehouse, ENTRIES.with_hashes(lines(spark)))
    with settings(spark, NO_BROADCAST), shuffled_bytes(spark) as shuffle_sizes:
        assert [load(warehouse, lines(spark, amount=2)) for _ in range(2)] == [
            ActionCounts(updated=LINES),
            ActionCounts(),
        ]
    assert 0 < max(shuffle_sizes) < HASH_BYTES * LINES


def test_merge_matches_on_stored_hashes_regardless_of_column_values(
    spark, warehouse, either_size
):
    load(warehouse, lines(spark, 4))
    line_no = F.col("line_no")
    overrides = {
        "journal_no": F.when(line_no == 0, "edited").otherwise(F.col("journal_no")),
        UPDATE_HASH: F.when(line_no == 0, "stale").otherwise(F.col(UPDATE_HASH)),
        NK_HASH: F.when(line_no == 1, F.upper(NK_HASH)).otherwise(F.col(NK_HASH)),
        "amount": F.when(line_no == 2, 9).otherwise(F.col("amount")),
    }
    columns = ("line_no", NK_HASH, UPDATE_HASH, "journal_no", "amount")
    first, second, third, fourth = collect_sorted_tuples(
        warehouse.read(FACT_ENTRY), *columns
    )
    duplicated_df = (
        warehouse.read(FACT_ENTRY)
        .withColumns(overrides)
        .join(spark.range(40), (line_no == 0) | (F.col("id") == 0))
    )
    with warehouse.transaction() as transaction:
        transaction.replace(
            FACT_ENTRY,
            duplicated_df.withColumn(ENTRIES.key, F.col(ENTRIES.key) + 4 * F.col("id")),
        )
    assert load(warehouse, lines(spark, 4)) == ActionCounts(inserted=1, updated=40)
    expected = [
        *[(*first[:3], "edited", 1)] * 40,
        second,
        (1, second[1].upper(), *second[2:]),
        (*third[:4], 9),
        fourth,
    ]
    assert collect_sorted_tuples(warehouse.read(FACT_ENTRY), *columns) == sorted(
        expected
    )


def test_declarative_fact_load_validates_and_loads_without_shuffling_hashes(
    spark, warehouse
):
    with settings(spark, NO_BROADCAST), shuffled_bytes(
        spark
    ) as shuffle_sizes, warehouse.transaction() as transaction:
        assert FactLoad(ENTRIES, lambda snapshot: lines(spark))(
            transaction, LOAD_TIME
        ) == ActionCounts(inserted=LINES)
    assert 0 < max(shuffle_sizes) < HASH_BYTES * LINES
    assert find_hash_mismatches(warehouse.read(FACT_ENTRY), ENTRIES).isEmpty()


def test_ledger_mart_aggregates_amounts_before_shuffle(spark):
    accounts = spark.range(1).selectExpr(
        "-1L AS account_key", "'Asset' AS account_type", "7 AS cost_center"
    )
    shuffle_totals = []
    for amount in ("0", "hash(id)"):
        fact_df = lines(spark, amount=amount)
        with shuffled_bytes(spark) as shuffle_sizes:
            mart_rows = collect_sorted_tuples(
                aggregate_ledger_monthly(fact_df, accounts)
            )
        assert [(*row[3:5], row[-1]) for row in mart_rows] == [
            (LINES, LINES // 4, fact_df.agg(F.sum("amount")).first()[0])
        ]
        shuffle_totals.append(sum(shuffle_sizes))
    assert shuffle_totals[1] < 1.1 * shuffle_totals[0]


def test_dimension_broadcast_depends_on_key_column_size(spark, warehouse):
    part_dimension = DIMENSIONS[1]
    transaction = warehouse.begin()
    members = spark.range(2000).selectExpr("id AS part_id", "string(id) AS part_name")
    load_dimension(
        transaction,
        part_dimension.spec,
        part_dimension.spec.with_hashes(members),
        LOAD_TIME,
    )
    items = spark.range(LINES).selectExpr("id AS part_id")
    for threshold, expected_shuffles in (("8k", 0), ("4k", 2), ("-1", 2)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined_df = part_dimension.look_up(transaction, items, items)
            assert count_shuffles(joined_df) == expected_shuffles
            assert joined_df.filter("part_key = -1").count() == LINES - 2000


def test_as_of_lookup_on_narrow_dimension_avoids_sort_merge_join(spark, warehouse):
    spec = DIMENSIONS[1].spec
    transaction = warehouse.begin()
    members = spark.range(2000).selectExpr("id AS part_id", "string(id) AS part_name")
    load_dimension(transaction, spec, spec.with_hashes(members), LOAD_TIME)
    items = spark.range(LINES).selectExpr(
        "id AS part_id", "timestamp_ntz '2026-01-01' AS sold"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "14k"}):
        joined_df = VersionLookup(transaction.read(spec.table), spec).as_of(
            items, "sold"
        )
        assert "SortMergeJoin" not in get_physical_plan(joined_df)
        assert joined_df.filter("part_key = -1").count() == LINES - 2000


def test_scheduled_load_logs_counts_without_shuffling_hashes(spark, warehouse):
    load(warehouse, ENTRIES.with_hashes(lines(spark, LINES // 4)))
    changes = lines(spark, amount=2).withColumn(
        CHANGE_ID, F.monotonically_increasing_id()
    )
    with warehouse.transaction() as transaction:
        transaction.replace(
            ENTRY_FEED,
            changes.unionByName(ENTRY_FEED.empty(spark), allowMissingColumns=True),
        )
    guid = Run(warehouse, LOAD_ENTRIES.name, "pkg").open().execution_guid
    with settings(spark, NO_BROADCAST), shuffled_bytes(spark) as shuffle_sizes:
        LOAD_ENTRIES.run(warehouse, "pkg", execution_guid=guid, at=LOAD_TIME)
    assert 0 < max(shuffle_sizes) < HASH_BYTES * LINES
    audit_rows = collect_sorted_tuples(
        AUDIT.read(warehouse.snapshot()), "insert_count", "update_count", "end_time"
    )
    assert audit_rows == [(LINES - LINES // 4, LINES // 4, None)]


@pytest.mark.parametrize("layout", ["months", "plain files"])
def test_few_updates_among_many_inserts_add_no_fact_shuffle(spark, warehouse, layout):
    load(warehouse, lines(spark, amount="hash(id)"))
    if layout == "plain files":
        with warehouse.transaction() as transaction:
            transaction.consolidate(FACT_ENTRY, transaction.read(FACT_ENTRY))
    batch_df = lines(spark, 3 * LINES, amount="if(id < 100, 0.5, hash(id))")
    with settings(spark, NO_BROADCAST), shuffled_bytes(spark) as shuffle_sizes:
        assert load(warehouse, batch_df) == ActionCounts(
            inserted=2 * LINES, updated=100
        )
    fact_df = warehouse.read(FACT_ENTRY)
    expected_df = ENTRIES.with_hashes(batch_df)
    assert collect_sorted_tuples(
        fact_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(fact_df, ENTRIES.key) == [
        (key + 1,) for key in range(3 * LINES)
    ]
    assert (
        sum(size > LINES for size in shuffle_sizes) == 3
    ), "the two sides of the comparison, and gathering the months"
