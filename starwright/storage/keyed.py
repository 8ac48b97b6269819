"""Merge-on-read tables for frequent small updates: a base table plus a change log.

An upsert writes only the changed rows, so a micro-batch does not have to rewrite the table.
Reads merge the change log with the base table, and the log is periodically compacted into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.dedup import get_latest_records
from starwright.operators.skew import salted_join
from starwright.sources.table import Table
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Snapshot, Transaction


class KeyedTable:
    """A table that supports upserts and deletes by a non-null `key`.

    The change log is compacted after `fold_after` upserts. If the base table is partitioned, compaction rewrites
    only the affected partitions.
    """

    def __init__(self, base: Table, key: Sequence[str], fold_after: int = 32) -> None:
        self.base = base
        self.key = list(key)
        self.fold_after = fold_after
        self.changes = base.at(
            f"{base.path}_changes", _revision="int", _removed="boolean"
        )

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by a semi join on the key columns in `keys_df`."""

        def read_filtered(table: Table) -> DataFrame:
            df = snapshot.read(table)
            if keys_df is None or not snapshot.folders(table):
                return df
            return salted_join(df, keys_df.distinct(), keys_df.columns, "left_semi")

        df = read_filtered(self.base)
        if snapshot.folders(self.changes):
            latest_df = get_latest_records(
                read_filtered(self.changes), self.key, ["_revision"]
            )
            changed_keys_df = snapshot.read(self.changes).select(*self.key)
            unchanged_df = salted_join(
                df,
                changed_keys_df,
                self.key,
                "left_anti",
                probe=snapshot.read(self.base),
            )
            df = unchanged_df.unionByName(
                latest_df.filter(~F.col("_removed")).select(*self.base.columns)
            )
        return df.select(*self.base.columns)

    def upsert(
        self, transaction: Transaction, df: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `df`, delete the keys in `removed`, and return the upserted rows as stored.

        `df` must have one row per key and share no keys with `removed`.
        """
        if not transaction.has(self.base):
            transaction.point(self.base, [])
            transaction.append(self.base, df)
            return transaction.read(self.base)
        revision = len(transaction.folders(self.changes)) + 1
        changes_df = self.base.conform(df).withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        transaction.append(
            self.changes, changes_df.withColumn("_revision", F.lit(revision))
        )
        upserted_df = transaction.written(self.changes).filter(
            (F.col("_revision") == revision) & ~F.col("_removed")
        )
        if revision >= self.fold_after:
            latest_df = materialize(
                get_latest_records(
                    transaction.read(self.changes), self.key, ["_revision"]
                )
            )
            transaction.amend(
                self.base,
                latest_df.select(*self.key),
                latest_df.filter(~F.col("_removed")),
            )
            transaction.point(self.changes, [])
        return upserted_df.select(*self.base.columns)
