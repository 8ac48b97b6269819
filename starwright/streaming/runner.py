"""Exactly-once writes of streaming micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwright.control.audit import Procedure
from starwright.operators.actions import ActionCounts
from starwright.plans.setup import create_sandbox_warehouse
from starwright.sources.table import Table
from starwright.storage.warehouse import Snapshot, Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: `prepare` combines the `sources` into one stream, and `apply` merges each micro-batch.

    A batch's writes are committed atomically with its batch ID. When Spark replays the last batch after a restart,
    it is applied only if that ID has not been committed. Each batch logs an audit row with the counts returned by
    `apply`, and an error row if it fails. `memory` lists the state tables that every batch appends to and reads
    back; their newest folders are compacted when the folder count exceeds `compact_after`.
    """

    name: str
    sources: Sequence[Table]
    apply: Callable[[Transaction, DataFrame], ActionCounts]
    prepare: Callable[..., DataFrame] = lambda stream: stream
    memory: Sequence[Table] = ()
    compact_after: int = 32

    def start(
        self, warehouse: Warehouse, *streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query on streams with the source schemas, triggered at interval `every` or else by `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(partial(self.apply_once, warehouse))
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        warehouse: Warehouse,
        data_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> None:
        """Process the input files that are new to this warehouse, and keep polling for more if `every` is set."""
        streams = (
            table.stream(warehouse.spark, data_dir, files_per_batch)
            for table in self.sources
        )
        self.start(warehouse, *streams, every=every).awaitTermination()

    def trial(
        self, spark: SparkSession, data_dir: str, *seed_tables: Table
    ) -> Snapshot:
        """Process all available input in a sandbox warehouse initialized with only `seed_tables` from `data_dir`."""
        warehouse = create_sandbox_warehouse(spark, data_dir, seed_tables)
        self.run(warehouse, data_dir)
        return warehouse.snapshot()

    def apply_once(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch unless it has already been committed."""
        bookmark = f"last batch of {self.name}"
        if batch_id <= warehouse.snapshot().bookmarks.get(bookmark, -1):
            # A replayed batch must still be evaluated so that streaming aggregations save their state.
            batch.write.format("noop").mode("append").save()
            return

        def load_batch(transaction: Transaction, load_time: datetime) -> ActionCounts:
            transaction.bookmarks[bookmark] = batch_id
            counts = self.apply(transaction, batch)
            for table in self.memory:
                transaction.compact(table, self.compact_after)
            return counts

        Procedure(f"stream.{self.name}", load_batch).run(warehouse, self.name)
