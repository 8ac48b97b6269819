"""The load registry: load registration, dependency-based run order and extract watermarks."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starwright.functions.columns import or_default
from starwright.operators.graph import longest_path_lengths
from starwright.sources.extract import Watermark
from starwright.sources.schemas import CHANGE_ID, CHANGE_TIME, REGISTRY
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction

LOAD_ID = "etl_config_id"


def get_active_loads(registry: DataFrame) -> DataFrame:
    """Return the active loads, treating a null `is_active` flag as inactive."""
    return registry.filter("is_active")


def register_loads(
    transaction: Transaction, entries: Sequence[Mapping[str, object]]
) -> None:
    """Add registry entries with sequential ids. By default they are active and attributed to the current user."""
    registry = transaction.read(REGISTRY)
    (max_id,) = registry.agg(or_default(F.max(LOAD_ID), 0)).first()
    defaults = {
        "is_active": True,
        "modified_user": transaction.spark.sparkContext.sparkUser(),
    }
    new_rows = [
        {**defaults, **entry, LOAD_ID: load_id}
        for load_id, entry in enumerate(entries, max_id + 1)
    ]
    # Overwrite rather than append, so that concurrent jobs cannot allocate the same id.
    transaction.replace(
        REGISTRY, registry.unionByName(REGISTRY.rows(transaction.spark, new_rows))
    )


def get_dependency_edges(registry: DataFrame) -> DataFrame:
    """Return edges from each active load (`source`) to the active loads it depends on (`target`)."""
    loads = get_active_loads(registry)
    downstream = loads.select(LOAD_ID, F.explode(F.array_distinct("depends_on"))).toDF(
        "source", "package_name"
    )
    upstream = loads.select("package_name", F.col(LOAD_ID).alias("target"))
    return downstream.join(upstream, "package_name").drop("package_name")


def resolve_run_order(registry: DataFrame) -> DataFrame:
    """Return the active loads with their upstream load ids (`prerequisites`) and execution `wave`.

    Loads in the same wave can run in parallel once earlier waves finish. A load that is part of a dependency
    cycle, or downstream of one, can never start: it is marked `blocked` and its wave is null.
    """
    loads = get_active_loads(registry).withColumn("source", F.col(LOAD_ID))
    edges = materialize(get_dependency_edges(registry))
    prerequisites = edges.groupBy("source").agg(
        F.sort_array(F.collect_list("target")).alias("prerequisites")
    )
    return (
        loads.join(longest_path_lengths(loads, edges), "source")
        .join(prerequisites, "source", "left")
        .select(
            *REGISTRY.columns,
            or_default("prerequisites", []).alias("prerequisites"),
            (F.col("depth") + 1).alias("wave"),
            F.col("depth").isNull().alias("blocked"),
        )
    )


def get_registered_extracts(
    registry: DataFrame, table_names: Collection[str]
) -> list[Row]:
    """Return the id, table name and watermark of each active extract for the given tables, in registration order."""
    extracts = get_active_loads(registry).filter(F.col("table_name").isin(*table_names))
    return sorted(
        extracts.select(LOAD_ID, "table_name", CHANGE_TIME, CHANGE_ID).collect()
    )


def get_watermark(extract: Row) -> Watermark:
    """Return the watermark stored in a registry row."""
    return Watermark(extract[CHANGE_TIME], extract[CHANGE_ID])


def update_watermarks(transaction: Transaction, watermarks: DataFrame) -> None:
    """Update the registry's watermarks from rows of load id, change time and change id."""
    updates = watermarks.select(
        LOAD_ID, F.struct(CHANGE_TIME, CHANGE_ID).alias("_mark")
    )
    watermark = F.coalesce("_mark", F.struct(CHANGE_TIME, CHANGE_ID))
    registry = transaction.read(REGISTRY).join(updates, LOAD_ID, "left")
    transaction.replace(
        REGISTRY,
        registry.withColumns(
            {name: watermark[name] for name in (CHANGE_TIME, CHANGE_ID)}
        ),
    )
