"""Load tables that are declared in JSON config files instead of in code."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.control.project import Project
from starwright.plans.ledger import LAST_WEEK, LINE_KEY, LOAD_TIME
from starwright.plans.setup import DEMO_SALT, create_sandbox_warehouse
from starwright.sources.extract import landed_between
from starwright.sources.schemas import CHANGE_ID
from starwright.storage.warehouse import Snapshot


def _read_declaration(filename: str) -> dict:
    return json.loads(files(__package__).joinpath(filename).read_text(encoding="utf-8"))


ORDER_STAR = Project(_read_declaration("order_star.json"))


def declared_order_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the JSON-declared staging, dimension, fact and mart loads; return orders by nation, segment and status."""
    warehouse = create_sandbox_warehouse(spark, data_dir, ORDER_STAR.sources)
    for name, load in ORDER_STAR.loads.items():
        Procedure(name, load).run(warehouse, "pkg_order_star", at=LOAD_TIME)
    return warehouse.read(ORDER_STAR.tables["mart_orders"])


def declared_intake_load(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Run the declared ledger ingestion with the last week as a second batch; return staged and quarantined rows."""
    project = Project(_read_declaration("ledger_intake.json"), salt)
    warehouse, ((name, load),) = (
        create_sandbox_warehouse(spark, data_dir, project.sources),
        project.loads.items(),
    )

    def read_batch(batch_filter: Column, snapshot: Snapshot) -> DataFrame:
        return load.source(snapshot).filter(batch_filter)

    for batch_filter in (
        landed_between(None, LAST_WEEK),
        landed_between(LAST_WEEK, None),
    ):
        Procedure(name, replace(load, source=partial(read_batch, batch_filter))).run(
            warehouse, "pkg_ledger_intake"
        )
    combined_df = warehouse.read(load.quarantine).unionByName(
        warehouse.read(load.table), allowMissingColumns=True
    )
    status = F.coalesce("reason", F.lit("staged")).alias("status")
    return combined_df.select(
        CHANGE_ID, status, "delivery", *LINE_KEY, "amount", "entered_by_token", "memo"
    )
