"""The sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.control.definitions import MartLoad
from starwright.functions.columns import or_default
from starwright.functions.times import period_start
from starwright.operators.keys import UNKNOWN_TEXT
from starwright.plans.setup import create_sandbox_warehouse
from starwright.sources.schemas import CUSTOMER, LINEITEM, NATION, ORDERS, REGION
from starwright.sources.table import Table
from starwright.storage.warehouse import Snapshot

REVENUE = Table(
    "serving/mart_revenue_by_region_month",
    region="string",
    month="date",
    line_count="bigint",
    order_count="bigint",
    revenue="double",
)


def revenue_by_region_month(tables: Snapshot) -> DataFrame:
    """Aggregate revenue by customer region and order month. Lines with an unmatched foreign key go under 'unknown'.

    Lines are pre-aggregated to the grain of the next join key before each join, so no order, customer or nation
    becomes a hot key.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("line_count", "order_count", "revenue")
    ]
    revenue = F.col("l_extendedprice") * (1 - or_default("l_discount", 0.0))
    order_totals = (
        tables.read(LINEITEM)
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(
            F.count("*").alias("line_count"),
            F.lit(1).alias("order_count"),
            or_default(F.sum(revenue), 0.0).alias("revenue"),
        )
    )
    return (
        order_totals.join(tables.read(ORDERS), "o_orderkey", "left")
        .groupBy(
            F.col("o_custkey").alias("c_custkey"),
            period_start("o_orderdate").alias("month"),
        )
        .agg(*sum_exprs)
        .join(tables.read(CUSTOMER), "c_custkey", "left")
        .groupBy(F.col("c_nationkey").alias("n_nationkey"), "month")
        .agg(*sum_exprs)
        .join(tables.read(NATION), "n_nationkey", "left")
        .join(tables.read(REGION), F.col("n_regionkey") == F.col("r_regionkey"), "left")
        .groupBy(or_default("r_name", UNKNOWN_TEXT).alias("region"), "month")
        .agg(*sum_exprs)
    )


PUBLISH_REVENUE = Procedure(
    "dbo.usp_load_mart_revenue_by_region_month",
    MartLoad(REVENUE, revenue_by_region_month),
)


def mart_revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the sales mart of revenue by customer region and order month."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, [LINEITEM, ORDERS, CUSTOMER, NATION, REGION]
    )
    PUBLISH_REVENUE.run(warehouse, "pkg_mart_revenue")
    return warehouse.read(REVENUE)
