"""Sales star schema: an order line fact with customer, part and supplier dimensions, built on the shared operators."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import enforce_foreign_keys
from starwright.operators.dimension import with_defaults
from starwright.operators.keys import UNKNOWN_KEY, with_unknown_member
from starwright.operators.sizing import broadcast_if_narrow
from starwright.operators.skew import KeySample, salted_join
from starwright.operators.specs import DimensionSpec
from starwright.plans.ledger import LOAD_TIME
from starwright.plans.setup import create_sandbox_warehouse
from starwright.sources.schemas import CUSTOMER, LINEITEM, ORDERS, PART, SUPPLIER
from starwright.sources.table import Table
from starwright.storage.loading import load_dimension
from starwright.storage.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class NamedDimension:
    """An SCD Type 1 dimension with an ID and a name, mapped to its source table and columns."""

    role: str
    source: Table
    source_id: str
    source_name: str

    @property
    def id(self) -> str:
        """The name of the natural key column."""
        return f"{self.role}_id"

    @property
    def name(self) -> str:
        """The name of the only attribute column."""
        return f"{self.role}_name"

    @property
    def spec(self) -> DimensionSpec:
        """The dimension table specification."""
        return DimensionSpec(
            name=f"dim_{self.role}",
            key=f"{self.role}_key",
            natural_key={self.id: "bigint"},
            type1={self.name: "string"},
            escaped_hashes=True,
        )

    def load(self, transaction: Transaction, at: datetime) -> ActionCounts:
        """Upsert the dimension, inserting new members and overwriting changed names."""
        raw_df = (
            transaction.read(self.source)
            .select(self.source_id, self.source_name)
            .toDF(self.id, self.name)
        )
        source_df = self.spec.with_hashes(with_defaults(raw_df, self.spec))
        return load_dimension(transaction, self.spec, source_df, at, keep_history=False)

    def look_up(
        self, transaction: Transaction, df: DataFrame, probe: DataFrame | KeySample
    ) -> DataFrame:
        """Look up each row's surrogate key by natural key, defaulting to the unknown member's key."""
        members = self.spec.members(transaction.read(self.spec.table)).select(
            self.id, self.spec.key
        )
        joined_df = salted_join(
            df, broadcast_if_narrow(members), [self.id], "left", probe
        )
        return joined_df.fillna({self.spec.key: UNKNOWN_KEY})


DIMENSIONS = (
    NamedDimension("customer", CUSTOMER, "c_custkey", "c_name"),
    NamedDimension("part", PART, "p_partkey", "p_name"),
    NamedDimension("supplier", SUPPLIER, "s_suppkey", "s_name"),
)
FACT_ORDER_LINE = Table(
    "core/fact_order_line",
    l_orderkey="bigint",
    l_linenumber="int",
    l_quantity="double",
    order_date="date",
    customer_key="bigint",
    part_key="bigint",
    supplier_key="bigint",
)
PART_CATALOG = PART.at("core/dim_part_catalog")


def _load_star(transaction: Transaction, at: datetime) -> ActionCounts:
    """Load the dimensions, then the fact table. Order lines have no reliable key, so the fact is fully overwritten."""
    counts = sum(
        (dimension.load(transaction, at) for dimension in DIMENSIONS), ActionCounts()
    )

    orders = transaction.read(ORDERS).selectExpr(
        "o_orderkey AS l_orderkey",
        "o_custkey AS customer_id",
        "date(o_orderdate) AS order_date",
    )
    line_items = transaction.read(LINEITEM).selectExpr(
        "l_orderkey",
        "l_linenumber",
        "l_quantity",
        "l_partkey AS part_id",
        "l_suppkey AS supplier_id",
    )
    customer_dim, *item_dimensions = DIMENSIONS
    sample = KeySample(
        line_items, ["l_orderkey"], *([dimension.id] for dimension in item_dimensions)
    )
    fact_df = salted_join(
        line_items,
        customer_dim.look_up(transaction, orders, orders),
        ["l_orderkey"],
        "left",
        sample,
    )
    fact_df = fact_df.fillna({customer_dim.spec.key: UNKNOWN_KEY})
    for dimension in item_dimensions:
        fact_df = dimension.look_up(transaction, fact_df, sample)
    line_count = transaction.replace(FACT_ORDER_LINE, fact_df)

    dimensions_by_key = {
        dimension.spec.key: transaction.read(dimension.spec.table)
        for dimension in DIMENSIONS
    }
    enforce_foreign_keys(transaction.read(FACT_ORDER_LINE), dimensions_by_key)
    return counts + ActionCounts(inserted=line_count)


LOAD_SALES_STAR = Procedure("dbo.usp_load_fact_order_line", _load_star)


def keep_unknown_member(warehouse: Warehouse, table: Table, key: str) -> None:
    """Upsert the unknown member into any stored table, overwriting any edits made to it."""

    def upsert_unknown_member(transaction: Transaction, at: datetime) -> ActionCounts:
        df = transaction.read(table)
        unknown_count = df.filter(F.col(key) == UNKNOWN_KEY).count()
        transaction.replace(table, with_unknown_member(df, key))
        return (
            ActionCounts(updated=1, deleted=unknown_count - 1)
            if unknown_count
            else ActionCounts(inserted=1)
        )

    Procedure("admin.keep_unknown_member", upsert_unknown_member).run(
        warehouse, f"pkg_{table.name}"
    )


def order_line_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales star schema and return the order lines joined to its three dimensions by surrogate key."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    LOAD_SALES_STAR.run(warehouse, "pkg_fact_order_line", at=LOAD_TIME)
    fact_df = enriched_df = warehouse.read(FACT_ORDER_LINE)
    sample = KeySample(fact_df, *([dimension.spec.key] for dimension in DIMENSIONS))
    for dimension in DIMENSIONS:
        lookup_df = warehouse.read(dimension.spec.table).select(
            dimension.spec.key, dimension.name
        )
        enriched_df = salted_join(
            enriched_df,
            broadcast_if_narrow(lookup_df),
            [dimension.spec.key],
            probe=sample,
        )
    return enriched_df.select(
        "l_orderkey",
        "l_linenumber",
        "l_quantity",
        "order_date",
        *(dimension.name for dimension in DIMENSIONS),
        sum(
            (F.col(dimension.spec.key) == UNKNOWN_KEY).cast("int")
            for dimension in DIMENSIONS
        ).alias("unknown_keys"),
    )


def unknown_member_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part table as a dimension with exactly one unknown member."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    with warehouse.transaction() as transaction:
        transaction.point(PART_CATALOG, transaction.folders(PART))
    keep_unknown_member(warehouse, PART_CATALOG, "p_partkey")
    return warehouse.read(PART_CATALOG)
