"""Lightweight aggregates for reconciling data between layers and profiling tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, any_of, as_column, named_struct
from starwright.functions.hashing import hex_prefix_to_long, row_hash

DIGEST_TYPE = "decimal(38,0)"
DIGEST_DIGITS = 15

# 2**14 registers give a standard error of 0.8% in 16 KB per sketch.
SKETCH_PRECISION = 14


def reconcile(
    tables: dict[str, DataFrame], columns: Sequence[str], group_col: str
) -> DataFrame:
    """Return per-group row counts and checksums for two named tables, and whether they match.

    The checksum is a sum of row hashes, which is order-independent and supports partial aggregation, so only
    the totals are shuffled and the tables are never joined.
    """
    left_name, right_name = tables
    hash_value = hex_prefix_to_long(row_hash(*columns), DIGEST_DIGITS).cast(DIGEST_TYPE)
    left_df, right_df = (
        df.select(group_col, F.lit(side).alias("side"), hash_value.alias("number"))
        for side, df in tables.items()
    )
    totals_df = (
        left_df.union(right_df)
        .groupBy(group_col)
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in tables
            ),
            *(
                F.sum(
                    F.when(F.col("side") == side, F.col("number")).otherwise(0)
                ).alias(f"{side}_digest")
                for side in tables
            ),
        )
    )
    has_mismatch = any_of(
        F.col(f"{left_name}_{metric}") != F.col(f"{right_name}_{metric}")
        for metric in ("rows", "digest")
    )
    return totals_df.withColumn("agrees", ~has_mismatch)


def find_total_mismatches(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return one row of differences if any column sum differs between two tables with the same columns."""
    signed_df = left_df.unionByName(
        right_df.select(*((-F.col(name)).alias(name) for name in left_df.columns))
    )
    diff_df = signed_df.agg(*(F.sum(name).alias(name) for name in left_df.columns))
    return diff_df.filter(any_of(F.col(name) != 0 for name in left_df.columns))


def distinct_sketch(column: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values in a column of any type."""
    return F.hll_sketch_agg(
        F.when(as_column(column).isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute each column's exact null count, maximum length and approximate distinct count in a single scan."""

    def build_column_stats(name: str, dtype: str) -> Column:
        return named_struct(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_rows=F.count_if(F.col(name).isNull()),
            max_length=(
                F.max(F.length(name)) if dtype == "string" else F.lit(None).cast("int")
            ),
            distinct_estimate=F.hll_sketch_estimate(distinct_sketch(name)),
        )

    column_stats = F.array(*(build_column_stats(*column) for column in df.dtypes))
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
