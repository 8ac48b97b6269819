"""Table constraint checks, written as queries that return the violating rows. Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.columns import all_not_null, matching_labels, named_struct
from starwright.functions.times import OPEN_END, moment
from starwright.operators.ordered import final, max_before, with_window_measures
from starwright.operators.skew import find_hot_keys, salted_join
from starwright.operators.specs import CURRENT, END, START, CoreSpec, DimensionSpec


class ConstraintViolation(ValueError):
    """Raised when rows violate one or more constraints. `violations` maps each failed rule to its row count."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        super().__init__(
            "; ".join(f"{rule}: {count}" for rule, count in sorted(violations.items()))
        )
        self.violations = dict(violations)


def enforce_constraints(checks: Mapping[str, DataFrame]) -> None:
    """Run the named checks as a single query and raise `ConstraintViolation` if any returns rows."""
    labelled_checks = (
        df.select(F.lit(rule).alias("rule")) for rule, df in checks.items()
    )
    if checks and (
        violations := dict(
            reduce(DataFrame.union, labelled_checks).groupBy("rule").count().collect()
        )
    ):
        raise ConstraintViolation(violations)


def enforce_foreign_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise if a foreign key in `fact` is missing from its dimension. `dimensions` maps key columns to dimensions."""
    enforce_constraints(
        {
            f"{key} without a member": find_unresolved_keys(fact, dimension, [key])
            for key, dimension in dimensions.items()
        }
    )


def repeated_keys(
    df: DataFrame, key_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the duplicate keys with their `row_count` and any additional aggregates."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"), *agg_exprs)
        .filter(F.col("row_count") > 1)
    )


def filter_to_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep only the rows with a duplicate key, to reduce the input to expensive aggregations over duplicates.

    Hot keys are known to be duplicates, so their rows bypass the window shuffle.
    """
    hot_keys = find_hot_keys(df, key_cols)
    counted = df.filter(~hot_keys.is_hot).withColumn(
        "_rows", F.count("*").over(Window.partitionBy(*key_cols))
    )
    duplicates = counted.filter("_rows > 1").drop("_rows")
    return duplicates.union(df.filter(hot_keys.is_hot)) if hot_keys else duplicates


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the child rows whose foreign key has no match in `parent_df`.

    `key_cols` must be unique in `parent_df`. As in SQL, a null foreign key is not a violation.
    """
    unmatched = salted_join(
        child_df.filter(all_not_null(key_cols)),
        parent_df.select(*key_cols),
        key_cols,
        "left_anti",
    )
    return unmatched.select(*child_df.columns)


def find_unresolved_keys(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the orphaned foreign keys with their `row_count`.

    Cheaper than `find_orphans` because rows are aggregated before the join.
    """
    key_counts = (
        child_df.filter(all_not_null(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(
        parent_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )


def count_column_violations(
    df: DataFrame, columns: Sequence[str], id_col: str, max_length: int
) -> DataFrame:
    """Count null and over-length values per column and report the lowest violating row ID, in a single scan."""
    dtypes = dict(df.dtypes)

    def build_column_stats(name: str) -> Column:
        is_null = F.col(name).isNull()
        is_too_long = (
            F.length(name) > max_length if dtypes[name] == "string" else F.lit(False)
        )
        return named_struct(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_rows=F.count_if(is_null),
            too_long_rows=F.count_if(is_too_long),
            first_bad_record_id=F.min(F.when(is_null | is_too_long, F.col(id_col))),
        )

    return df.agg(F.array(*map(build_column_stats, columns)).alias("columns")).select(
        F.inline("columns")
    )


def find_current_row_violations(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the natural keys that have multiple current versions or none. Loads never reopen a key that has none."""
    key_stats = dimension.groupBy(*spec.natural_key).agg(
        F.count("*").alias("versions"),
        F.count_if(CURRENT).alias("current_rows"),
        F.max(F.struct(START, spec.key))[spec.key].alias(f"latest_{spec.key}"),
    )
    violation_type = F.when(F.col("current_rows") == 0, "none_current").otherwise(
        "several_current"
    )
    return key_stats.filter(F.col("current_rows") != 1).select(
        *spec.natural_key,
        violation_type.alias("fault"),
        "versions",
        "current_rows",
        f"latest_{spec.key}",
    )


def find_interval_violations(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per invalid version and `fault`: gap, overlap, empty, flag or type1_mismatch.

    Each version is compared with the maximum end time of all earlier versions, not just the previous one.
    If one long version spans several others, each of those is reported as an overlap.
    """
    type1_values = F.struct(*spec.natural_key, *spec.type1)
    versions = with_window_measures(
        dimension.select(spec.key, *spec.natural_key, *spec.type1, START, END, CURRENT),
        list(spec.natural_key),
        [START, END, spec.key],
        {"reach": max_before(END), "newest": final(type1_values)},
    )
    conditions = {
        "gap": F.col(START) > F.col("reach"),
        "overlap": F.col(START) < F.col("reach"),
        "empty": F.col(END) <= F.col(START),
        "flag": F.col(CURRENT) != (F.col(END) == moment(OPEN_END)),
        "type1_mismatch": type1_values != F.col("newest"),
    }
    return versions.select(
        spec.key,
        F.explode(matching_labels(conditions)).alias("fault"),
        *spec.natural_key,
    )


def find_hash_mismatches(df: DataFrame, spec: CoreSpec) -> DataFrame:
    """Return stored hashes that differ from their recomputed values, indicating a row was modified outside a load."""
    hash_pairs = (
        named_struct(hash_column=F.lit(name), stored_hash=name, expected_hash=expr)
        for name, expr in spec.hashes().items()
    )
    id_cols = (F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("row_key"))
    hashes = df.select(*id_cols, F.inline(F.array(*hash_pairs)))
    return hashes.filter(~F.col("stored_hash").eqNullSafe(F.col("expected_hash")))
