"""Role membership and permission resolution for database principals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.graph import (
    join_paths,
    transitive_closure,
    keep_shortest_paths,
)
from starwright.operators.sizing import fits_broadcast, shuffle_partitions
from starwright.operators.skew import salted_join, salted_many_to_many_join
from starwright.plans.setup import read_table
from starwright.sources.schemas import PERMISSIONS, PRINCIPALS
from starwright.storage.scratch import materialize

# System catalog codes for the role type and permission states, and the built-in principals.
ROLE_TYPE = "R"
GRANTED, GRANTABLE, DENIED = "G", "W", "D"
PUBLIC_ROLE = "public"
BUILT_IN_ACCOUNTS = ("dbo", "guest", "INFORMATION_SCHEMA", "sys")

WRITE_PERMISSIONS = ("INSERT", "UPDATE", "DELETE")
ENTITLEMENT_KEY = ["class_desc", "major_id", "minor_id", "permission_name"]


def get_roles(principals: DataFrame) -> DataFrame:
    """Return the `role_id` and `role_name` of every role except `public`, which all principals hold."""
    roles = principals.filter(
        (F.col("type") == ROLE_TYPE) & (F.col("name") != PUBLIC_ROLE)
    )
    return roles.select(
        F.col("principal_id").alias("role_id"), F.col("name").alias("role_name")
    )


def get_direct_memberships(principals: DataFrame) -> DataFrame:
    """Return one row per principal and existing role listed in its `member_of` column."""
    role_name = F.explode(F.array_distinct("member_of")).alias("role_name")
    memberships = principals.select("principal_id", "name", "type", role_name)
    return salted_join(memberships, get_roles(principals), ["role_name"])


def resolve_transitive_roles(principals: DataFrame) -> DataFrame:
    """Return every `role_id` reachable from each principal, with the `depth` of the shortest membership path.

    The transitive closure is computed over roles only; the far more numerous accounts are joined once at the end.
    """
    edges = materialize(
        get_direct_memberships(principals).select(
            F.col("principal_id").alias("source"),
            F.col("role_id").alias("target"),
            F.lit(1).alias("depth"),
            "type",
        )
    )
    role_closure = transitive_closure(edges.filter(F.col("type") == ROLE_TYPE))
    account_edges = edges.filter(F.col("type") != ROLE_TYPE).drop("type")
    return role_closure.union(
        keep_shortest_paths(
            account_edges.union(join_paths(account_edges, role_closure))
        )
    ).toDF("principal_id", "role_id", "depth")


def role_membership_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and inherited roles of each principal."""
    principals = read_table(spark, data_dir, PRINCIPALS)
    memberships = salted_join(
        materialize(resolve_transitive_roles(principals)),
        get_roles(principals),
        ["role_id"],
    )
    return memberships.select("principal_id", "role_id", "role_name", "depth")


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's direct and role-inherited permissions. DENY takes precedence over GRANT."""
    principals = read_table(spark, data_dir, PRINCIPALS)
    accounts = principals.filter(F.col("type") != ROLE_TYPE).select("principal_id")
    account_roles = (
        resolve_transitive_roles(principals)
        .join(accounts, "principal_id", "left_semi")
        .select("principal_id", "role_id")
    )
    grantees = materialize(
        accounts.withColumn("holder", F.col("principal_id")).union(account_roles)
    )
    explicit_permissions = materialize(
        read_table(spark, data_dir, PERMISSIONS)
        .filter(F.col("state").isin(GRANTED, GRANTABLE, DENIED))
        .groupBy(F.col("grantee_principal_id").alias("holder"), *ENTITLEMENT_KEY)
        .agg(F.bool_and(F.col("state") != DENIED).alias("allowed"))
    )
    if fits_broadcast(explicit_permissions):
        # Repartition by account first to avoid shuffling the much larger join output.
        account_permissions = grantees.repartition(
            shuffle_partitions(grantees), "principal_id"
        ).join(F.broadcast(explicit_permissions), "holder")
    else:
        account_permissions = salted_many_to_many_join(
            grantees, explicit_permissions, ["holder"]
        )
    return account_permissions.groupBy("principal_id", *ENTITLEMENT_KEY).agg(
        F.bool_and("allowed").alias("allowed"),
        F.bool_or(F.col("holder") == F.col("principal_id")).alias("direct"),
        F.count("*").alias("holders"),
    )


def direct_grant_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts with permissions granted directly rather than through roles, highlighting write access."""
    state = F.col("state")
    permission = F.col("permission_name")
    grant_counts = (
        read_table(spark, data_dir, PERMISSIONS)
        .filter(state.isin(GRANTED, GRANTABLE) & (permission != "CONNECT"))
        .groupBy(F.col("grantee_principal_id").alias("principal_id"), *ENTITLEMENT_KEY)
        .agg(F.bool_or(state == GRANTABLE).alias("grantable"))
        .groupBy("principal_id")
        .agg(
            F.count("*").alias("grants"),
            F.count_if(permission.isin(*WRITE_PERMISSIONS)).alias("write_grants"),
            F.count_if("grantable").alias("regrantable"),
        )
    )
    is_account = (F.col("type") != ROLE_TYPE) & ~F.col("name").isin(*BUILT_IN_ACCOUNTS)
    accounts = read_table(spark, data_dir, PRINCIPALS).filter(is_account)
    return accounts.select("principal_id", "name").join(grant_counts, "principal_id")
