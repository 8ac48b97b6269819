"""T-SQL scripts that recreate a database's roles and permissions in another database."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.functions.columns import first_matching_label
from starwright.functions.text import quote_identifier, quote_literal, concat_text
from starwright.operators.actions import ActionCounts
from starwright.operators.skew import salted_join
from starwright.plans.access.entitlements import (
    BUILT_IN_ACCOUNTS,
    DENIED,
    GRANTABLE,
    GRANTED,
    get_direct_memberships,
    get_roles,
)
from starwright.plans.setup import create_empty_warehouse, read_table
from starwright.sources.schemas import PERMISSIONS, PRINCIPALS
from starwright.sources.table import Table
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction, Warehouse

# System catalog codes for the member types to script: SQL users, Windows users and Windows groups.
MEMBER_TYPES = ("S", "U", "G")

ROLE_SCRIPT = Table("exports/role_script", statement="string")
PERMISSION_SCRIPT = Table("exports/permission_script", statement="string")


def build_role_statements(principals: DataFrame) -> DataFrame:
    """Build one statement per role (`section` 'role') and one per role member (`section` 'member')."""
    role = quote_identifier("role_name")
    create_statements = get_roles(principals).select(
        F.lit("role"),
        "role_name",
        F.lit(None).cast("string"),
        concat_text("CREATE ROLE ", role, ";"),
    )
    memberships = get_direct_memberships(principals).filter(
        F.col("type").isin(*MEMBER_TYPES)
    )
    add_member_statements = memberships.select(
        F.lit("member"),
        "role_name",
        "name",
        concat_text("ALTER ROLE ", role, " ADD MEMBER ", quote_identifier("name"), ";"),
    )
    return create_statements.union(add_member_statements).toDF(
        "section", "role_name", "member_name", "statement"
    )


def build_permission_statements(
    permissions: DataFrame, principals: DataFrame, database: str
) -> DataFrame:
    """Build the distinct GRANT and DENY statements, skipping dropped objects and built-in accounts."""
    grantees = principals.filter(
        (F.col("principal_id") > 0) & ~F.col("name").isin(*BUILT_IN_ACCOUNTS)
    )
    grantee_names = grantees.selectExpr("principal_id AS grantee_principal_id", "name")
    grantee_permissions = salted_join(
        permissions, grantee_names, ["grantee_principal_id"]
    )
    state = F.col("state")
    command = first_matching_label(
        {"GRANT": state.isin(GRANTED, GRANTABLE), "DENY": state == DENIED}
    )
    suffix = F.when(state == GRANTABLE, " WITH GRANT OPTION;").otherwise(";")
    permission_clause = concat_text(
        F.col("permission_name"), " ON ", _securable(database)
    )
    statement = concat_text(
        command, " ", permission_clause, " TO ", quote_identifier("name"), suffix
    )
    return grantee_permissions.select(statement.alias("statement")).dropna().distinct()


def _securable(database: str) -> Column:
    securable_class = F.col("class_desc")
    schema = quote_identifier("schema_name")
    column_suffix = F.when(F.col("minor_id") == 0, "").otherwise(
        concat_text("(", quote_identifier("column_name"), ")")
    )
    return (
        F.when(
            securable_class == "OBJECT_OR_COLUMN",
            concat_text(schema, ".", quote_identifier("object_name"), column_suffix),
        )
        .when(securable_class == "SCHEMA", concat_text(securable_class, "::", schema))
        .when(
            securable_class == "DATABASE",
            concat_text(securable_class, "::", quote_identifier(F.lit(database))),
        )
        .otherwise(concat_text(securable_class, "::", F.col("major_id").cast("string")))
    )


def write_role_script(warehouse: Warehouse, statements: DataFrame) -> None:
    """Publish the output of `build_role_statements` as text files.

    Run in file name order, they create roles before adding members. Each statement is guarded by an existence
    check, so the script is idempotent.
    """
    role_id, member_id = (
        concat_text("DATABASE_PRINCIPAL_ID(", quote_literal(name), ")")
        for name in ("role_name", "member_name")
    )
    is_member = F.col("section") == "member"
    members_query = concat_text(
        "SELECT member_principal_id FROM sys.database_role_members WHERE role_principal_id = ",
        role_id,
    )
    guard_condition = F.when(
        is_member, concat_text(member_id, " NOT IN (", members_query, ")")
    ).otherwise(concat_text(role_id, " IS NULL"))
    ordered = statements.orderBy(is_member, "role_name", "member_name")
    guarded = ordered.withColumn(
        "statement", concat_text("IF ", guard_condition, " ", F.col("statement"))
    )
    _publish_script(warehouse, ROLE_SCRIPT, guarded)


def write_permission_script(warehouse: Warehouse, statements: DataFrame) -> None:
    """Publish the output of `build_permission_statements` as text files.

    DENY statements come last because a later GRANT would remove the DENY.
    """
    ordered = statements.orderBy(F.col("statement").startswith("DENY"), "statement")
    _publish_script(warehouse, PERMISSION_SCRIPT, ordered)


def _publish_script(
    warehouse: Warehouse, script_table: Table, statements: DataFrame
) -> None:
    def write_statements(transaction: Transaction, run_time: datetime) -> ActionCounts:
        transaction.replace(script_table, statements, "text")
        return ActionCounts()

    Procedure(f"admin.{script_table.name}", write_statements).run(
        warehouse, "pkg_access"
    )


def role_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a script that recreates all roles and memberships, and return its statements."""
    statements = materialize(
        build_role_statements(read_table(spark, data_dir, PRINCIPALS))
    )
    write_role_script(create_empty_warehouse(spark), statements)
    return statements


def permission_script(
    spark: SparkSession, data_dir: str, database: str = "dw"
) -> DataFrame:
    """Write a script that recreates every explicit GRANT and DENY, and return its statements."""
    permissions, principals = (
        read_table(spark, data_dir, table) for table in (PERMISSIONS, PRINCIPALS)
    )
    statements = materialize(
        build_permission_statements(permissions, principals, database)
    )
    write_permission_script(create_empty_warehouse(spark), statements)
    return statements
