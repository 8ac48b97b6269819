"""PII checks that detect plaintext email addresses and phone numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import named_struct
from starwright.functions.privacy import contains_email, contains_phone
from starwright.plans.ledger import DIM_ACCOUNT, FACT_ENTRY
from starwright.plans.setup import read_table
from starwright.sources.schemas import (
    ACCOUNT_FEED,
    API_RESPONSES,
    ENTRY_FEED,
    ERROR_LOG,
    FILE_ARRIVALS,
    STG_ACCOUNT,
)

# The only layer allowed to store plaintext PII.
RAW = "raw"
LAYERS = {
    RAW: (ENTRY_FEED, ACCOUNT_FEED, FILE_ARRIVALS, API_RESPONSES),
    "staging": (STG_ACCOUNT,),
    "core": (DIM_ACCOUNT, FACT_ENTRY),
    "log": (ERROR_LOG,),
}


def count_contact_details(df: DataFrame) -> DataFrame:
    """Count the values containing an email address, a phone number or either, per string column, in a single scan."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    pii_flags = df.select(
        *(
            named_struct(email=contains_email(name), phone=contains_phone(name)).alias(
                name
            )
            for name in string_columns
        )
    )
    column_counts = (
        named_struct(
            column_name=F.lit(name),
            email_rows=F.count_if(F.col(name)["email"]),
            phone_rows=F.count_if(F.col(name)["phone"]),
            personal_rows=F.count_if(F.col(name)["email"] | F.col(name)["phone"]),
        )
        for name in string_columns
    )
    return pii_flags.agg(F.array(*column_counts).alias("columns")).select(
        F.inline("columns")
    )


def personal_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which string columns contain contact details and flag those outside the raw layer. No PII is returned."""
    reports = (
        count_contact_details(read_table(spark, data_dir, table)).select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            F.lit(layer).alias("layer"),
            "email_rows",
            "phone_rows",
            "personal_rows",
            ((F.col("personal_rows") > 0) & (layer != RAW)).alias("exposed"),
        )
        for layer, tables in LAYERS.items()
        for table in tables
    )
    return reduce(DataFrame.union, reports)
