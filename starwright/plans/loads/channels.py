"""Load ledger lines from all channels into one star schema, with arrival and run lineage on every row."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.control.audit import Procedure, Run, make_table_load
from starwright.control.definitions import DimensionLoad, FactLoad, DimensionReference
from starwright.operators.dedup import get_latest_records
from starwright.operators.skew import salted_join
from starwright.operators.specs import (
    LINEAGE_COLUMNS,
    UPDATE_HASH,
    DimensionSpec,
    FactSpec,
)
from starwright.plans.ingest.api import STG_PAYEE, payee_staging
from starwright.plans.ingest.files import (
    DELIMITED,
    DELIMITED_CHANNEL,
    JSON_CHANNEL,
    JSON_LINES,
    LOAD_BLOBS,
    LOAD_FILE_DROPS,
)
from starwright.plans.ledger import (
    ALL_ACCOUNTS,
    DIM_ACCOUNT,
    ENTRIES,
    LOAD_TIME,
    MISSING_PLACEHOLDER,
    conform_lines,
)
from starwright.plans.loads.accounts import ADD_UNKNOWN_ACCOUNT
from starwright.plans.loads.entries import STG_ENTRY, stage_entries
from starwright.plans.setup import DEMO_SALT, create_sandbox_warehouse
from starwright.sources.schemas import (
    API_RESPONSES,
    CHANGE_ID,
    ENTRY_FEED,
    FILE_ARRIVALS,
)
from starwright.storage.warehouse import Snapshot, Warehouse

PACKAGE = "pkg_ledger_channels"
EXTRACT_CHANNEL = "database"

# `response_id` identifies the latest API response that contained the payee.
PAYEES = DimensionSpec(
    name="dim_payee",
    key="payee_key",
    natural_key=STG_PAYEE.types_of("payee_no"),
    type1=STG_PAYEE.types_of("name_token", "email_token", "phone_token", "response_id"),
    type2=STG_PAYEE.types_of("city", "country"),
    escaped_hashes=True,
)
# `arrival_id` identifies the source file, or holds the change ID for the database channel.
ORIGIN_COLUMNS = {
    "arrival_id": "bigint",
    "file_line": "int",
    "execution_guid": "string",
}
# Journal numbers are only unique within a channel, so the natural key includes the channel.
ALL_LINES = FactSpec(
    name="fact_ledger_line",
    key="ledger_line_key",
    natural_key={"channel": "string", **ENTRIES.natural_key},
    values={**ENTRIES.values, PAYEES.key: "bigint", **ORIGIN_COLUMNS},
    derived=(ALL_ACCOUNTS.key, PAYEES.key, *ORIGIN_COLUMNS),
    months_of=ENTRIES.months_of,
    escaped_hashes=True,
)
REFERENCES = (
    DimensionReference(
        ALL_ACCOUNTS, ALL_ACCOUNTS.key, ["gl_string"], as_of="posted_datetime"
    ),
    DimensionReference(PAYEES, PAYEES.key, ["payee_no"]),
)


def load_all_channels(
    warehouse: Warehouse, salt: str, at: datetime | None = None
) -> None:
    """Stage each channel's landed data, then load the payee dimension and ledger fact. Reruns are idempotent."""
    for procedure in (
        Procedure("ingest.stage_entries", make_table_load(ENTRY_FEED, stage_entries)),
        LOAD_FILE_DROPS,
        LOAD_BLOBS,
        payee_staging(salt),
        Procedure(
            "dbo.usp_load_dim_payee",
            DimensionLoad(PAYEES, lambda snapshot: snapshot.read(STG_PAYEE)),
        ),
        ADD_UNKNOWN_ACCOUNT,
    ):
        procedure.run(warehouse, PACKAGE, at=at)
    run = Run(warehouse, "dbo.usp_load_fact_ledger_line", PACKAGE, at).open()
    run.execute(
        FactLoad(
            ALL_LINES,
            partial(_get_latest_channel_lines, execution_guid=run.execution_guid),
            REFERENCES,
        )
    )


def _get_latest_channel_lines(snapshot: Snapshot, execution_guid: str) -> DataFrame:
    """Return the latest record for each ledger line in each channel."""
    arrivals_df = snapshot.read(FILE_ARRIVALS).select("arrival_id", "arrived_datetime")
    file_columns = {
        "posted_datetime": F.col("posted_date").cast("timestamp_ntz"),
        "payee_no": F.lit(MISSING_PLACEHOLDER),
    }
    channel_dfs = {
        channel: salted_join(
            snapshot.read(file_format.staged), arrivals_df, ["arrival_id"], "left"
        ).withColumns(file_columns)
        for channel, file_format in (
            (DELIMITED_CHANNEL, DELIMITED),
            (JSON_CHANNEL, JSON_LINES),
        )
    }
    channel_dfs[EXTRACT_CHANNEL] = conform_lines(
        snapshot.read(STG_ENTRY)
    ).withColumnRenamed(CHANGE_ID, "arrival_id")
    tagged_dfs = (
        df.withColumn("channel", F.lit(channel)) for channel, df in channel_dfs.items()
    )
    lines_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    latest_df = get_latest_records(
        lines_df,
        list(ALL_LINES.natural_key),
        ["arrived_datetime", "arrival_id", "file_line"],
    )
    return latest_df.withColumn("execution_guid", F.lit(execution_guid))


def multi_source_star_load(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Load extracts, file drops and JSON objects into one ledger fact and return it with keys, arrival and run IDs."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, [ENTRY_FEED, FILE_ARRIVALS, API_RESPONSES, DIM_ACCOUNT]
    )
    load_all_channels(warehouse, salt, LOAD_TIME)
    return warehouse.read(ALL_LINES.table).drop(UPDATE_HASH, *LINEAGE_COLUMNS)
