"""Input table schemas for the general-ledger warehouse."""

from starwright.sources.table import Table

CHANGE_ID = "source_record_id"
CHANGE_TIME = "source_record_date"
LANDED = "landed_datetime"

# Every database extract starts with the source change ID, the source timestamp and the landing timestamp.
EXTRACT_COLUMNS = {
    CHANGE_ID: "bigint",
    CHANGE_TIME: "timestamp_ntz",
    LANDED: "timestamp_ntz",
}

STG_ACCOUNT = Table(
    "staging/stg_account",
    gl_string="string",
    account_name="string",
    owner_email="string",
    account_type="string",
    cost_center="int",
    parent_gl_string="string",
)
ACCOUNT_FEED = Table(
    "landing/account_intermediate", **EXTRACT_COLUMNS, **STG_ACCOUNT.columns
)
ENTRY_FEED = Table(
    "landing/gl_entry_intermediate",
    **EXTRACT_COLUMNS,
    journal_no="string",
    line_no="int",
    gl_string="string",
    payee_no="string",
    posted_datetime="timestamp_ntz",
    amount="decimal(18,2)",
    memo="string",
    entered_by="string",
)
FILE_ARRIVALS = Table(
    "landing/file_arrivals",
    arrival_id="bigint",
    channel="string",
    sender="string",
    file_name="string",
    arrived_datetime="timestamp_ntz",
    declared_sha256="string",
    declared_rows="int",
    content="string",
)
API_RESPONSES = Table(
    "landing/api_responses",
    response_id="bigint",
    sync_id="bigint",
    page_no="int",
    request_id="string",
    requested_datetime="timestamp_ntz",
    http_status="int",
    retry_after_seconds="int",
    total_pages="int",
    body="string",
)

REGISTRY = Table(
    "admin/etl_config",
    etl_config_id="bigint",
    package_name="string",
    table_type="string",
    db_name="string",
    schm_name="string",
    table_name="string",
    sproc_name="string",
    is_active="boolean",
    source_record_date="timestamp_ntz",
    source_record_id="bigint",
    modified_user="string",
    owner="string",
    sla_seconds="int",
    depends_on="array<string>",
)
# Counts are bigint because one load may write billions of rows; older logs with int counts are widened on read.
AUDIT_LOG = Table(
    "admin/etl_audit",
    etl_audit_id="bigint",
    packagename="string",
    machinename="string",
    package_id="bigint",
    sproc_name="string",
    userid="string",
    execution_guid="string",
    start_time="timestamp_ntz",
    insert_count="bigint",
    update_count="bigint",
    delete_count="bigint",
    error_count="bigint",
    end_time="timestamp_ntz",
    duration_seconds="bigint",
    status="string",
    created_datetime="timestamp_ntz",
    modified_datetime="timestamp_ntz",
)
ERROR_LOG = Table(
    "admin/etl_error_log",
    etl_error_log_id="bigint",
    error_id="int",
    execution_guid="string",
    seconds_ran="int",
    db_name="string",
    object_name="string",
    application_name="string",
    packagename="string",
    user_name="string",
    error_message="string",
    server_name="string",
    spid="string",
    logged_datetime="timestamp_ntz",
)

PRINCIPALS = Table(
    "landing/db_principals",
    principal_id="bigint",
    name="string",
    type="string",
    member_of="array<string>",
)
PERMISSIONS = Table(
    "landing/db_permissions",
    grantee_principal_id="bigint",
    class_desc="string",
    major_id="bigint",
    minor_id="int",
    schema_name="string",
    object_name="string",
    column_name="string",
    permission_name="string",
    state="string",
)

REGION = Table("landing/region", r_regionkey="int", r_name="string")
NATION = Table("landing/nation", n_nationkey="int", n_name="string", n_regionkey="int")
CUSTOMER = Table(
    "landing/customer",
    c_custkey="bigint",
    c_name="string",
    c_nationkey="int",
    c_acctbal="double",
    c_mktsegment="string",
)
SUPPLIER = Table(
    "landing/supplier",
    s_suppkey="bigint",
    s_name="string",
    s_nationkey="int",
    s_acctbal="double",
)
PART = Table(
    "landing/part",
    p_partkey="bigint",
    p_name="string",
    p_brand="string",
    p_type="string",
    p_size="int",
    p_retailprice="double",
)
ORDERS = Table(
    "landing/orders",
    o_orderkey="bigint",
    o_custkey="bigint",
    o_orderstatus="string",
    o_totalprice="double",
    o_orderdate="timestamp_ntz",
    o_orderpriority="string",
)
LINEITEM = Table(
    "landing/lineitem",
    l_orderkey="bigint",
    l_partkey="bigint",
    l_suppkey="bigint",
    l_linenumber="int",
    l_quantity="double",
    l_extendedprice="double",
    l_discount="double",
    l_tax="double",
    l_returnflag="string",
    l_linestatus="string",
    l_shipdate="timestamp_ntz",
)
