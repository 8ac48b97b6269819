"""Reports on the error log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.columns import or_default
from starwright.functions.times import day_of
from starwright.operators.keys import UNKNOWN_TEXT
from starwright.plans.setup import read_table
from starwright.sources.schemas import ERROR_LOG

# Error message format used by loads: four labelled numbers, the procedure name and the message text.
NUMBER_LABELS = {
    "error_number": "Error",
    "severity": "Severity",
    "error_state": "State",
    "error_line": "Line",
}
NUMBERS_PATTERN = "".join(
    f"{label}: -?[0-9]{{1,9}} " for label in NUMBER_LABELS.values()
)
TEXT_LABEL = " MSG: "
MESSAGE_PATTERN = rf"(?s)\A{NUMBERS_PATTERN}Procedure: .*?{TEXT_LABEL}"

BASELINE_DAYS = 7


def with_message_fields(errors: DataFrame) -> DataFrame:
    """Parse `error_message` into typed columns.

    If a message does not match the format, `parsed` is false and `message_text` holds the full message.
    """
    message = F.col("error_message")
    tokens = F.col("_words")
    # Tokens alternate between labels and values; the last token holds the remainder of the message.
    remainder_index = 2 * len(NUMBER_LABELS) + 1
    remainder = F.split(tokens[remainder_index], TEXT_LABEL, 2)
    fields = {
        "parsed": tokens.isNotNull(),
        **{
            name: F.nullif(tokens[2 * i + 1].cast("int"), F.lit(-1))
            for i, name in enumerate(NUMBER_LABELS)
        },
        "procedure_name": remainder[0],
        "message_text": F.coalesce(remainder[1], message),
    }
    tokenized = errors.withColumn(
        "_words",
        F.when(
            message.rlike(MESSAGE_PATTERN), F.split(message, " ", remainder_index + 1)
        ),
    )
    return tokenized.withColumns(fields).drop("_words")


def error_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged message into error number, severity, state, line, procedure and text."""
    messages = read_table(spark, data_dir, ERROR_LOG).select(
        "etl_error_log_id", "error_message"
    )
    return with_message_fields(messages).drop("error_message")


def error_spikes(
    spark: SparkSession, data_dir: str, min_errors: int = 5, factor: int = 3
) -> DataFrame:
    """Count daily errors per procedure and flag spikes.

    A spike is a day with at least `min_errors` errors and more than `factor` times the prior week's daily mean.
    """
    daily_counts = (
        read_table(spark, data_dir, ERROR_LOG)
        .fillna({"object_name": UNKNOWN_TEXT})
        .groupBy("object_name", day_of("logged_datetime").alias("log_date"))
        .agg(F.count("*").alias("errors"))
    )
    # Each window partition has at most one row per day, so it stays small.
    baseline_window = (
        Window.partitionBy("object_name")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    error_count = F.col("errors")
    with_baseline = daily_counts.withColumn(
        "prior_errors", or_default(F.sum(error_count).over(baseline_window), 0)
    )
    is_spike = (error_count >= min_errors) & (
        error_count * BASELINE_DAYS > F.col("prior_errors") * factor
    )
    return with_baseline.withColumn("is_spike", is_spike)
