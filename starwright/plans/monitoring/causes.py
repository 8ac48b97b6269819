"""Log template mining that groups error messages into recurring causes.

Templates are extracted in three steps. First, regex rules mask anything that looks like a key, value or name.
Next, other variable tokens are inferred from the log itself. Finally, truncated messages are matched to complete
templates by prefix. Only the first step processes every row; the others work on distinct templates and join on
hashes to avoid pairwise comparison. A token sequence is hashed as the XOR of its (token, position) hashes,
so adding or removing a token takes constant time and the work is linear in the message length.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.control.audit import MESSAGE_LENGTH
from starwright.functions.columns import or_default
from starwright.functions.hashing import sha256
from starwright.functions.times import moment
from starwright.operators.dedup import get_latest_records
from starwright.operators.sizing import ensure_parallelism
from starwright.operators.skew import salted_join
from starwright.plans.ledger import LAST_WEEK
from starwright.plans.monitoring.errors import with_message_fields
from starwright.plans.setup import read_table
from starwright.sources.schemas import ERROR_LOG
from starwright.storage.scratch import materialize, materialize_and_measure

WILDCARD = "<*>"
NO_MESSAGE = "(no message)"

# Masking rules as (pattern, replacement) pairs, applied in order.
MASKS = (
    # Collapse whitespace and strip a leading log level.
    (r"\s+", " "),
    (r"\A ?\[?(?:TRACE|DEBUG|INFO|WARN|WARNING|ERROR|FATAL)\]?:? ", ""),
    # Quoted values, which may contain an apostrophe or lack a closing quote.
    (r"""(?<![\p{L}\p{N}])(['"]).*?(?:\1(?![\p{L}\p{N}])|\z)""", WILDCARD),
    # Numbers, keys, addresses, paths and identifiers: tokens with a digit, underscore, at sign or slash.
    (r"(?<![^ (=])(?=[^ (=]*?[\p{N}_@/\\])[^ (=]*[^ (=.,;:!?)]", WILDCARD),
    # Names: capitalised words that do not begin a sentence.
    (r"(?<=[^.!?:] )\p{Lu}\p{Ll}[\p{L}\p{M}'-]*+", WILDCARD),
    # Collapse consecutive wildcards from a multi-token value.
    (r"<\*>(?:,? <\*>)++", WILDCARD),
)

# A token is variable if at least MIN_VARIANTS templates of MIN_WORDS or more tokens differ only at its position.
MIN_WORDS = 4
MIN_VARIANTS = 3


def masked(text: Column) -> Column:
    """Normalize a message and replace anything that looks like a key, value or name with a wildcard."""
    for pattern, replacement in MASKS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def group_errors_by_cause(errors: DataFrame, new_since: datetime) -> DataFrame:
    """Return one row per error cause, with `is_new` set if it was first logged at or after `new_since`."""
    messages = with_message_fields(ensure_parallelism(errors)).withColumns(
        {
            "masked": or_default(masked(F.col("message_text")), ""),
            "is_cut": or_default(F.length("error_message") >= MESSAGE_LENGTH, False),
        }
    )
    error_stats = materialize(
        messages.groupBy("masked", "is_cut", "object_name").agg(
            F.count("*").alias("errors"),
            F.count_if(F.col("logged_datetime") >= moment(new_since)).alias(
                "recent_errors"
            ),
            F.min("logged_datetime").alias("first_seen"),
            F.max("logged_datetime").alias("last_seen"),
            F.min("etl_error_log_id").alias("example_log_id"),
        )
    )
    patterns = error_stats.groupBy("masked").agg(
        F.bool_and("is_cut").alias("is_cut"), F.sum("errors").alias("errors")
    )
    patterns, metrics = materialize_and_measure(
        _infer_templates(patterns), cut=F.count_if("is_cut")
    )
    templates = (
        _resolve_truncated_templates(patterns)
        if metrics["cut"]
        else patterns.select("masked", "template")
    )
    template = (
        F.when(F.col("template") == "", NO_MESSAGE)
        .otherwise(F.col("template"))
        .alias("template")
    )
    causes = (
        salted_join(error_stats, templates, ["masked"])
        .groupBy(template)
        .agg(
            F.sum("errors").alias("errors"),
            F.sum("recent_errors").alias("recent_errors"),
            F.count_distinct("object_name").alias("procedures"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example_log_id").alias("example_log_id"),
        )
    )
    cause_id = F.substring(sha256("template"), 1, 16).alias("cause_id")
    return causes.select(
        cause_id, "*", (F.col("first_seen") >= moment(new_since)).alias("is_new")
    )


def _word_hashes(column_name: str) -> Column:
    return F.transform(F.split(column_name, " "), lambda token, i: F.xxhash64(token, i))


def _xor_hashes(hashes: Column) -> Column:
    return F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )


def _infer_templates(patterns: DataFrame) -> DataFrame:
    """Add a `template` column: the masked text with its most variable token, if any, replaced by a wildcard."""
    hashed_df = patterns.select(
        F.xxhash64("masked").alias("form"), _word_hashes("masked").alias("words")
    )
    candidates = (
        hashed_df.filter(F.size("words") >= MIN_WORDS)
        .withColumn("whole", _xor_hashes(F.col("words")))
        .select("form", "whole", F.posexplode("words").alias("place", "word"))
        .selectExpr("form", "place", "whole ^ word AS rest")
    )
    variants = (
        candidates.groupBy("rest")
        .agg(F.count("*").alias("spellings"))
        .filter(F.col("spellings") >= MIN_VARIANTS)
    )
    most_variable_position = F.max(F.struct("spellings", "place"))["place"].alias(
        "place"
    )
    wildcard_positions = (
        salted_join(candidates, variants, ["rest"])
        .groupBy("form")
        .agg(most_variable_position)
    )
    tokens = F.transform(
        F.split("masked", " "),
        lambda x, i: F.when(i == F.col("place"), WILDCARD).otherwise(x),
    )
    joined_df = patterns.withColumn("form", F.xxhash64("masked")).join(
        wildcard_positions, "form", "left"
    )
    return joined_df.select(
        *patterns.columns, "form", F.array_join(tokens, " ").alias("template")
    )


def _resolve_truncated_templates(patterns: DataFrame) -> DataFrame:
    """Map each truncated pattern to the most frequent complete template sharing its prefix (all but its last token)."""
    complete = patterns.filter("NOT is_cut")
    hashes = _word_hashes("template")
    prefix_hash = (
        F.bit_xor("word")
        .over(Window.partitionBy("form").orderBy("place"))
        .alias("beginning")
    )
    prefixes = complete.select("*", F.posexplode(hashes).alias("place", "word")).select(
        prefix_hash, "errors", "form"
    )
    truncated = patterns.filter("is_cut").withColumn(
        "beginning", _xor_hashes(hashes).bitwiseXOR(F.element_at(hashes, -1))
    )
    most_frequent = get_latest_records(prefixes, ["beginning"], ["errors", "form"])
    lookup = most_frequent.join(complete, "form").selectExpr(
        "beginning", "template AS whole"
    )
    resolved = salted_join(truncated, lookup, ["beginning"], "left").select(
        "masked", F.coalesce("whole", "template")
    )
    return complete.select("masked", "template").union(resolved)


def error_cause_groups(
    spark: SparkSession, data_dir: str, new_since: datetime = LAST_WEEK
) -> DataFrame:
    """Group errors whose messages differ only in keys, values and names into causes, and flag new causes."""
    return group_errors_by_cause(read_table(spark, data_dir, ERROR_LOG), new_since)
