"""Detect accounts whose recent runs deviate from their baseline, which may indicate stolen credentials."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import or_default, named_struct
from starwright.functions.times import hour_start, moment
from starwright.operators.effects import exact_sum
from starwright.operators.ordered import with_window_measures, position
from starwright.operators.skew import salted_join
from starwright.plans.ledger import LAST_WEEK
from starwright.plans.monitoring.runs import WORKER_KEY, read_runs, rows_written
from starwright.storage.scratch import materialize

FEATURES = ("hours", "servers", "procedures", "volumes", "errors")
HOURS_PER_BAND = 3

# Smooth each account's baseline with this many pseudo-runs that follow the global distribution.
PRIOR_WEIGHT_RUNS = 5
# Flag an account if any feature deviates by at least this many standard deviations.
ANOMALY_SCORE_THRESHOLD = 4.0


def _feature_columns() -> dict[str, Column]:
    band_start = F.hour("start_time") - F.hour("start_time") % HOURS_PER_BAND
    magnitude = F.concat(
        F.lit("1e"), F.floor(F.log10(rows_written())).cast("string"), F.lit(" rows")
    )
    values = (
        F.format_string("%02d:00-%02d:00", band_start, band_start + HOURS_PER_BAND),
        F.col("machinename"),
        F.col("sproc_name"),
        or_default(magnitude, "no rows"),
        F.when(F.col("failed"), "failed").otherwise("no error"),
    )
    return dict(zip(FEATURES, values, strict=True))


def score_activity_anomalies(runs: DataFrame, recent_from: datetime) -> DataFrame:
    """Return one row per account active since `recent_from`, ranked by anomaly score.

    For each feature, a likelihood-ratio test scores the values that occur more often than in the account's
    baseline. Scores are in standard deviations so that high- and low-activity accounts are comparable, and the
    total is the sum of the five feature scores. Reduced activity does not indicate misuse, so a load that stops
    running is not flagged. Accounts with no history are compared with the global baseline. Runs with identical
    features within one clock hour are deduplicated.
    """
    feature_scores = _score_features(_count_feature_values(runs, recent_from))
    score = F.col("score")
    account_scores = feature_scores.groupBy("userid").agg(
        F.max("earlier_total").alias("earlier_activity"),
        F.max("recent_total").alias("recent_activity"),
        exact_sum(score).alias("score"),
        *(
            F.max(F.when(F.col("trait") == feature, score)).alias(f"{feature}_score")
            for feature in FEATURES
        ),
        F.max(F.struct(score, "trait", "oddest")).alias("top"),
    )
    annotated = account_scores.withColumns(
        {
            "flagged": F.col("top.score") >= ANOMALY_SCORE_THRESHOLD,
            "main_trait": F.when(F.col("top.score") > 0, F.col("top.trait")),
            "unusual_value": F.when(F.col("top.score") > 0, F.col("top.oddest")),
            "recent_from": moment(recent_from),
            "_descending": -score,
        }
    )
    unranked = materialize(annotated.drop("top"))
    ranked = with_window_measures(
        unranked, ["recent_from"], ["_descending", "userid"], {"rank": position()}
    )
    return ranked.select(
        "rank",
        *(name for name in ranked.columns if name not in ("rank", "_descending")),
    )


def _count_feature_values(runs: DataFrame, recent_from: datetime) -> DataFrame:
    """Count each feature value per account in the baseline (`earlier`) and `recent` periods."""
    is_recent = (F.col("start_time") >= moment(recent_from)).alias("is_recent")
    feature_cols = (value.alias(name) for name, value in _feature_columns().items())
    activity = runs.select("userid", is_recent, hour_start("start_time"), *feature_cols)
    unpivoted = activity.distinct().unpivot(
        ["userid", "is_recent"], FEATURES, "trait", "value"
    )
    counts = (
        F.count_if(~F.col("is_recent")).alias("earlier"),
        F.count_if("is_recent").alias("recent"),
    )
    return materialize(unpivoted.groupBy("userid", "trait", "value").agg(*counts))


def _score_features(counts: DataFrame) -> DataFrame:
    """Return the anomaly `score` and its top contributing value for each account and feature."""
    # Every run has exactly one value per feature, so any single feature gives the totals.
    single_feature = counts.filter(F.col("trait") == FEATURES[0])
    global_baseline_total, global_recent_total = (
        single_feature.agg(F.sum("earlier"), F.sum("recent")).fillna(0).first()
    )
    totals = single_feature.groupBy("userid").agg(
        *(F.sum(name).alias(f"{name}_total") for name in ("earlier", "recent"))
    )
    global_share = (F.sum("earlier") + 0.5) / (global_baseline_total + 0.5)
    priors = counts.groupBy("trait", "value").agg(global_share.alias("common_share"))
    enriched = salted_join(counts, totals.filter(F.col("recent_total") > 0), ["userid"])
    enriched = salted_join(enriched, priors, ["trait", "value"], probe=counts)

    smoothed_total = F.col("earlier_total") + PRIOR_WEIGHT_RUNS
    expected_total = (
        F.col("earlier_total") * global_recent_total / max(global_baseline_total, 1)
    )
    expected_share = (
        F.col("earlier") + PRIOR_WEIGHT_RUNS * F.col("common_share")
    ) / smoothed_total
    observed = F.col("recent")
    expected = F.greatest("recent_total", expected_total) * expected_share
    deviance = F.when(
        observed > expected,
        2 * (observed * F.log(observed / expected) - observed + expected),
    ).otherwise(0.0)
    test_stats = enriched.groupBy(
        "userid", "trait", "earlier_total", "recent_total"
    ).agg(
        exact_sum(deviance).alias("statistic"),
        F.greatest(F.count("*") - 1, F.lit(1)).alias("freedom"),
        F.max(named_struct(surprise=deviance, value="value"))["value"].alias("oddest"),
    )
    # The baseline is itself an estimate, so correct for the extra variance. The cube root makes the statistic
    # approximately normal (Wilson and Hilferty, 1931).
    ratio = (
        F.col("statistic")
        / (1 + F.col("recent_total") / smoothed_total)
        / F.col("freedom")
    )
    variance = 2 / (9 * F.col("freedom"))
    z_score = (F.cbrt(ratio) - 1 + variance) / F.sqrt(variance)
    return test_stats.withColumn("score", F.round(F.greatest(z_score, F.lit(0.0)), 3))


def account_activity_anomalies(
    spark: SparkSession, data_dir: str, recent_from: datetime = LAST_WEEK
) -> DataFrame:
    """Rank accounts by deviation from their baseline hours, servers, procedures, volumes and errors."""
    runs = read_runs(
        spark,
        data_dir,
        "userid",
        *WORKER_KEY,
        "start_time",
        "insert_count",
        "update_count",
    )
    return score_activity_anomalies(runs, recent_from)
