"""Temporary config overrides and shuffle metrics for the shared SparkSession."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starwright.operators.sizing import SMALL_INPUT_SETTING
from starwright.operators.skew import SPLIT_ROWS_SETTING

# Force small inputs through the large-table code paths: broadcast joins are disabled and hot keys are split.
LARGE_INPUT_SETTINGS = {
    SPLIT_ROWS_SETTING: "2",
    SMALL_INPUT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within the block, then reset them to their defaults (not their previous values)."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_bytes += [
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]
