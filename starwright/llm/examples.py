"""Deterministic, size-limited sampling of training examples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column, or_default


def get_consistent_labels(
    labels: DataFrame, label: ColumnOrName, key: str
) -> DataFrame:
    """Return one `label` (0 or 1) per `key`, dropping other values, null keys and keys with conflicting labels."""
    normalized = labels.select(
        F.col(key).alias("key"), as_column(label).cast("int").alias("label")
    )
    labels_by_key = normalized.filter("key IS NOT NULL AND label IN (0, 1)").groupBy(
        "key"
    )
    return labels_by_key.agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    ).dropna()


def get_distinct_keys(docs: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key`."""
    return docs.select(F.col(key).alias("key")).dropna().distinct()


def sample_by_key_hash(candidates: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows by hashing `key`, so the result is independent of partitioning."""
    # Pre-filter with a loose threshold; otherwise every task would send its own top `limit` rows to the final task.
    fraction = (1.2 * limit + 100) / max(candidates.count(), 1)
    key_hash = F.xxhash64("key")
    return (
        candidates.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, "key")
        .limit(limit)
    )


def with_texts(
    sample: DataFrame, docs: DataFrame, key: str, text: ColumnOrName
) -> DataFrame:
    """Join `text` onto the output of `sample_by_key_hash`.

    The sample limit bounds the broadcast size, and only sampled texts are shuffled. Duplicate keys keep their
    minimum text, and null text is treated as an empty string.
    """
    texts = docs.select(F.col(key).alias("key"), or_default(text, "").alias("text"))
    return (
        texts.join(F.broadcast(sample), "key")
        .groupBy(*sample.columns)
        .agg(F.min("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
