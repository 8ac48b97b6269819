"""Corpus pipeline from raw documents to token ids: quality and toxicity filters, deduplication, mixing and encoding.

Each stage takes `(spark, docs, data_dir)`. Its output is materialized as Parquet and passed to the next as `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.bpe import encode_texts
from starwright.llm.columns import word_count
from starwright.llm.mixing import mix_sources, repeat_rows
from starwright.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    THRESHOLD,
    load_corpus_vocabulary,
    with_quality,
    with_toxicity,
)
from starwright.llm.simhash import drop_near_duplicates
from starwright.llm.tables import DOCUMENTS
from starwright.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Null text is scored as empty, and duplicates score the same."""
    return DOCUMENTS.conform(
        with_quality(docs, data_dir).filter(F.col("quality_score") >= THRESHOLD)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic. Documents with null or empty text are always kept."""
    return DOCUMENTS.conform(
        with_toxicity(docs, data_dir).filter(F.col("toxicity_score") < THRESHOLD)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, the one with the lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(
        DOCUMENTS.conform(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each with the same id. Null counts as its own source."""
    mixed_df = mix_sources(
        DOCUMENTS.conform(docs), word_count("text"), SOURCE_WEIGHTS, {"mix": 1.0}
    )
    return DOCUMENTS.conform(repeat_rows(mixed_df, "mix.copies"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the token ids and token count for each row. Null or empty text produces no tokens."""
    encoded_df = encode_texts(docs, load_corpus_vocabulary(spark))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Extra columns are dropped, and empty input produces empty output."""
    docs = DOCUMENTS.read(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
