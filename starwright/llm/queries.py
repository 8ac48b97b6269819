"""Queries that apply the operators to full corpus tables using the corpus build settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import or_default
from starwright.llm.bpe import Vocabulary, decode_tokens, encode_texts
from starwright.llm.columns import encode_utf8, word_count
from starwright.llm.exact_search import exact_top_k
from starwright.llm.examples import get_consistent_labels, get_distinct_keys
from starwright.llm.mixing import mix_sources
from starwright.llm.posting_lists import approximate_top_k, build_index, tune_ratio
from starwright.llm.quality import score_quality, train_quality_rules
from starwright.llm.sharding import assign_shards
from starwright.llm.simhash import find_near_duplicate_groups
from starwright.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from starwright.llm.templates import extract_main_text
from starwright.llm.toxicity import score_toxicity, train_toxicity
from starwright.llm.vectors import is_finite
from starwright.llm.warc import key_from_record_id, read_warc, write_warc
from starwright.storage.filesystem import Location
from starwright.storage.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
# Minimum score at which a classifier predicts label 1.
THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SHARDS = 40
# Per-document storage overhead in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 16


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the site template and other boilerplate."""
    pages_df = extract_main_text(PAGES.read(spark, data_dir))
    return pages_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "template_blocks",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, upsampling each source at most 3x."""
    sizes_df = materialize(
        DOCUMENTS.read(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mixed_df = mix_sources(sizes_df, "size", SOURCE_WEIGHTS, {"mix": 1.0})
    sampled_words = F.col("size") * F.col("mix.copies")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "mix.target",
        sampled_words.alias("taken"),
        "source",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back and list the records."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(PAGES.read(spark, data_dir), archive_dir)
    Location(spark, archive_dir).remove_at_exit()
    # Revisit records only declare their payload's size and digest; for responses, compute both from the payload.
    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].cast("bigint")
    return read_warc(spark, archive_dir).select(
        key_from_record_id("record_id").cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, F.col("payload_digest"))
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        key_from_record_id("refers_to").cast("bigint").alias("refers_to"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token IDs and decoded text."""
    vocabulary = load_corpus_vocabulary(spark, tokenizer_dir)
    decoded_df = decode_tokens(
        encode_texts(DOCUMENTS.read(spark, data_dir), vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    scored_df = with_toxicity(DOCUMENTS.read(spark, data_dir), data_dir)
    return _select_predictions(scored_df, "toxicity_score", _is_toxicity_holdout())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest document ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 matches for every 100th vector, scored in fixed point with 10 fractional bits."""
    vectors_df = EMBEDDINGS.read(spark, data_dir).filter(is_finite("embedding"))
    fixed_point_df = vectors_df.withColumn(
        "embedding", F.transform("embedding", lambda value: F.floor(1024 * value))
    )
    return exact_top_k(fixed_point_df.filter("vec_id % 100 = 0"), fixed_point_df, 10)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector, with recall measured on a query sample."""
    vectors_df = EMBEDDINGS.read(spark, data_dir)
    k = 20
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    ratio, recall = tune_ratio(index, queries_df, k)
    return approximate_top_k(index, queries_df, k, ratio).withColumn(
        "sample_recall", F.lit(recall)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts that can be pruned by source, language and size.

    Within each grid cell of those dimensions, identical texts are adjacent to improve compression.
    """
    metadata_df = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        (F.length(encode_utf8("text")).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        materialize(metadata_df),
        ["source", "lang", "size"],
        SHARDS,
        ["text_crc32", "doc_id"],
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    scored_df = with_quality(DOCUMENTS.read(spark, data_dir), data_dir)
    return _select_predictions(scored_df, "quality_score", _is_quality_holdout())


def with_quality(docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Add `quality_score` using a model fitted on the corpus training labels for these documents."""
    labels_df = LABELS.read(docs_df.sparkSession, data_dir).filter(
        ~_is_quality_holdout()
    )
    return score_quality(docs_df, train_quality_rules(docs_df, labels_df))


def with_toxicity(docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Add `toxicity_score`, deriving the positive examples and class prior from these documents' training labels."""
    labels_df = LABELS.read(docs_df.sparkSession, data_dir).filter(
        ~_is_toxicity_holdout()
    )
    labelled_df = get_consistent_labels(labels_df, "toxic", "doc_id").join(
        get_distinct_keys(docs_df, "doc_id"), "key", "semi"
    )
    labelled_df, metrics = materialize_and_measure(labelled_df, prior=F.avg("label"))
    positives_df = labelled_df.filter("label = 1").select(F.col("key").alias("doc_id"))
    return score_toxicity(
        docs_df, train_toxicity(docs_df, positives_df, metrics["prior"] or 0.0)
    )


def load_corpus_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the multilingual vocabulary from a local directory, defaulting to the TOKENIZER_DIR environment variable."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Vocabulary.read(spark, f"file:{path.absolute()}")


def _is_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    return or_default(F.crc32(F.col("doc_id").cast("string")) % of == fold, False)


def _select_predictions(
    scored_df: DataFrame, score_col: str, is_holdout: Column
) -> DataFrame:
    predicted = (F.col(score_col) >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col(score_col).alias("score"),
        predicted,
    )
