"""An interpretable quality classifier: a small set of weighted rules over document-level text statistics.

Both statistics and rules are column expressions, so scoring is a scan with no Python UDFs, and Spark prunes the
statistics that no rule references. The input is shuffled only if it is small and has too few files to use every core.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import (
    ColumnOrName,
    with_column_no_pushdown,
    or_default,
)
from starwright.llm.columns import WORD_PATTERN, pack, unpack
from starwright.llm.examples import (
    get_consistent_labels,
    sample_by_key_hash,
    get_distinct_keys,
    with_texts,
)
from starwright.llm.rules import RuleEnsemble, fit_rules
from starwright.operators.sizing import ensure_scan_parallelism

# Distinct words are counted per window of this size, since any long text repeats most of its words.
WINDOW_WORDS = 100
# N-grams of this length rarely repeat by chance, regardless of text length.
NGRAM_WORDS = 8


def train_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label: ColumnOrName = "quality",
    key: str = "doc_id",
    text: ColumnOrName = "text",
    max_examples: int = 20_000,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 3e-4,
) -> RuleEnsemble:
    """Train a rule ensemble on at most `max_examples` labelled documents. A higher `penalty` yields fewer rules.

    Only the statistics of those documents are collected to the driver. Null keys, null labels and keys with
    conflicting labels are ignored, and duplicate keys count once. With no training examples, every text scores 0.5.
    """
    labelled_df = get_consistent_labels(labels_df, label, key).join(
        get_distinct_keys(docs_df, key), "key", "semi"
    )
    examples_df = with_texts(
        sample_by_key_hash(labelled_df, max_examples), docs_df, key, text
    )
    table = with_statistics(examples_df).drop("text").toArrow().sort_by("key")
    features = {
        name: table[name].to_numpy()
        for name in table.column_names
        if name not in examples_df.columns
    }
    return fit_rules(features, table["label"].to_numpy(), trees, depth, penalty)


def score_quality(
    docs_df: DataFrame, model: RuleEnsemble, text: ColumnOrName = "text"
) -> DataFrame:
    """Add `quality_score`, the probability of label 1, to every row, including duplicates.

    Null text is scored as an empty string, whose statistics are all 0. Empty input produces an empty result.
    """
    features_df = with_statistics(
        pack(ensure_scan_parallelism(docs_df), text=or_default(text, ""))
    )
    return unpack(
        with_column_no_pushdown(features_df, "score", model.probability()),
        quality_score="score",
    )


def with_statistics(df: DataFrame) -> DataFrame:
    """Add the language-agnostic text statistics used as rule features. The `text` column must be non-null."""
    tokenized_df = df.withColumns(
        {
            "word_list": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "line_list": F.array_remove(F.split("text", "\n"), ""),
            "marks": F.regexp_replace("text", r"[\p{L}\s\p{M}]+", ""),
            "length": F.length("text"),
        }
    )
    words = F.col("word_list")
    lines = F.col("line_list")
    length = F.col("length")
    word_count = F.size(words)
    line_count = F.size(lines)
    statistics = {
        "words": word_count,
        "word_length": _safe_ratio(length, word_count),
        "line_length": _safe_ratio(word_count, line_count),
        "distinct_words": _safe_ratio(_count_distinct_by_window(words), word_count),
        "doubled_words": _safe_ratio(
            F.size(F.filter(words, lambda word, i: word == F.get(words, i + 1))),
            word_count,
        ),
        "distinct_lines": _safe_ratio(F.size(F.array_distinct(lines)), line_count),
        "finished_lines": _safe_ratio(
            F.size(F.filter(lines, _has_terminal_punctuation)), line_count
        ),
        "capitals": _safe_ratio(_count_characters(r"\p{Lu}", "text"), length),
        "non_letters": _safe_ratio(F.length("marks"), length),
        "digits": _safe_ratio(_count_characters(r"\p{N}", "marks"), length),
        "symbols_per_word": _safe_ratio(
            _count_characters(r"\p{S}#%&*@\\_", "marks"), word_count
        ),
        "stops_per_word": _safe_ratio(_count_characters(".。", "marks"), word_count),
        "commas_per_word": _safe_ratio(
            _count_characters(",;，、", "marks"), word_count
        ),
        "exclamations_per_word": _safe_ratio(
            _count_characters("!?！？", "marks"), word_count
        ),
        "repeated_phrases": _repeated_ngram_ratio(words),
    }
    return tokenized_df.select(
        *df.columns,
        *(value.cast("double").alias(name) for name, value in statistics.items()),
    )


def _count_distinct_by_window(words: Column) -> Column:
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(WINDOW_WORDS)
    )
    return F.aggregate(
        window_starts,
        F.lit(0),
        lambda acc, start: acc
        + F.size(F.array_distinct(F.slice(words, start, WINDOW_WORDS))),
    )


def _repeated_ngram_ratio(words: Column) -> Column:
    """Return the fraction of n-grams of `NGRAM_WORDS` words that duplicate an earlier n-gram in the text."""
    ngram_count = F.size(words) - NGRAM_WORDS + 1
    ngram_hashes = F.transform(
        F.sequence(F.lit(1), ngram_count),
        lambda start: F.xxhash64(F.slice(words, start, NGRAM_WORDS)),
    )
    return F.when(
        ngram_count > 0, 1 - F.size(F.array_distinct(ngram_hashes)) / ngram_count
    ).otherwise(0)


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(line, F.lit(3)).rlike(r"""[.!?。！？]["')”»]?\s*$""")


def _count_characters(char_class: str, text: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))
