"""Held-out accuracy and edge case tests for the quality and toxicity classifiers. Low-quality text and insults are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starwright.llm.examples import sigmoid
from starwright.llm.quality import score_quality, train_quality_rules
from starwright.llm.queries import quality_scores, toxicity_scores
from starwright.llm.rules import fit_rules
from starwright.llm.tables import DOCUMENTS, LABELS
from starwright.llm.terms import split_into_windows, drop_overlapping_terms
from starwright.llm.toxicity import (
    Features,
    minimise_risk,
    score_toxicity,
    train_toxicity,
)
from tests.llm.samples import (
    assert_columns_preserved,
    create_stored_df,
    generate_low_quality_text,
    generate_labelled_texts,
    generate_prose,
    with_clashing_columns,
)
from tests.support.frames import (
    get_physical_plan,
    count_shuffles,
    collect_sorted_tuples,
)
from tests.support.tables import write_input_tables

DDL = "doc_id long, text string, quality int, toxic int"
EDGE_CASE_EXAMPLES = [
    (None, "no key", 0, 1),
    (-1, None, None, None),
    (-2, "both ways", 0, 0),
    (-2, "both ways", 1, 0),
]


@pytest.fixture(scope="module")
def training(spark):
    return with_clashing_columns(
        create_stored_df(spark, generate_labelled_texts(900) + EDGE_CASE_EXAMPLES, DDL),
        "key",
        "label",
        "words",
    )


@pytest.fixture(scope="module")
def unseen(spark):
    return create_stored_df(spark, generate_labelled_texts(500, seed=1), DDL)


@pytest.fixture(scope="module")
def rules(training):
    return train_quality_rules(training, training, max_examples=600)


@pytest.fixture(scope="module")
def toxicity(training):
    """Train a toxicity model with a third of the toxic texts labelled positive and the rest left unlabelled."""
    return train_toxicity(
        training,
        training.filter("toxic = 1 AND coalesce(doc_id, 0) % 3 = 0"),
        prior=1 / 7,
    )


def test_lasso_learns_conjunction_and_compiles_to_spark_expression(spark):
    features = dict(
        zip("abcd", np.random.default_rng(0).random((4, 3000)), strict=True)
    )
    labels = ((features["a"] > 0.6) & (features["b"] <= 0.3)).astype(int)
    model = fit_rules(features, labels, trees=40, depth=3, penalty=0.005)
    assert len(model.weights) <= 8
    top_rule = max(model.weights, key=model.weights.get)
    assert {(condition.statistic, condition.above) for condition in top_rule} == {
        ("a", True),
        ("b", False),
    }
    quadrant_points = [(a, b, 0.5, 0.5) for a in (0.2, 0.9) for b in (0.1, 0.8)]
    points_df = create_stored_df(
        spark, quadrant_points, "a double, b double, c double, d double"
    )
    assert [
        round(score)
        for *_, score in collect_sorted_tuples(points_df, "a", "b", model.probability())
    ] == [0, 0, 1, 0]


def test_quality_rules_generalise_and_score_without_shuffles_or_udfs(unseen, rules):
    scored_df = score_quality(unseen, rules)
    assert scored_df.filter("int(quality_score >= 0.3) != quality").count() <= 2
    plan = get_physical_plan(scored_df.filter("quality_score > 0.3"))
    assert (count_shuffles(scored_df), "Python" in plan) == (0, False)
    assert plan.count("regexp_extract_all") <= 1


def test_quality_rules_detect_long_passage_repeated_on_one_line(spark):
    def generate_text(rng, is_high_quality):
        # Synthetic low-quality texts repeat one passage of over 100 words to match the length of the high-quality texts.
        passages = [
            generate_prose(rng, 30).replace("\n", " ") for _ in range(rng.randint(2, 8))
        ]
        return " ".join(passages if is_high_quality else passages[:1] * len(passages))

    docs_df = create_stored_df(
        spark,
        [(n, generate_text(random.Random(n), n % 2), n % 2, 0) for n in range(300)],
        DDL,
    )
    model = train_quality_rules(docs_df, docs_df.filter("doc_id < 200"))
    scored_df = score_quality(docs_df.filter("doc_id >= 200"), model)
    assert scored_df.filter("int(quality_score >= 0.3) != quality").count() == 0


def test_toxicity_model_learns_without_negative_labels(unseen, toxicity):
    assert (
        score_toxicity(unseen, toxicity)
        .filter("int(toxicity_score >= 0.3) != toxic")
        .count()
        <= 5
    )


def test_each_word_matches_at_most_one_term():
    terms = ["grumf*", "grumfta", "gru*", "grumf", "zöxel", "zöx*", "zöxan", "ta"]
    assert list(drop_overlapping_terms(terms)) == [
        "grumf*",
        "grumf",
        "zöxel",
        "zöxan",
        "ta",
    ]


def test_benign_word_sharing_prefix_with_insult_is_not_flagged(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_prose(rng, 8) + " blorgish" * 3 * (n % 5 == 0), 1, int(n % 5 == 0))
        for n in range(300)
    ]
    docs_df = create_stored_df(spark, rows, DDL)
    model = train_toxicity(
        docs_df, docs_df.filter("toxic = 1 AND doc_id < 200"), prior=0.2
    )
    texts = [
        (word, generate_prose(rng, 8) + f" {word}" * 3)
        for word in ("blorgish", "blorgist")
    ]
    scored_df = score_toxicity(
        create_stored_df(spark, texts, "word string, text string"), model
    )
    predictions = collect_sorted_tuples(
        scored_df, "word", F.col("toxicity_score") >= 0.3
    )
    assert predictions == [("blorgish", True), ("blorgist", False)]


def test_overlapping_terms_do_not_count_towards_max_terms(spark):
    # The variants and stems of the first synthetic insult all rank above the two rarer insults.
    common_variants = " ".join(f"grumf{letter}arianish" for letter in "abcdefgh")
    insults = [
        common_variants,
        common_variants,
        common_variants,
        "blorgishness",
        "zöxelwartig",
        *[""] * 15,
    ]
    rng = random.Random(5)
    rows = [
        (n, generate_prose(rng, 8) + f" {insults[n % 20]}" * 3, 1, int(n % 20 < 5))
        for n in range(600)
    ]
    docs_df = create_stored_df(spark, rows, DDL)
    model = train_toxicity(
        docs_df, docs_df.filter("toxic = 1"), prior=0.25, max_terms=3
    )
    assert sorted(model.lexicon.to_pylist()) == [
        "blorgishness",
        "grumf*",
        "zöxelwartig",
    ]
    assert (
        score_toxicity(docs_df, model)
        .filter("int(toxicity_score >= 0.3) != toxic")
        .count()
        == 0
    )


def test_training_clamps_estimated_risk_at_zero_when_model_can_overfit():
    # Each of the 20 positive examples has a unique feature, and the 200 unlabelled examples share another.
    features = Features(np.arange(220), np.minimum(np.arange(220), 20), np.ones(220))
    positive_loss_weights = np.r_[np.full(20, 0.3 / 20), np.zeros(200)]
    negative_loss_weights = (
        np.r_[np.zeros(20), np.full(200, 1 / 200)] - positive_loss_weights
    )
    weights, intercept = minimise_risk(
        features, positive_loss_weights, negative_loss_weights, np.ones(21), penalty=0
    )
    assert negative_loss_weights @ sigmoid(features.times(weights) + intercept) > -0.05


def test_score_quality_handles_edge_cases(spark, rules):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "",
        generate_prose(rng, 40_000),
        generate_prose(rng, 20) + generate_low_quality_text(rng, 20_000),
    ]
    docs_df = with_clashing_columns(
        create_stored_df(spark, list(enumerate(texts)), "n int, text string"),
        "words",
        "quality_score",
    )
    null_score, empty_score, duplicate_score, prose_score, corrupted_score = (
        score
        for _, score in collect_sorted_tuples(
            score_quality(docs_df, rules), "n", "quality_score"
        )
    )
    assert 0 <= null_score == empty_score == duplicate_score <= 1
    assert corrupted_score < 0.3 < prose_score
    assert_columns_preserved(score_quality(docs_df, rules), "words")
    assert score_quality(docs_df.limit(0), rules).collect() == []


def test_score_toxicity_handles_edge_cases(spark, toxicity):
    long_text = generate_prose(random.Random(3), 60_000)
    texts = [None, "", "", "?!", long_text, long_text + " (GRUMFIK), Zöxus!" * 4]
    docs_df = with_clashing_columns(
        create_stored_df(spark, list(enumerate(texts)), "n int, text string"),
        "toxicity_score",
    )
    *blank_scores, clean_score, toxic_score = (
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(docs_df, toxicity), "n", "toxicity_score"
        )
    )
    assert blank_scores == [0] * 4
    assert clean_score < 0.3 < toxic_score <= 1
    assert_columns_preserved(score_toxicity(docs_df, toxicity))
    assert score_toxicity(docs_df.limit(0), toxicity).collect() == []


def test_windows_overlap_and_respect_word_boundaries():
    words = [f"wo\u0308rd{n}" for n in range(500)]
    text_indices, windows = split_into_windows(
        pa.array(["", "short", ",".join(words)]), 200
    )
    empty_window, short_window, *long_text_windows = windows.to_pylist()
    assert (empty_window, short_window, text_indices.tolist()) == (
        "",
        "short",
        [0, 1] + [2] * len(long_text_windows),
    )
    assert max(map(len, long_text_windows)) < 210
    assert {
        pair
        for window in long_text_windows
        for pair in pairwise(window.strip(",").split(","))
    } == set(pairwise(words))


def test_long_text_toxicity_depends_on_term_density_not_incidental_matches(
    spark, large_sample_dir
):
    docs_df = DOCUMENTS.read(spark, large_sample_dir)
    labels_df = LABELS.read(spark, large_sample_dir)
    model = train_toxicity(
        docs_df,
        labels_df.filter("toxic = 1"),
        prior=labels_df.agg(F.avg("toxic")).first()[0],
    )
    labelled_rows = collect_sorted_tuples(
        docs_df.join(labels_df, "doc_id").filter("quality = 1"),
        "doc_id",
        "lang",
        "toxic",
        "text",
    )
    rows = []
    for language in ("de", "fr"):
        clean_texts, toxic_texts = (
            [
                text
                for _, *lang_and_label, text in labelled_rows
                if lang_and_label == [language, toxic]
            ]
            for toxic in (0, 1)
        )
        clean_text = "\n\n".join(clean_texts * 10)
        toxic_text = max(toxic_texts, key=len)
        for length in (300_000, 1_000_000, 5_000_000):
            rows.append((language, length, 0, clean_text[:length]))
            rows.append(
                (
                    language,
                    length,
                    1,
                    f"{clean_text[: length // 2]} {toxic_text} {clean_text[length // 2 : length]}",
                )
            )
    scored_df = score_toxicity(
        create_stored_df(
            spark, rows, "lang string, length int, toxic int, text string"
        ),
        model,
    )
    assert (
        collect_sorted_tuples(
            scored_df.filter("int(toxicity_score >= 0.3) != toxic"),
            "lang",
            "length",
            "toxic",
        )
        == []
    )


def test_models_trained_without_labels_reject_no_documents(training, unseen):
    for docs_df in (training, training.limit(0)):
        scored_df = score_quality(
            unseen, train_quality_rules(docs_df, training.limit(0))
        )
        scored_df = score_toxicity(
            scored_df, train_toxicity(docs_df, training.limit(0), prior=0.1)
        )
        assert set(
            collect_sorted_tuples(scored_df, "quality_score", "toxicity_score")
        ) == {(0.5, 0.0)}


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.98)],
)
def test_held_out_accuracy_on_sample_data(spark, large_sample_dir, query, label, least):
    held_out_df = (
        query(spark, large_sample_dir)
        .filter("held_out")
        .join(LABELS.read(spark, large_sample_dir), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        >= least
    )


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query):
    rows = [
        dict(zip(("doc_id", "text", "quality", "toxic"), row, strict=True))
        for row in generate_labelled_texts(300)
    ]
    baseline_scores = collect_sorted_tuples(
        query(
            spark,
            write_input_tables(tmp_path / "honest", {DOCUMENTS: rows, LABELS: rows}),
        )
    )
    flipped_labels = [
        (
            row | {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
            if held_out
            else row
        )
        for row, (_, held_out, *_) in zip(rows, baseline_scores, strict=True)
    ]
    assert (
        collect_sorted_tuples(
            query(
                spark,
                write_input_tables(
                    tmp_path / "flipped", {DOCUMENTS: rows, LABELS: flipped_labels}
                ),
            )
        )
        == baseline_scores
    )
