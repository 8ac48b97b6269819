"""A toxicity classifier trained by positive-unlabelled (PU) learning, which needs no documents labelled as clean.

Unlabelled text is a mixture with a known toxic fraction, the class prior. Its loss when treated as clean, minus the
prior times the same loss on confirmed toxic documents, estimates the loss on truly clean text. Overfitting the
confirmed documents drives that estimate below zero, and training corrects for this whenever it happens (Kiryo, Niu,
du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, or_default
from starwright.llm.examples import (
    sample_by_key_hash,
    get_distinct_keys,
    sigmoid,
    with_texts,
)
from starwright.llm.tasks import (
    to_list_array,
    apply_arrow_udf,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
)
from starwright.llm.terms import (
    STEM_LENGTHS,
    count_terms,
    split_into_windows,
    drop_overlapping_terms,
)
from starwright.operators.sizing import ensure_scan_parallelism
from starwright.storage.scratch import materialize_and_measure, scratch_scope

# Beyond this length in characters, a text increasingly matches toxic stems by chance.
TYPICAL_LENGTH = 2_000
# Longer texts are scored per window, so chance matches do not accumulate and extra padding cannot dilute abuse further.
WINDOW_LENGTH = 20_000

# Term selection thresholds: document frequency in confirmed texts, lift over the expected frequency, and G statistic.
LEAST_TEXTS = 3
LEAST_LIFT = 1.5
LEAST_EVIDENCE = 8.0
# A term with this G statistic gets half the learning rate and twice the L1 penalty.
HALF_CONFIDENCE_EVIDENCE = 100.0

STEPS = 300
STEP_SIZE = 0.1
MOMENTUM = 0.9
SCALE_MEMORY = 0.99


class Features(NamedTuple):
    """A sparse matrix with one row per text, one column per term, and a final column that decreases with text length."""

    text: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's features with `weights`."""
        return np.bincount(self.text, weights[self.column] * self.value)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear log-odds model with a non-negative weight per `Features` column, so no term can offset another."""

    lexicon: pa.Array
    weights: np.ndarray
    intercept: float

    def probability(self, texts: pa.Array) -> pa.Array:
        """Return the maximum window score of each text."""
        return pa.array(_select_max_score_windows(texts, self._window_scores)[1])

    def _window_scores(self, windows: pa.Array) -> np.ndarray:
        """Score each window. A window with no lexicon terms scores 0."""
        features = _extract_features(windows, self.lexicon)
        return sigmoid(self.intercept + features.times(self.weights)) * (
            np.bincount(features.text) > 1
        )


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    max_confirmed: int = 4_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 2_000,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Train a model using the `docs` whose key is in `confirmed` as positives and all `docs` as unlabelled examples.

    `prior` is the toxic fraction of `docs`. At most `max_confirmed` and `max_unlabelled` documents are sampled, Spark
    selects the `max_terms` terms most indicative of toxicity, and only their counts in the sample are collected.
    `penalty` is the L1 cost per unit of weight, measured in missed confirmed documents. Because the model scores
    windows, a long document is represented by the window in which the selected terms carry the most weight.

    Null keys are ignored, duplicate keys count once, and null text is treated as empty. If there are too few confirmed
    documents to select any term, as with empty input, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share from 0 to 1")
    keys = get_distinct_keys(docs, key)
    positives = sample_by_key_hash(
        keys.join(get_distinct_keys(confirmed, key), "key", "semi"), max_confirmed
    )
    tagged_keys = positives.select("key", F.lit(True).alias("is_confirmed")).union(
        sample_by_key_hash(keys, max_unlabelled).select("key", F.lit(False))
    )
    sampled_keys = tagged_keys.groupBy("key").agg(
        F.bool_or("is_confirmed").alias("confirmed"),
        F.bool_or(~F.col("is_confirmed")).alias("unlabelled"),
    )
    with scratch_scope():
        examples, metrics = materialize_and_measure(
            with_texts(sampled_keys, docs, key, text).withColumn(
                "text", F.make_valid_utf8("text")
            ),
            confirmed=F.count_if("confirmed"),
        )
        lexicon, evidence = _select_discriminative_terms(examples, max_terms)
        if not len(lexicon) or not prior:
            return ToxicityModel(lexicon[:0], np.zeros(1), 0.0)
        build_rows = partial(_build_feature_rows, lexicon=lexicon, evidence=evidence)
        feature_rows = apply_arrow_udf(
            docs.sparkSession,
            build_rows,
            F.col("text"),
            "array<struct<column: int, value: float>>",
        )
        sample = (
            examples.select("key", "confirmed", "unlabelled", feature_rows.alias("row"))
            .toArrow()
            .sort_by("key")
        )
    entry_fields = pc.list_flatten(sample["row"]).flatten()
    features = Features(
        pc.list_parent_indices(sample["row"]).to_numpy(),
        *(field.to_numpy() for field in entry_fields),
    )
    toxic_weights = prior * sample["confirmed"].to_numpy() / metrics["confirmed"]
    clean_weights = (
        sample["unlabelled"].to_numpy() / pc.sum(sample["unlabelled"]).as_py()
        - toxic_weights
    )
    confidence = np.r_[evidence / (evidence + HALF_CONFIDENCE_EVIDENCE), 1.0]
    weights, intercept = minimise_risk(
        features,
        toxic_weights,
        clean_weights,
        confidence,
        penalty * toxic_weights.max(),
    )
    is_nonzero = weights[:-1] > 0
    return ToxicityModel(
        lexicon.filter(is_nonzero), weights[np.r_[is_nonzero, True]], intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add a `toxicity_score` from 0 to 1 to every row, including duplicates. Long texts are not truncated.

    A text's score is the maximum over the overlapping windows that cover it, so it depends on the density of toxic
    terms. Null or empty text scores 0. Empty input gives an empty result.
    """
    score = apply_arrow_udf(
        docs.sparkSession,
        model.probability,
        F.make_valid_utf8(or_default(text, "")),
        "double",
    )
    return ensure_scan_parallelism(docs).withColumn("toxicity_score", score)


def minimise_risk(
    features: Features,
    toxic_weights: np.ndarray,
    clean_weights: np.ndarray,
    confidence: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with Adam, minimising the non-negative PU risk under the sigmoid loss.

    `toxic_weights` and `clean_weights` are the sample weights for each class's loss. The latter are negative where
    they correct for the toxic fraction of the unlabelled texts.
    """
    parameters = np.zeros(len(confidence) + 1)
    learning_rates = STEP_SIZE * np.r_[confidence, 1.0]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        probs = sigmoid(features.times(parameters[:-1]) + parameters[-1])
        is_overfitted = clean_weights @ probs < 0
        logit_grad = (
            (-clean_weights if is_overfitted else clean_weights - toxic_weights)
            * probs
            * (1 - probs)
        )
        grad = np.r_[
            np.bincount(features.column, logit_grad[features.text] * features.value)
            + penalty / confidence,
            logit_grad.sum(),
        ]
        first_moment += (1 - MOMENTUM) * (grad - first_moment)
        second_moment += (1 - SCALE_MEMORY) * (grad**2 - second_moment)
        parameters -= (
            learning_rates
            * first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + 1e-9)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms most significantly overrepresented in confirmed texts versus all examples, with G statistics.

    Among a word and its stems, only the most significant is kept. Ties go to the most specific, because a stem seen in
    just one insult says nothing about harmless words with the same prefix. Only the terms that are kept count towards
    `max_terms`.
    """
    prepare_workers(examples.sparkSession)
    partial_counts = examples.select("text", "confirmed").mapInArrow(
        _count_terms_by_label, "term string, texts bigint, found double, overall double"
    )
    sums = (F.sum(name).alias(name) for name in ("texts", "found", "overall"))
    terms, metrics = materialize_and_measure(
        partial_counts.groupBy("term").agg(*sums),
        share=F.try_divide(F.sum("found"), F.sum("overall")),
    )
    observed = F.col("found")
    expected = F.col("overall") * (metrics["share"] or 1.0)
    # Round so that the floating-point summation order across tasks cannot change the ranking.
    evidence = F.round(
        2 * (observed * F.log(observed / expected) - observed + expected), 4
    )
    overrepresented = terms.filter(
        (F.col("texts") >= LEAST_TEXTS) & (observed > LEAST_LIFT * expected)
    )
    significant = overrepresented.filter(evidence > LEAST_EVIDENCE).select(
        "term", evidence.alias("evidence")
    )
    # A stem's `*` sorts before any letter or digit, so in descending order a term precedes its stems.
    ranked = significant.orderBy(F.desc("evidence"), F.desc("term"))
    num_candidates = max_terms
    # One stem can eliminate any number of words, so no fixed number of candidates is guaranteed to be enough.
    while True:
        num_candidates *= 1 + len(STEM_LENGTHS)
        candidates = dict(ranked.take(num_candidates))
        lexicon = list(islice(drop_overlapping_terms(candidates), max_terms))
        if len(lexicon) == max_terms or len(candidates) < num_candidates:
            return pa.array(lexicon, pa.string()), np.array(
                [candidates[term] for term in lexicon]
            )


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_confirmed in (False, True):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["confirmed"], is_confirmed))
            ):
                counts = count_terms(texts)
                tf_sums = np.bincount(counts.term, _sublinear_tf(counts.count)).astype(
                    float
                )
                confirmed_counts = {
                    "texts": np.bincount(counts.term) * is_confirmed,
                    "found": tf_sums * is_confirmed,
                }
                yield pa.record_batch(
                    {"term": counts.lexicon, **confirmed_counts, "overall": tf_sums}
                )


def _extract_features(texts: pa.Array, lexicon: pa.Array) -> Features:
    counts = count_terms(texts, lexicon)
    lengths = pc.utf8_length(texts).to_numpy()
    return Features(
        np.r_[counts.text, np.arange(len(texts))],
        np.r_[counts.term, np.full(len(texts), len(lexicon))],
        np.r_[_sublinear_tf(counts.count), -np.log1p(lengths / TYPICAL_LENGTH)],
    )


def _select_max_score_windows(
    texts: pa.Array, score_fn: Callable[[pa.Array], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return the highest-scoring window of each text under `score_fn`, and its score."""
    text_indices, windows = split_into_windows(texts, WINDOW_LENGTH)
    scores = np.concatenate([score_fn(chunk) for chunk in iter_slices(windows)])
    max_indices = np.lexsort((-scores, text_indices))[
        lengths_to_offsets(np.bincount(text_indices))[:-1]
    ]
    return windows.take(max_indices), scores[max_indices]


def _build_feature_rows(
    texts: pa.Array, lexicon: pa.Array, evidence: np.ndarray
) -> pa.Array:
    windows, _ = _select_max_score_windows(
        texts,
        lambda chunk: _extract_features(chunk, lexicon).times(np.r_[evidence, 0.0]),
    )
    text_indices, column_indices, values = _extract_features(windows, lexicon)
    entries = pa.StructArray.from_arrays(
        [column_indices.astype(np.int32), values.astype(np.float32)],
        ["column", "value"],
    )
    return to_list_array(
        entries.take(np.argsort(text_indices, kind="stable")),
        lengths_to_offsets(np.bincount(text_indices)),
    )


def _sublinear_tf(count: np.ndarray) -> np.ndarray:
    return np.log2(1 + count)
