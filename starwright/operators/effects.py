"""Simple models that predict an outcome from one effect per value of each categorical feature.

Fitting takes a few aggregations, and effects are stored as DataFrames rather than in driver memory, so
features can have any cardinality. Sums are exact, so fitting is deterministic.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, as_column, or_default
from starwright.operators.skew import salted_join
from starwright.storage.scratch import materialize, materialize_and_measure


def exact_sum(column: ColumnOrName) -> Column:
    """Sum doubles as decimals rounded to nine places, so the result does not depend on summation order."""
    return F.sum(as_column(column).cast("decimal(27,9)")).cast("double")


@dataclass(frozen=True)
class EffectFamily:
    """Rules for combining effects and estimating them from observed and predicted totals, row count and damping."""

    combine: Callable[[Column, Column], Column]
    no_effect: float
    estimate: Callable[[Column, Column, Column, float], Column]


def _damped_mean_difference(
    observed: Column, predicted: Column, rows: Column, damping: float
) -> Column:
    return (observed - predicted) / (rows + damping)


def _damped_ratio(
    observed: Column, predicted: Column, rows: Column, damping: float
) -> Column:
    return (observed + damping) / (predicted + damping)


ADDITIVE = EffectFamily(operator.add, 0.0, _damped_mean_difference)
MULTIPLICATIVE = EffectFamily(operator.mul, 1.0, _damped_ratio)


@dataclass(frozen=True)
class EffectsModel:
    """A global mean and, for each fitted feature, a lookup table of the `_effect` of each value."""

    family: EffectFamily
    mean: float
    effects: tuple[tuple[str, DataFrame], ...] = ()

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column. Feature values not seen in training have no effect."""
        scored = rows.withColumn("prediction", F.lit(self.mean))
        for feature, effect_table in self.effects:
            adjusted = self.family.combine(
                F.col("prediction"), or_default("_effect", self.family.no_effect)
            )
            joined = salted_join(scored, effect_table, [feature], "left", probe=rows)
            scored = joined.withColumn("prediction", adjusted).drop("_effect")
        return scored


def fit_effects(
    rows: DataFrame, features: Sequence[tuple[str, float]], family: EffectFamily
) -> EffectsModel:
    """Fit a model of the `outcome` column, fitting each feature in turn to the residuals of the previous ones.

    `features` holds (name, damping) pairs. Damping shrinks the effects of rare values towards no effect. The
    input is scanned once and pre-aggregated to one row per combination of feature values.
    """
    aggregated, metrics = materialize_and_measure(
        rows.groupBy(*dict(features)).agg(
            F.count("*").alias("rows"), exact_sum("outcome").alias("observed")
        ),
        mean=or_default(exact_sum("observed") / F.sum("rows"), 0.0),
    )
    model = EffectsModel(family, metrics["mean"])
    for feature, damping in features:
        predicted = exact_sum(F.col("prediction") * F.col("rows"))
        effect = family.estimate(
            exact_sum("observed"), predicted, F.sum("rows"), damping
        )
        effect_table = materialize(
            model.predict(aggregated).groupBy(feature).agg(effect.alias("_effect"))
        )
        model = EffectsModel(
            family, model.mean, (*model.effects, (feature, effect_table))
        )
    return model
