"""Additive models over categorical features, fitted by backfitting.

A prediction is an intercept plus one effect per term, such as the report's event or age group.
Effects are stored as tables, so terms can have any cardinality without feature hashing, and a saved
model is human-readable.

Training examples are first aggregated to one row per combination of levels. Each fitting step is
then a join and an aggregation over those rows, so the archive is scanned only once.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.operators.combine import null_safe_join, union_with_label
from sidewatch.schema import REPORT_SCHEMA, to_ddl
from sidewatch.storage.scratch import broadcast_if_small, materialize
from sidewatch.storage.store import Store, Table

# The report columns that form the key of an effect table.
Term = tuple[str, ...]

# Keeps probabilities away from 0 and 1, even if all examples have the same label.
_PROBABILITY_EPSILON = 1e-6


class LinkFunction(NamedTuple):
    """A link function and its inverse, mapping between the mean label and the linear predictor."""

    from_mean: Callable[[Column], Column]
    to_mean: Callable[[Column], Column]


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _log_odds(probability: Column) -> Column:
    return -F.log(
        1 / clip(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON) - 1
    )


def _sigmoid(log_odds: Column) -> Column:
    return clip(
        1 / (1 + F.exp(-log_odds)), _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON
    )


IDENTITY = LinkFunction(lambda mean: mean, lambda linear_predictor: linear_predictor)
LOGIT = LinkFunction(_log_odds, _sigmoid)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus one table per term that maps each level to its ``effect``."""

    link: LinkFunction
    intercept: float
    effects: Mapping[Term, DataFrame]

    @classmethod
    def fit(
        cls,
        level_stats: DataFrame,
        terms: Mapping[Term, float],
        link: LinkFunction,
        num_iterations: int = 1,
    ) -> "AdditiveModel":
        """Fit the model by refitting each term in turn to the residuals of the others.

        Args:
            level_stats: Aggregated training examples from :func:`aggregate_by_levels`.
            terms: The terms in fitting order, each mapped to its regularization strength: every
                level is treated as if it had that many additional rows with zero effect.
            link: ``IDENTITY`` for a numeric label, ``LOGIT`` for a 0/1 label.
            num_iterations: Number of passes over the terms.
        """
        row_count = F.sum("rows")
        label_sum = F.sum("label_sum")
        prediction_sum = F.expr("sum(rows * prediction)")
        intercept = level_stats.agg(link.from_mean(label_sum / row_count)).first()[0]

        def regularized_effect(regularization: float) -> Column:
            smoothed_mean = (
                label_sum + regularization * prediction_sum / row_count
            ) / (row_count + regularization)
            return (
                link.from_mean(smoothed_mean)
                - link.from_mean(prediction_sum / row_count)
            ).alias("effect")

        model = cls(link, intercept or 0.0, {})
        for term, effect in [
            (term, regularized_effect(terms[term])) for term in terms
        ] * num_iterations:
            other_effects = {
                other: table for other, table in model.effects.items() if other != term
            }
            refitted = (
                replace(model, effects=other_effects)
                .predict(level_stats)
                .groupBy(*term)
                .agg(effect)
            )
            model = replace(
                model, effects={**other_effects, term: broadcast_if_small(refitted)}
            )
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null is treated as a level, and unseen levels have zero effect."""
        df = df.withColumn("prediction", F.lit(self.intercept))
        updated_prediction = F.expr("prediction + coalesce(effect, 0)")
        for term, effects in self.effects.items():
            df = (
                null_safe_join(df, effects, term, "left")
                .withColumn("prediction", updated_prediction)
                .drop("effect")
            )
        return df.withColumn("prediction", self.link.to_mean(F.col("prediction")))

    def save(self, store: Store, name: str) -> None:
        """Overwrite the named table with one row per effect. The intercept has an empty ``term``."""
        intercept = store.spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("effect")
        )
        effects = {",".join(term): table for term, table in self.effects.items()}
        model_df = union_with_label({"": intercept, **effects}, "term")
        store.commit(store.snapshot(), replace={_model_table(name): model_df})

    @classmethod
    def load(
        cls, store: Store, name: str, terms: Iterable[Term], link: LinkFunction
    ) -> "AdditiveModel":
        """Load the model saved as ``name``."""
        model_df = store.read(_model_table(name))
        term_name = F.col("term")
        intercepts = model_df.filter(term_name == "").select("effect").collect()
        if not intercepts:
            raise LookupError(f"The store holds no model named {name}.")
        effects = {
            t: model_df.filter(term_name == ",".join(t)).select(*t, "effect")
            for t in terms
        }
        return cls(link, intercepts[0].effect, effects)


def aggregate_by_levels(
    examples: DataFrame, terms: Iterable[Term], label: Column
) -> DataFrame:
    """Compute the row count (``rows``) and ``label_sum`` for each combination of the terms' levels."""
    columns = dict.fromkeys(name for term in terms for name in term)
    aggregates = (
        F.count("*").alias("rows"),
        F.sum(label.cast("double")).alias("label_sum"),
    )
    return materialize(examples.groupBy(*columns).agg(*aggregates))


def _model_table(name: str) -> Table:
    return Table(name, f"term string, effect double, {to_ddl(REPORT_SCHEMA)}")
