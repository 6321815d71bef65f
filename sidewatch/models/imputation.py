"""Impute missing and out-of-range seriousness scores, which the live averages treat as 0 or use as is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.grading import (
    MAX_SERIOUSNESS_SCORE,
    MIN_SERIOUSNESS_SCORE,
    has_valid_score,
)
from sidewatch.models.additive import IDENTITY, AdditiveModel, clip, aggregate_by_levels
from sidewatch.storage.store import Store

MODEL_NAME = "seriousness_model"

# Regularization strength per term. Outcome mainly helps when severity is missing or unknown.
TERMS = {
    ("severity",): 0.1,
    ("adverse_event",): 8,
    ("age_group",): 20,
    ("severity", "outcome"): 5,
}


def train(reports: DataFrame, store: Store) -> None:
    """Train on all reports with a valid score and overwrite the stored model."""
    level_stats = aggregate_by_levels(
        reports.filter(has_valid_score()), TERMS, F.col("seriousness_score")
    )
    AdditiveModel.fit(level_stats, TERMS, IDENTITY).save(store, MODEL_NAME)


def impute_scores(feed: DataFrame, store: Store) -> DataFrame:
    """Compute each feed line's ``predicted_score`` with the stored model.

    ``filled_score`` is the original score if valid, otherwise the prediction.
    """
    scored = AdditiveModel.load(store, MODEL_NAME, TERMS, IDENTITY).predict(feed)
    predicted = clip(F.col("prediction"), MIN_SERIOUSNESS_SCORE, MAX_SERIOUSNESS_SCORE)
    filled = F.when(has_valid_score(), F.col("seriousness_score")).otherwise(predicted)
    return scored.select(
        "line_id",
        "seriousness_score",
        (~has_valid_score()).alias("imputed"),
        predicted.alias("predicted_score"),
        filled.alias("filled_score"),
    )
