"""Predict the probability of hospitalization to triage incoming reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.grading import in_hospital_any_case
from sidewatch.models.additive import LOGIT, AdditiveModel, aggregate_by_levels
from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.storage.store import Store

MODEL_NAME = "triage_model"

# Regularization strength per term. Score is crossed with severity because it matters most when the
# severity label is least informative. Events have high cardinality and small effects, so they are
# regularized most strongly.
TERMS = {
    ("severity", "seriousness_score"): 3,
    ("source_type",): 10,
    ("age_group",): 10,
    ("adverse_event",): 200,
}


def train(reports: DataFrame, store: Store) -> None:
    """Train on all reports with an outcome and overwrite the stored model."""
    level_stats = aggregate_by_levels(
        drop_incomplete_rows(reports, "outcome"), TERMS, in_hospital_any_case()
    )
    AdditiveModel.fit(level_stats, TERMS, LOGIT).save(store, MODEL_NAME)


def score(feed: DataFrame, store: Store) -> DataFrame:
    """Return each feed line's ``probability`` from the stored model, with the actual outcome if known."""
    scored = AdditiveModel.load(store, MODEL_NAME, TERMS, LOGIT).predict(feed)
    return scored.select(
        "line_id",
        in_hospital_any_case().alias("hospitalized"),
        F.col("prediction").alias("probability"),
    )
