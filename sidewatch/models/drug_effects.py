"""Estimate each drug's effect on seriousness, adjusted for its mix of reported events.

The model is score = overall mean + drug effect + event effect, fitted by alternating ridge
regression. It needs only each pair's count and score sum, so the archive is scanned once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sidewatch.functions.grading import has_valid_score
from sidewatch.models.additive import IDENTITY, AdditiveModel, aggregate_by_levels
from sidewatch.operators.combine import null_safe_join
from sidewatch.operators.normalize import drop_incomplete_rows
from sidewatch.schema import PAIR


def adjusted_seriousness(
    reports: DataFrame, num_iterations: int = 10, regularization: float = 10
) -> DataFrame:
    """Return each drug's raw mean score and its adjusted score (overall mean plus fitted effect).

    Args:
        reports: Input reports. Only those with a drug, an event and a valid score are used.
        num_iterations: Number of passes, each refitting the event effects and then the drug effects.
        regularization: Shrinks each effect towards 0, as if by this many additional zero-effect rows.
    """
    terms = {("adverse_event",): regularization, ("drug_name",): regularization}
    scored = drop_incomplete_rows(reports, *PAIR).filter(has_valid_score())
    pairs = aggregate_by_levels(scored, terms, F.col("seriousness_score"))
    model = AdditiveModel.fit(pairs, terms, IDENTITY, num_iterations)
    return (
        null_safe_join(pairs, model.effects[("drug_name",)], ["drug_name"])
        .groupBy("drug_name")
        .agg(
            F.sum("rows").alias("scored_rows"),
            (F.sum("label_sum") / F.sum("rows")).alias("avg_seriousness"),
            (model.intercept + F.max("effect")).alias("adjusted_seriousness"),
        )
    )
