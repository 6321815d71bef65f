"""Filter documents by weak supervision, using only DataFrame operations.

Each rule labels a text good or bad, or abstains. No ground truth is needed: expectation-maximisation
(Dawid and Skene, 1979) estimates each rule's per-class accuracy from the agreement between rules.
Texts are filtered on their posterior probability, so one unreliable vote does not drop a text.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.llm.text_statistics import share, compute_text_statistics
from sidewatch.storage.scratch import Scratch, stored

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors for the label model, and their weight as an equivalent number of observed texts.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class QualityRule:
    """Votes good when a metric is in the ``typical`` range and bad outside the ``tolerated`` range.

    Abstains in between, or when ``measure``, an expression over the text statistics, is null.
    """

    name: str
    measure: Callable[[], Column]
    typical: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``ABSTAIN`` or ``BAD``."""
        value = self.measure()
        good_vote = F.when(value.between(*self.typical), GOOD)
        return good_vote.when(~value.between(*self.tolerated), BAD).otherwise(ABSTAIN)


def _alphanumeric_ratio() -> Column:
    return share("n_letters", "word_chars") + share("n_digits", "word_chars")


def _stops_per_word() -> Column:
    return F.when(F.col("n_words") >= 50, share("n_stops", "n_words"))


QUALITY_RULES = (
    QualityRule("length", lambda: F.col("n_words"), (50, math.inf), (10, math.inf)),
    QualityRule("word_length", lambda: share("word_chars", "n_words"), (4, 7), (3, 10)),
    QualityRule("symbols", lambda: share("n_symbols", "n_words"), (0, 0.02), (0, 0.2)),
    QualityRule("table_cells", lambda: share("n_bars", "n_words"), (0, 0.02), (0, 0.2)),
    QualityRule(
        "mark_words", lambda: share("n_mark_words", "n_words"), (0, 0.05), (0, 0.2)
    ),
    QualityRule("alphanumerics", _alphanumeric_ratio, (0.9, 1), (0.75, 1)),
    QualityRule(
        "capitals", lambda: share("n_capitals", "n_letters"), (0, 0.1), (0, 0.5)
    ),
    QualityRule(
        "exclamations", lambda: share("n_exclamations", "n_words"), (0, 0.05), (0, 0.4)
    ),
    QualityRule("sentences", _stops_per_word, (0.02, 0.2), (0.005, 0.5)),
    QualityRule(
        "repeated_lines", lambda: share("n_dup_lines", "n_lines"), (0, 0.1), (0, 0.4)
    ),
    QualityRule(
        "repeated_phrases",
        lambda: share("n_repeat_words", "n_words"),
        (0, 0.05),
        (0, 0.2),
    ),
    QualityRule("stutter", lambda: share("n_stutters", "n_words"), (0, 0.05), (0, 0.3)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its array of votes.

        Abstentions and votes from rules that perform worse than chance get zero weight.
        """
        log_likelihood_ratios = [
            [
                min(math.log((1 - acc_good) / acc_bad), 0.0),
                0.0,
                max(math.log(acc_good / (1 - acc_bad)), 0.0),
            ]
            for acc_good, acc_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]
        weights = F.zip_with(
            F.lit(log_likelihood_ratios), votes, lambda ratios, vote: ratios[vote - BAD]
        )
        prior_log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        return 1 / (
            1
            + F.exp(
                -F.aggregate(weights, prior_log_odds, lambda acc, weight: acc + weight)
            )
        )

    def parameters(self) -> tuple[float, ...]:
        """Return all fitted parameters as a flat tuple."""
        return (self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Fit the label model on all documents and flag which ones to keep.

    Each input row produces one output row and counts once in the fit, including duplicates and
    null ids. Null or empty text fails the minimum word count and is not kept.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        rules: The labelling rules to apply.
        min_probability: The minimum quality probability (inclusive) required to keep a text.
        min_words: The minimum word count. Shorter texts fail regardless of the votes.
        max_repeat_percent: The maximum percentage of words in repeated five-word windows.
            Texts above it fail regardless of the votes.

    Returns:
        The columns of :func:`~sidewatch.llm.text_statistics.compute_text_statistics`, ``votes`` in
        rule order, ``quality_probability``, ``base_failed`` and ``kept``.
    """
    votes = F.array(*(rule.vote() for rule in rules))
    votes_df = stored(compute_text_statistics(docs).withColumn("votes", votes), "votes")
    model = fit_label_model(votes_df, len(rules))
    n_words = F.col("n_words")
    probability = F.col("quality_probability")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored_df = votes_df.withColumn(
        "quality_probability", model.posterior(F.col("votes"))
    )
    return scored_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (probability >= min_probability)}
    )


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> LabelModel:
    """Run expectation-maximisation on ``votes`` until the parameters change by less than ``tolerance``.

    Texts are pre-aggregated by vote pattern, so an iteration's cost is independent of corpus size.

    Raises:
        ArithmeticError: The model has not converged after ``max_iterations``.
    """
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    agg_exprs = _m_step_aggregates(n_rules)
    with Scratch(votes_df.sparkSession, "label-model") as scratch:
        pattern_counts = scratch.store(votes_df.groupBy("votes").count())
        for _ in range(max_iterations):
            expected_counts = pattern_counts.withColumn(
                "good", F.col("count") * model.posterior(F.col("votes"))
            )
            good_share, acc_good, acc_bad = expected_counts.agg(*agg_exprs).first()
            previous_model, model = model, LabelModel(
                good_share, tuple(acc_good), tuple(acc_bad)
            )
            if math.dist(previous_model.parameters(), model.parameters()) < tolerance:
                return model
    raise ArithmeticError(
        f"The rules' accuracies have not settled after {max_iterations} steps."
    )


def _m_step_aggregates(n_rules: int) -> list[Column]:
    """Build the M-step aggregates from each vote pattern's total ``count`` and expected ``good`` count."""

    def smoothed_rate(successes: Column, trials: Column, prior: float) -> Column:
        numerator = F.zeroifnull(F.sum(successes)) + prior * _PRIOR_PSEUDOCOUNT
        return numerator / (F.zeroifnull(F.sum(trials)) + _PRIOR_PSEUDOCOUNT)

    def estimate_accuracies(weight: Column, label: int, prior: float) -> Column:
        votes = (F.col("votes")[rule_index] for rule_index in range(n_rules))
        counts = (
            (F.when(vote == label, weight), F.when(vote != ABSTAIN, weight))
            for vote in votes
        )
        return F.array(
            *(smoothed_rate(correct, total, prior) for correct, total in counts)
        )

    count, good_count = F.col("count"), F.col("good")
    return [
        smoothed_rate(good_count, count, _PRIOR_GOOD_SHARE).alias("good_share"),
        estimate_accuracies(good_count, GOOD, _PRIOR_ON_GOOD).alias("on_good"),
        estimate_accuracies(count - good_count, BAD, _PRIOR_ON_BAD).alias("on_bad"),
    ]
