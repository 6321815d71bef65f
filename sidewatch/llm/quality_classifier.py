"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces
training to a fixed-size linear system. Each partition computes partial sums of the normal equations
over all its labelled rows. Isotonic regression of the labels on leave-one-out scores then calibrates
the scores into probabilities. Only fixed-size aggregates are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sidewatch.llm.text_statistics import share, compute_text_statistics
from sidewatch.storage.scratch import Scratch, stored

_RATIO_FEATURES = {
    "n_words": (
        "word_chars",
        "n_symbols",
        "n_mark_words",
        "n_exclamations",
        "n_stops",
        "n_repeat_words",
        "n_stutters",
    ),
    "word_chars": ("n_letters",),
    "n_letters": ("n_capitals",),
    "n_lines": ("n_dup_lines",),
}
_N_STATISTICS = 1 + sum(map(len, _RATIO_FEATURES.values()))
_MATMUL_BATCH_ROWS = 4096
# Number of steps used to bin ridge scores in [0, 1] for calibration.
_CALIBRATION_STEPS = 1000


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, n_features: int, seed: int) -> "FourierMap":
        """Sample a random feature map for a kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )

    def over(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield size-limited batch slices, each with the features of its ``statistics`` column."""
        for batch in batches:
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                rows = batch.slice(start, _MATMUL_BATCH_ROWS)
                yield rows, self(
                    rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
                )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model centred on ``base_rate``, with a monotonic probability calibration curve."""

    features: FourierMap
    base_rate: float
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row from :func:`extract_text_features`."""

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, features in self.features.over(batches):
                scores = np.interp(
                    self.base_rate + features @ self.weights, *self.curve
                )
                yield pa.record_batch({"doc_id": rows["doc_id"], "score": scores})

        return features_df.select("doc_id", "statistics").mapInArrow(
            predict, "doc_id long, score double"
        )


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params: float) -> DataFrame:
    """Train on the labelled documents and predict the probability that each document is good.

    A score depends only on the text. Each input row produces one output row, including duplicates
    and null ids, and null text is scored as empty text. Null or unmatched labels are ignored, and
    multiple labels for a document are averaged. If there are no labels, all scores are 0.5.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. All are used for training.
        fit_params: Forwarded to :func:`fit`.

    Returns:
        ``doc_id`` and ``score``.
    """
    features_df = stored(extract_text_features(docs), "statistics")
    targets = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    with Scratch(docs.sparkSession, "classifier") as scratch:
        model = fit(scratch.store(features_df.join(targets, "doc_id")), **fit_params)
    return model.score(features_df)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array of the log1p-transformed word count and ratios."""
    metrics = [
        F.col("n_words"),
        *(
            share(numer, denom)
            for denom in _RATIO_FEATURES
            for numer in _RATIO_FEATURES[denom]
        ),
    ]
    return compute_text_statistics(docs).select(
        "doc_id", F.array(*map(F.log1p, metrics)).alias("statistics")
    )


def fit(
    train_df: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the ``statistics`` and ``label`` columns in three passes over the data.

    Args:
        train_df: The labelled training rows.
        n_features: The number of random Fourier features.
        bandwidth: The kernel bandwidth, in standard deviations of each statistic.
        ridge: The L2 regularisation strength.
        seed: The random seed for the feature map.
    """
    stddevs = (
        F.stddev_pop(F.col("statistics")[index]) for index in range(_N_STATISTICS)
    )
    base_rate, stddevs = train_df.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)), F.array(*map(_nonzero_scale, stddevs))
    ).first()
    feature_map = FourierMap.draw(bandwidth * np.array(stddevs), n_features, seed)
    equations = _build_normal_equations(train_df, feature_map, base_rate)
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def predict_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, features in feature_map.over(batches):
            leverage = ((features @ inverse) * features).sum(axis=1)
            labels = rows["label"].to_numpy()
            scores = (base_rate + features @ weights - leverage * labels) / (
                1 - leverage
            )
            yield pa.record_batch({"score": scores.clip(0, 1), "label": labels})

    score_bin = (
        F.round(F.col("score") * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
    ).alias("step")
    scored_df = train_df.mapInArrow(predict_leave_one_out, "score double, label double")
    bin_stats = sorted(
        scored_df.groupBy(score_bin).agg(F.avg("label"), F.count("*")).collect()
    )
    scores, rates, counts = np.array(bin_stats or [(base_rate, base_rate, 1)]).T
    return QualityModel(
        feature_map,
        base_rate,
        weights,
        (scores, fit_isotonic_regression(rates, counts)),
    )


def fit_isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        length = 1
        while pools and pools[-1][0] > value:
            pooled_value, pooled_weight, pooled_length = pools.pop()
            value = (value * weight + pooled_value * pooled_weight) / (
                weight + pooled_weight
            )
            weight, length = weight + pooled_weight, length + pooled_length
        pools.append((value, weight, length))
    return np.array([value for value, _, length in pools for _ in range(length)])


def _build_normal_equations(
    train_df: DataFrame, feature_map: FourierMap, base_rate: float
) -> np.ndarray:
    """Return the augmented matrix ``[X.T @ X | X.T @ y]`` for features X and centred labels y."""
    shape = (len(feature_map.phases), len(feature_map.phases) + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for rows, features in feature_map.over(batches):
            sums += features.T @ np.column_stack(
                [features, rows["label"].to_numpy() - base_rate]
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": sums.flat[nonzero_indices]}
        )

    partial_sums = train_df.mapInArrow(aggregate_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros(shape)
    equations.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return equations


def _nonzero_scale(stddev: Column) -> Column:
    """Return the standard deviation, or 1.0 so that a constant statistic is left unscaled."""
    return F.when(stddev > 1e-9, stddev).otherwise(1.0)
