"""Document quality scoring with a Bradley-Terry model, thresholded at a corpus quantile.

Each text has a *strength*, linear in its signals, and is preferred to another with probability
``sigmoid(difference of strengths)``. Preferences only determine strength differences, so the
filtering threshold is a quantile of the strengths of all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.kernels.arrays import to_matrix, to_vectors
from undertone.llm.batches import map_slices, sanitize_text
from undertone.llm.examples import sample_ids, get_sample_texts
from undertone.llm.text_signals import SIGNALS, compute_text_signals
from undertone.sources.workspace import materialize

MAX_NEWTON_STEPS = 50
# Clipping strengths to this magnitude and binning them in steps of 0.01 bounds the histogram size.
MAX_STRENGTH = 100
BINS_PER_UNIT = 100


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters and sample limits for training the quality model.

    Attributes:
        powers: Exponents applied to each signal, so its effect can saturate or be non-monotonic.
        ridge: The L2 regularization strength.
        partners: The number of opposite-class documents to pair each labelled document with.
        max_per_class: The maximum number of training documents per class (good and bad).
        max_pairs: The maximum number of preference pairs to train on.
    """

    powers: tuple[float, ...] = (1, 0.5, 2)
    ridge: float = 1e-5
    partners: int = 5
    max_per_class: int = 4000
    max_pairs: int = 20_000


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Linear model over ``powers`` of the text signals, with an ``offset`` to centre strengths."""

    powers: tuple[float, ...]
    weights: np.ndarray
    offset: float

    def strength(self, text: Column | str) -> Column:
        """Predict strength (higher is better). Null, empty and wordless texts get the minimum."""

        def predict_strengths(texts: pa.Array) -> pa.Array:
            signals = compute_text_signals(texts)
            has_words = signals[:, SIGNALS.index("brevity")] < 1
            scores = (_polynomial_features(signals, self.powers) * self.weights).sum(
                axis=1
            ) + self.offset
            return pa.array(
                np.where(has_words, scores, -np.inf).clip(-MAX_STRENGTH, MAX_STRENGTH)
            )

        return map_slices(predict_strengths, sanitize_text(text), "double")


def sample_quality_labels(labels: DataFrame, max_per_class: int) -> DataFrame:
    """Draw a stratified sample of up to ``max_per_class`` rows per ``quality`` label (0 and 1).

    Returns ``doc_id``, ``good`` and the sample weight ``stands_for``, which is the number of
    labelled rows per sampled row in that class.
    """
    class_samples = []
    for quality in (0, 1):
        class_rows = labels.filter(F.col("quality") == quality)
        sample_weight = max(class_rows.count() / max_per_class, 1.0)
        sample = sample_ids(class_rows, max_per_class, "quality")
        class_samples.append(
            sample.withColumns(
                {"good": F.lit(quality == 1), "stands_for": F.lit(sample_weight)}
            )
        )
    return materialize(class_samples[0].union(class_samples[1]))


def build_preference_pairs(labels: DataFrame, partners: int) -> DataFrame:
    """Build (``better``, ``worse``) id pairs from the output of :func:`sample_quality_labels`.

    Each document is paired with at least ``partners`` opposite-class documents, if that many exist.
    """
    class_counts = labels.selectExpr("count_if(good)", "count_if(NOT good)").first()
    n_buckets = max(min(class_counts), 1)
    bucketed = labels.selectExpr(
        "doc_id",
        "good",
        f"row_number() OVER (PARTITION BY good ORDER BY xxhash64(doc_id)) % {n_buckets} AS seat",
    )
    better = bucketed.filter("good").selectExpr(
        "doc_id AS better",
        f"explode(transform(sequence(1, {min(partners, n_buckets)}), n -> (seat + n) % {n_buckets})) seat",
    )
    worse = bucketed.filter("NOT good").selectExpr("doc_id AS worse", "seat")
    return better.join(worse, "seat").drop("seat")


def fit_quality_model(
    documents: DataFrame,
    preferences: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a quality model on a bounded sample of preference pairs.

    Pairs are deduplicated, and those with a null or unknown id are ignored. If no pairs remain,
    the model assigns the same strength to all texts that contain words.

    Args:
        documents: Documents with ``doc_id`` and ``text`` columns.
        preferences: Pairs of ``better`` and ``worse`` document ids.
        settings: Training settings. These limit the data collected to the driver: the sampled
            pairs and one feature vector per document.
    """
    pairs = preferences.select("better", "worse").dropna().distinct()
    pairs = materialize(
        pairs.orderBy(F.xxhash64("better", "worse")).limit(settings.max_pairs)
    )
    doc_ids = pairs.selectExpr("explode(array(better, worse)) AS doc_id")
    vectors = map_slices(
        lambda texts: to_vectors(
            _polynomial_features(compute_text_signals(texts), settings.powers)
        ),
        sanitize_text("text"),
        "array<double>",
    )
    table = (
        get_sample_texts(documents, doc_ids)
        .select("doc_id", vectors.alias("features"))
        .toArrow()
    )
    table = table.sort_by("doc_id")
    features = to_matrix(table["features"], len(settings.powers) * len(SIGNALS))

    row_by_id = {
        doc_id: index for index, doc_id in enumerate(table["doc_id"].to_pylist())
    }
    row_pairs = sorted(
        (row_by_id[a], row_by_id[b])
        for a, b in pairs.collect()
        if a in row_by_id and b in row_by_id
    )
    if not row_pairs:
        return QualityModel(settings.powers, np.zeros(features.shape[1]), 0.0)
    better, worse = np.transpose(row_pairs)
    # Floor the scale to avoid amplifying features with near-zero variance in the sample.
    scale = np.maximum(features.std(axis=0), 0.02)
    differences = (features[better] - features[worse]) / scale
    weights = fit_bradley_terry(differences, settings.ridge) / scale
    return QualityModel(
        settings.powers, weights, -float(features.mean(axis=0) @ weights)
    )


def fit_bradley_terry(
    differences: np.ndarray, ridge: float = QualitySettings.ridge
) -> np.ndarray:
    """Fit weights by minimizing L2-regularized logistic loss on winner-minus-loser features."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + ridge / 2 * weights @ weights
        )

    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_prob @ differences / n_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + ridge * np.eye(n_features), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True, eq=False)
class StrengthQuantiles:
    """Empirical CDF of document strengths.

    ``shares[i]`` is the exact fraction of documents with strength below ``cuts[i]``. Both arrays
    are sorted in ascending order.
    """

    cuts: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, strengths: DataFrame) -> "StrengthQuantiles":
        """Build the CDF from a fixed-size histogram of the ``strength`` column over all rows."""
        bins = strengths.groupBy(
            F.floor(F.col("strength") * BINS_PER_UNIT).alias("bin")
        ).count()
        histogram = bins.dropna().toArrow()
        max_bin = MAX_STRENGTH * BINS_PER_UNIT
        counts = np.zeros(2 * max_bin + 2)
        counts[histogram["bin"].to_numpy() + max_bin + 1] = histogram[
            "count"
        ].to_numpy()
        bin_edges = np.arange(-max_bin, max_bin + 2) / BINS_PER_UNIT
        return cls(bin_edges, np.cumsum(counts) / max(counts.sum(), 1))

    def cut(self, drop_fraction: float) -> float:
        """Return a threshold that drops the most documents without exceeding ``drop_fraction``.

        Ties are never split. The threshold is midway between the highest dropped strength and the
        lowest retained strength.
        """
        actual_fraction = self.shares[self.shares <= drop_fraction][-1]
        thresholds = self.cuts[self.shares == actual_fraction]
        return float(thresholds[len(thresholds) // 2])

    def best_share(self, scored_labels: DataFrame) -> float:
        """Return the drop fraction that minimizes weighted classification error.

        ``scored_labels`` is the bounded output of :func:`sample_quality_labels` plus a ``strength``
        column. Ties resolve to the middle candidate. Returns 0 if the sample has no bad documents.
        """
        table = (
            scored_labels.select("strength", "good", "stands_for")
            .toArrow()
            .sort_by("strength")
        )
        strength, is_good, sample_weight = (
            column.to_numpy() for column in table.columns
        )
        if is_good.all():
            return 0.0
        added_errors = np.cumsum(
            np.append(0, np.where(is_good, sample_weight, -sample_weight))
        )
        errors = added_errors[np.searchsorted(strength, self.cuts)]
        best_fractions = self.shares[np.isclose(errors, errors.min())]
        return float(best_fractions[len(best_fractions) // 2])


def quality_score(strength: Column, threshold: float, passing_score: float) -> Column:
    """Map strength to a score from 0 to 1, such that ``threshold`` maps to ``passing_score``.

    The score is the probability of being preferred to a fixed, hypothetical reference document.
    """
    return 1 / (
        1 + F.exp(threshold - strength - math.log(passing_score / (1 - passing_score)))
    )


def _polynomial_features(signals: np.ndarray, powers: tuple[float, ...]) -> np.ndarray:
    return np.hstack([signals**power for power in powers])
