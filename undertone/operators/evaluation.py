"""Evaluate scored rows against their ground-truth ``label``."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.defaults import CLASSES, Classes
from undertone.functions.scores import to_basis_points, level
from undertone.operators.windows import with_totals_above
from undertone.sources.workspace import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_counts(classes: Classes = CLASSES) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates of ``predicted_label`` against ``label``.

    Rows with a null label are not counted.
    """
    pred_pos = F.col("predicted_label") == classes.positive
    is_pos = F.col("label") == classes.positive
    pred_neg, is_neg = ~pred_pos, ~is_pos
    conditions = (
        pred_pos & is_pos,
        pred_pos & is_neg,
        pred_neg & is_pos,
        pred_neg & is_neg,
    )
    return [
        F.count_if(cond).alias(name)
        for cond, name in zip(conditions, CONFUSION_COLUMNS)
    ]


def with_precision_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall`` to confusion counts, null where the denominator is zero."""
    return counts.selectExpr(
        "*", "try_divide(tp, tp + fp) AS precision", "try_divide(tp, tp + fn) AS recall"
    )


def evaluate(
    predictions: DataFrame, *group_cols: str, classes: Classes = CLASSES
) -> DataFrame:
    """Compute confusion counts, precision and recall, per group or overall."""
    return with_precision_recall(
        predictions.groupBy(*group_cols).agg(*confusion_counts(classes))
    )


def _count_classes_by_score(
    scored: DataFrame, score_bin: Column, classes: Classes
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per score bin, which is returned as ``step``."""
    is_pos = F.col("label") == classes.positive
    return scored.groupBy(score_bin.alias("step")).agg(
        F.count_if(is_pos).alias("positives"), F.count_if(~is_pos).alias("negatives")
    )


def precision_recall_curve(scored: DataFrame, classes: Classes = CLASSES) -> DataFrame:
    """Compute precision and recall at each ``threshold_bp`` observed in ``topic_score``."""
    counts = _count_classes_by_score(scored, to_basis_points("topic_score"), classes)
    totals = with_totals_above(counts, "step", ["positives", "negatives"])
    return with_precision_recall(
        totals.filter("step IS NOT NULL").selectExpr(
            "step AS threshold_bp",
            "positives_above AS tp",
            "negatives_above AS fp",
            "positives_all - positives_above AS fn",
            "negatives_all - negatives_above AS tn",
        )
    )


def compute_roc_auc(scored: DataFrame, classes: Classes = CLASSES) -> DataFrame:
    """Compute ``auc``, the probability that a positive row scores higher than a negative one.

    Uses class counts per score level. Ties count as half, and a null ``topic_score`` ranks lowest.
    """
    counts = _count_classes_by_score(scored, level("topic_score"), classes)
    totals = with_totals_above(counts, "step", ["positives", "negatives"])
    u_stat = "sum(negatives * (positives_above + positives / 2))"
    return totals.selectExpr(
        f"try_divide({u_stat}, double(sum(positives)) * sum(negatives)) AS auc"
    )


def calibrate_scores(scored: DataFrame, classes: Classes = CLASSES) -> DataFrame:
    """Estimate the positive-class ``probability`` at each ``score_bp`` by isotonic regression.

    The regression is fitted on one weighted point per distinct score, not on individual rows.
    """
    counts = materialize(
        _count_classes_by_score(scored, to_basis_points("topic_score"), classes)
    )
    points = counts.filter("step IS NOT NULL").selectExpr(
        "step AS score_bp",
        "positives + negatives AS n_lines",
        "positives AS n_positive",
        "positives / (positives + negatives) AS probability",
    )
    if points.isEmpty():
        return points
    features = VectorAssembler(inputCols=["score_bp"], outputCol="features").transform(
        points
    )
    calibrator = IsotonicRegression(labelCol="probability", weightCol="n_lines").fit(
        features
    )
    return calibrator.transform(features).selectExpr(
        "score_bp", "n_lines", "n_positive", "prediction AS probability"
    )
