"""Hyperparameter selection for classifiers by cross-validation on the training folds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.llm.examples import NUM_FOLDS, fold, is_held_out
from undertone.llm.filters import QualityFilter, ToxicityFilter
from undertone.operators.partitioning import run_concurrently


def count_validation_errors(
    classifier: type[ToxicityFilter | QualityFilter],
    candidate_settings: Sequence,
    documents: DataFrame,
    labels: DataFrame,
) -> list[int]:
    """Return the number of out-of-fold misclassifications for each candidate's settings.

    Each training fold is scored by a classifier trained on the other three. The texts and labels of
    the held-out fold are never used.
    """
    documents, labels = documents.filter(~is_held_out()), labels.filter(~is_held_out())

    def count_errors(trial: tuple) -> int:
        settings, in_fold = trial[0], fold() == trial[1]
        model = classifier.train(
            documents.filter(~in_fold), labels.filter(~in_fold), settings
        )
        ground_truth = labels.select("doc_id", F.col(classifier.LABEL).alias("truth"))
        predictions = model.scores(documents.filter(in_fold)).join(
            ground_truth, "doc_id"
        )
        return predictions.filter("predicted <> truth").count()

    trials = product(candidate_settings, range(1, NUM_FOLDS))
    errors = run_concurrently(documents.sparkSession, count_errors, trials)
    return [
        sum(errors[start : start + NUM_FOLDS - 1])
        for start in range(0, len(errors), NUM_FOLDS - 1)
    ]
