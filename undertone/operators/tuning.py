"""Classifier hyperparameter tuning. ``train`` and ``test`` have ``label`` and ``terms`` columns."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.defaults import (
    CLASSES,
    GRID_RANKS,
    GRID_THRESHOLDS,
    MAX_TERMS,
    NEIGHBORS,
    RANK,
    THRESHOLD,
    Classes,
)
from undertone.functions.scores import exceeds_threshold
from undertone.operators.cleaning import RECIPES, CleaningRecipe, extract_terms
from undertone.operators.corpus import union_corpora
from undertone.operators.evaluation import (
    CONFUSION_COLUMNS,
    compute_roc_auc,
    confusion_counts,
    evaluate,
    with_precision_recall,
)
from undertone.operators.model import LsaModel, fit_model
from undertone.operators.partitioning import run_concurrently
from undertone.operators.voting import VoteClassifier, label_if, topic_score
from undertone.sources.lexicons import Lexicons
from undertone.sources.workspace import materialize


def _evaluate_settings(
    predictions: DataFrame, param_col: str, values: pa.Array, classes: Classes
) -> DataFrame:
    """Compute metrics per hyperparameter value, with zero counts for values with no predictions."""
    counts = predictions.groupBy(param_col).agg(*confusion_counts(classes))
    values_df = predictions.sparkSession.createDataFrame(pa.table({param_col: values}))
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in CONFUSION_COLUMNS
    ]
    filled_counts = (
        counts.unionByName(values_df, allowMissingColumns=True)
        .groupBy(param_col)
        .agg(*totals)
    )
    return with_precision_recall(filled_counts)


def tune_grid(
    train: DataFrame,
    test: DataFrame,
    ranks: Sequence[int] = GRID_RANKS,
    thresholds: Sequence[float] = GRID_THRESHOLDS,
    max_terms: int = MAX_TERMS,
    neighbors: int = NEIGHBORS,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Evaluate every combination of rank ``k`` and ``threshold``.

    The SVD is computed once, at the largest rank, and the neighbor search runs once per rank.
    """
    model = fit_model(train, max(ranks), max_terms)
    threshold_values = pa.array(sorted(set(thresholds)), pa.float64())

    def evaluate_rank(rank: int) -> DataFrame:
        scored = VoteClassifier(
            model.truncated(rank), neighbors, classes=classes
        ).classify(test)
        exploded = scored.select("label", "topic_score").withColumn(
            "threshold", F.explode(F.lit(threshold_values.to_pylist()))
        )
        predictions = exploded.select(
            "*", label_if(exceeds_threshold("topic_score", exploded.threshold), classes)
        )
        metrics = _evaluate_settings(
            predictions, "threshold", threshold_values, classes
        )
        return metrics.selectExpr(f"{rank} AS k", "*")

    return union_corpora(
        run_concurrently(train.sparkSession, evaluate_rank, sorted(set(ranks)))
    )


def rank_grid(grid: DataFrame, metric: str = "precision") -> DataFrame:
    """Sort results by ``metric`` and add ``grid_rank``. Ties go to higher ``k``, then threshold."""
    order_by = f"ORDER BY {metric} DESC NULLS LAST, k DESC, threshold DESC"
    return grid.selectExpr("*", f"row_number() OVER ({order_by}) AS grid_rank").orderBy(
        "grid_rank"
    )


def sweep_ranks(
    train: DataFrame,
    test: DataFrame,
    ranks: Sequence[int],
    max_terms: int = MAX_TERMS,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Compute metrics and ``auc`` for each rank ``k``, reusing a single factorization."""
    model = fit_model(train, max(ranks), max_terms)
    model = LsaModel(model.space, materialize(model.documents))

    def evaluate_rank(rank: int) -> DataFrame:
        scored = materialize(
            VoteClassifier(model.truncated(rank), classes=classes).classify(test)
        )
        auc = compute_roc_auc(scored, classes).scalar().alias("auc")
        return evaluate(scored, classes=classes).select(
            F.lit(rank).alias("k"), "*", auc
        )

    # Run sequentially so that only one search has its query vectors on disk at a time.
    return union_corpora([evaluate_rank(rank) for rank in ranks])


def neighbor_count_sweep(
    model: LsaModel,
    test: DataFrame,
    neighbor_counts: Sequence[int],
    classes: Classes = CLASSES,
) -> DataFrame:
    """Evaluate each ``n_neighbors`` value, reusing a single search at the largest value."""
    classifier = VoteClassifier(model, max(neighbor_counts), classes=classes)
    unique_counts = pa.array(sorted(set(neighbor_counts)), pa.int32())

    def score_top_n(n: int) -> Column:
        score = topic_score(classes.positive, f"slice(matches, 1, {n})")
        return F.struct(F.lit(n).alias("n_neighbors"), score.alias("topic_score"))

    def compute_votes(matches_df: DataFrame) -> DataFrame:
        scores_by_count = F.array(*map(score_top_n, unique_counts.to_pylist()))
        return matches_df.withColumn("votes", scores_by_count).drop("matches")

    scored = classifier.neighbors(test, compute_votes).select(
        "label", F.inline_outer("votes")
    )
    predictions = scored.select(
        "*", label_if(exceeds_threshold("topic_score", THRESHOLD), classes)
    )
    return _evaluate_settings(predictions, "n_neighbors", unique_counts, classes)


def sweep_vocabulary_sizes(
    train: DataFrame,
    test: DataFrame,
    vocab_sizes: Sequence[int],
    rank: int = RANK,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Return the vocabulary size, test token coverage and metrics for each ``max_terms``."""
    occurrences = test.selectExpr("explode(terms) AS term")

    def evaluate_vocab_size(max_terms: int) -> DataFrame:
        model = fit_model(train, rank, max_terms)
        vocabulary = F.broadcast(model.space.terms().select("term", "term_id"))
        coverage = occurrences.join(vocabulary, "term", "left").selectExpr(
            "try_divide(count(term_id), count(*))"
        )
        predictions = VoteClassifier(model, classes=classes).classify(test)
        return evaluate(predictions, classes=classes).select(
            F.lit(max_terms).alias("max_terms"),
            F.lit(len(model.space.vocabulary)).alias("n_terms"),
            coverage.scalar().alias("known_share"),
            "*",
        )

    return union_corpora(
        run_concurrently(train.sparkSession, evaluate_vocab_size, vocab_sizes)
    )


def cross_validate(
    df: DataFrame,
    n_folds: int,
    rank: int = RANK,
    max_terms: int = MAX_TERMS,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Evaluate each ``fold`` using a model and vocabulary fitted on the remaining folds."""
    folds_df = df.selectExpr("*", f"int(pmod(doc_id, {n_folds})) AS fold")

    def predict_fold(fold: int) -> DataFrame:
        model = fit_model(
            folds_df.filter(f"fold != {fold}").drop("fold"), rank, max_terms
        )
        return VoteClassifier(model, classes=classes).classify(
            folds_df.filter(f"fold = {fold}")
        )

    # Use a single thread so that each fit can reuse the driver memory freed by the previous one.
    predictions = union_corpora([predict_fold(fold) for fold in range(n_folds)])
    return evaluate(predictions, "fold", classes=classes)


def compare_recipes(
    raw_docs: DataFrame,
    lexicons: Lexicons,
    recipes: Sequence[CleaningRecipe] = RECIPES,
    rank: int = RANK,
    max_terms: int = MAX_TERMS,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Fit a model per cleaning recipe and return its size and metrics, keyed by ``extractor``.

    ``raw_docs`` has ``doc_id``, ``label``, raw ``text`` and a ``corpus`` of 'train' or 'test'.
    """

    def evaluate_recipe(recipe: CleaningRecipe) -> DataFrame:
        tokenized = materialize(extract_terms(raw_docs, lexicons, recipe))
        model = fit_model(
            tokenized.filter("corpus = 'train'").drop("corpus"), rank, max_terms
        )
        classifier = VoteClassifier(model, classes=classes)
        predictions = classifier.classify(tokenized.filter("corpus = 'test'"))
        return evaluate(predictions, classes=classes).select(
            F.lit(recipe.name).alias("extractor"),
            model.documents.selectExpr("count(*)").scalar().alias("n_docs"),
            F.lit(len(model.space.vocabulary)).alias("n_terms"),
            "*",
        )

    return union_corpora([evaluate_recipe(recipe) for recipe in recipes])
