"""Queries for tuning the classifier's hyperparameters."""

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import tuning
from undertone.plans.tuning import build_train_test_lines, tune_from_raw_files
from undertone.queries.inputs import fitted_model, held_out_lines, training_lines
from undertone.sources.lexicons import read_lexicon_tables
from undertone.sources.tables import read_table
from undertone.sources.workspace import make_scratch_path

SWEPT_RANKS = (17, 18, 50, 150)
SWEPT_NEIGHBOR_COUNTS = (1, 3, 5, 10, 20, 50, 100)
SWEPT_VOCABULARY_SIZES = (1_000, 10_000, 200_000)
FOLDS = 5


def tune_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out precision and recall for every rank and threshold in the grid."""
    return tuning.tune_grid(
        training_lines(spark, data_dir), held_out_lines(spark, data_dir)
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the grid search results by descending precision."""
    return tuning.rank_grid(tune_grid(spark, data_dir))


def rank_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each grid search result: ranking, hyperparameters, precision and recall."""
    ranked = tune_classifier(spark, data_dir)
    return ranked.select("grid_rank", "k", "threshold", "precision", "recall")


def raw_files_to_ranked_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw comment files, stage the output and return its ranked grid search results."""
    files = read_table(spark, data_dir, "comment_files")
    lexicons = read_lexicon_tables(spark, data_dir)
    return tune_from_raw_files(files, lexicons, make_scratch_path(spark, "hand-off"))


def rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare confusion matrix counts and ROC AUC across SVD ranks."""
    train = training_lines(spark, data_dir)
    test = held_out_lines(spark, data_dir)
    return tuning.sweep_ranks(train, test, SWEPT_RANKS)


def neighbor_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision and recall across k-NN neighbor counts."""
    model = fitted_model(spark, data_dir)
    test = held_out_lines(spark, data_dir)
    return tuning.neighbor_count_sweep(model, test, SWEPT_NEIGHBOR_COUNTS)


def vocabulary_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare term coverage and classification quality across vocabulary sizes."""
    train = training_lines(spark, data_dir)
    test = held_out_lines(spark, data_dir)
    return tuning.sweep_vocabulary_sizes(train, test, SWEPT_VOCABULARY_SIZES)


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate precision and recall with five-fold cross-validation on the full training corpus."""
    return tuning.cross_validate(training_lines(spark, data_dir), FOLDS)


def compare_term_extractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers trained on the comment files with each of the three cleaning recipes."""
    lines = build_train_test_lines(read_table(spark, data_dir, "comment_files"))
    return tuning.compare_recipes(lines, read_lexicon_tables(spark, data_dir))
