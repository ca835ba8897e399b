"""Jobs that write a matrix or a model, or apply a saved model to cleaned comments."""

from pyspark.sql import DataFrame

from undertone.defaults import MAX_TERMS, RANK
from undertone.operators.corpus import apply_updates, drop_short_docs, with_terms
from undertone.operators.model import REFRESH_TOLERANCE, LsaModel, embed_rows, fit_model
from undertone.operators.tfidf import DocumentTermMatrix, compute_tfidf_weights
from undertone.operators.vocabulary import build_vocabulary
from undertone.operators.voting import VoteClassifier
from undertone.sources.models import load_model, save_model, resolve_model_version
from undertone.sources.tables import overwrite_table
from undertone.sources.workspace import materialize


def write_matrix(
    df: DataFrame, output: str, max_terms: int = MAX_TERMS
) -> DocumentTermMatrix:
    """Build a TF-IDF matrix from the ``terms`` column, write it as three tables and return it."""
    documents = drop_short_docs(df)
    vocabulary = overwrite_table(
        build_vocabulary(documents, max_terms), f"{output}/vocabulary"
    )
    return DocumentTermMatrix(
        overwrite_table(documents.drop("terms"), f"{output}/documents"),
        vocabulary,
        overwrite_table(
            compute_tfidf_weights(documents, vocabulary), f"{output}/entries"
        ),
    )


def train_model(
    lines: DataFrame,
    model_path: str,
    rank: int = RANK,
    max_terms: int = MAX_TERMS,
    tolerance: float | None = None,
) -> LsaModel:
    """Fit a model on cleaned lines (``doc_id``, ``label``, ``text``) and save it."""
    model = fit_model(with_terms(lines), rank, max_terms, tolerance)
    save_model(model, model_path, rank, max_terms)
    return model


def refresh_model(
    lines: DataFrame,
    updates: DataFrame,
    model_path: str,
    rank: int | None = None,
    max_terms: int | None = None,
) -> LsaModel:
    """Refit the model on the updated corpus and save it as a new version.

    Settings default to those of the saved version. The fit is warm-started from the saved concepts,
    so the singular values converge to within 1% in a few iterations.
    """
    version = resolve_model_version(lines.sparkSession, model_path)
    saved_model = load_model(lines.sparkSession, version.path)
    settings = version.facts()
    rank = rank or settings["rank"]
    max_terms = max_terms or settings["max_terms"]
    corpus = with_terms(materialize(apply_updates(lines, updates)))
    model = fit_model(
        corpus, rank, max_terms, REFRESH_TOLERANCE, start=saved_model.space
    )
    save_model(model, model_path, rank, max_terms)
    return model


def score_comments(
    comments: DataFrame, model_path: str, output: str, **settings
) -> DataFrame:
    """Classify comments with a saved model, write the predictions and return the table.

    The ``terms`` column is replaced by ``topic_score`` and ``predicted_label``. ``settings`` are
    passed to :class:`undertone.operators.voting.VoteClassifier`.
    """
    classifier = VoteClassifier(
        load_model(comments.sparkSession, model_path), **settings
    )
    return overwrite_table(classifier.classify(comments), output)


def embed_comments(comments: DataFrame, model_path: str, output: str) -> DataFrame:
    """Write the comments with ``terms`` replaced by ``embedding`` and return the table."""
    space = load_model(comments.sparkSession, model_path).space
    return overwrite_table(embed_rows(space, comments), output)
