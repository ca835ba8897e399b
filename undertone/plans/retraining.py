"""Retrain on moderator reviews and promote the new model if its metrics do not regress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.defaults import CLASSES, NEIGHBORS, THRESHOLD, Classes
from undertone.operators.corpus import assign_doc_ids, with_terms
from undertone.operators.evaluation import confusion_counts, with_precision_recall
from undertone.operators.model import fit_model
from undertone.operators.voting import VoteClassifier
from undertone.sources.models import load_model, save_model, resolve_model_version
from undertone.sources.workspace import materialize


def retrain_from_reviews(
    lines: DataFrame,
    reviewed: DataFrame,
    test: DataFrame,
    model_path: str,
    output: str,
    neighbors: int = NEIGHBORS,
    threshold: float = THRESHOLD,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Fit a candidate with the current model's settings and return a comparison of the two.

    The candidate is promoted to the next version under ``model_path`` only if neither precision nor
    recall regresses. Earlier versions remain loadable.

    Args:
        lines: ``doc_id``, ``label`` and cleaned ``text`` of the training lines.
        reviewed: ``comment_id``, ``label`` and ``terms`` of each distinct reviewed comment.
        test: ``query_id``, ``label`` and ``terms`` of the held-out lines.
        model_path: path of the model currently being served.
        output: new directory for the ``candidate`` model, the ``comparison`` and the document
            lineage (``origins``). Document ids are reassigned with comments last, so that comments
            win ties.
        neighbors: number of nearest neighbours that vote on each held-out line.
        threshold: score above which a line is flagged.
        classes: names of the two classes.
    """
    spark = lines.sparkSession
    current_version = resolve_model_version(spark, model_path)
    settings = current_version.facts()

    train_docs = with_terms(lines).selectExpr(
        "false AS is_comment", "doc_id AS id", "label", "terms"
    )
    reviewed_docs = reviewed.selectExpr(
        "true AS is_comment", "comment_id AS id", "label", "terms"
    )
    corpus = assign_doc_ids(train_docs.union(reviewed_docs), "is_comment", "id")
    corpus.select("doc_id", "is_comment", "id").write.parquet(f"{output}/origins")
    candidate_model = fit_model(corpus.select("doc_id", "label", "terms"), **settings)
    save_model(candidate_model, f"{output}/candidate", **settings)

    paths = {"current": current_version.path, "candidate": f"{output}/candidate"}
    models = {name: load_model(spark, path) for name, path in paths.items()}
    predictions = {
        name: materialize(
            VoteClassifier(model, neighbors, threshold, classes).classify(test)
        )
        for name, model in models.items()
    }
    is_flagged, is_positive = (
        F.col(name) == classes.positive for name in ("predicted_label", "label")
    )
    is_correct = is_flagged == is_positive

    def evaluate_model(name: str, other_name: str) -> DataFrame:
        other_results = predictions[other_name].select(
            "query_id", is_correct.alias("rival_is_right")
        )
        n_only_correct = F.count_if(is_correct & ~F.col("rival_is_right")).alias(
            "n_only_right"
        )
        joined = predictions[name].join(other_results, "query_id")
        counts = joined.agg(*confusion_counts(classes), n_only_correct)
        return with_precision_recall(counts).select(
            F.lit(name).alias("model"),
            F.lit(models[name].documents.count()).cast("bigint").alias("n_docs"),
            *counts.drop("n_only_right").columns,
            "precision",
            "recall",
            "n_only_right",
        )

    metrics = materialize(
        evaluate_model("current", "candidate").union(
            evaluate_model("candidate", "current")
        )
    )
    candidate, current = metrics.fillna(0.0).orderBy("model").collect()
    should_promote = (
        candidate.precision >= current.precision and candidate.recall >= current.recall
    )
    is_served = F.col("model") == ("candidate" if should_promote else "current")
    comparison = metrics.withColumn("served", is_served)
    comparison.write.parquet(f"{output}/comparison")
    if should_promote:
        save_model(models["candidate"], model_path, **settings)
    return comparison
