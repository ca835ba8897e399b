"""Baseline classifiers that need no neighbour search, for comparison with k-NN voting."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.defaults import CLASSES, MAX_TERMS, Classes
from undertone.functions.scores import exceeds_threshold
from undertone.functions.vectors import unit
from undertone.operators.corpus import drop_short_docs
from undertone.operators.model import LsaModel, embed_rows
from undertone.operators.term_analysis import count_terms_by_class
from undertone.operators.voting import label_if


def classify_with_naive_bayes(
    train: DataFrame,
    test: DataFrame,
    max_terms: int = MAX_TERMS,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Classify distinct test rows, replacing ``terms`` with ``log_odds`` and ``predicted_label``.

    Uses multinomial naive Bayes with add-one smoothing of both the term counts and the prior.
    """
    term_counts, class_sizes = count_terms_by_class(
        drop_short_docs(train), max_terms, classes
    )

    def likelihood_sql(class_name: str) -> str:
        return f"(({class_name}_count + 1) / sum({class_name}_count + 1) OVER ())"

    log_likelihood_ratios = term_counts.selectExpr(
        "term",
        f"ln({likelihood_sql('positive')} / {likelihood_sql('negative')}) AS evidence",
    )
    other_cols = test.drop("terms").columns
    occurrences = test.selectExpr(*other_cols, "explode_outer(terms) AS term")
    prior_log_odds = f"ln({class_sizes.positive + 1} / {class_sizes.negative + 1})"
    scored = (
        occurrences.join(F.broadcast(log_likelihood_ratios), "term", "left")
        .groupBy(*other_cols)
        .agg(F.expr(f"{prior_log_odds} + coalesce(sum(evidence), 0D) AS log_odds"))
    )
    return scored.select("*", label_if(exceeds_threshold("log_odds", 0.0), classes))


def classify_with_logistic_regression(
    model: LsaModel,
    test: DataFrame,
    l2_penalty: float = 0.0005,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Classify test rows, replacing ``terms`` with ``probability`` and ``predicted_label``.

    Fits a logistic regression on the L2-normalized embeddings. The loss is the mean log loss plus
    ``l2_penalty`` times the sum of squared weights.
    """
    target = (F.col("label") == classes.positive).cast("double").alias("target")
    normalized = F.coalesce(
        unit("embedding"), F.expr(f"array_repeat(0D, {model.space.rank})")
    )
    features = array_to_vector(normalized).alias("features")
    other_cols = test.drop("terms").columns

    positive_rate = model.documents.agg(F.avg(target)).first()[0] or 0.0
    if positive_rate in (0.0, 1.0) or not model.space.rank:
        scored = test.select(*other_cols, F.lit(positive_rate).alias("probability"))
    else:
        regression = LogisticRegression(
            labelCol="target",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-9,
            maxIter=500,
        )
        lr_model = regression.fit(model.documents.select(target, features))
        predicted = lr_model.transform(
            embed_rows(model.space, test).select(*other_cols, features)
        )
        scored = predicted.select(
            *other_cols, vector_to_array("probability")[1].alias("probability")
        )
    return scored.select("*", label_if(F.col("probability") > 0.5, classes))
