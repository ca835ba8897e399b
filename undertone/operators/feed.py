"""Reports on the comment feed. Input comments must already be deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.defaults import CLASSES, TOP_N, Classes
from undertone.functions.scores import level
from undertone.functions.times import utc_day
from undertone.functions.vectors import argmax_abs, unit
from undertone.operators.nearest import explode_ranked_matches
from undertone.operators.search import knn_self_join
from undertone.sources.workspace import materialize


def article_flag_report(
    predictions: DataFrame, classes: Classes = CLASSES
) -> DataFrame:
    """Report each article's comment counts, flag rate, mean score and top-scoring comment."""
    sort_key = F.when(
        F.isnotnull("topic_score"), F.struct(level("topic_score"), "comment_id")
    )
    n_flagged = F.count_if(F.col("predicted_label") == classes.positive)
    return (
        predictions.filter("article_id IS NOT NULL")
        .groupBy("article_id")
        .agg(
            F.expr("count(*) AS n_comments"),
            F.expr("count(topic_score) AS n_scored"),
            n_flagged.alias("n_flagged"),
            (n_flagged / F.count("*")).alias("flag_rate"),
            F.expr("avg(topic_score) AS mean_score"),
            F.max_by("comment_id", sort_key).alias("top_comment_id"),
        )
    )


def daily_concept_trends(embedded: DataFrame) -> DataFrame:
    """Count comments per day and dominant concept, with daily share and day-over-day change."""
    dated = embedded.filter("posted_at IS NOT NULL").select(
        utc_day("posted_at").alias("day"), argmax_abs("embedding").alias("concept")
    )
    # Filter on the count, since a pushed-down predicate would make Spark embed every comment again.
    counts = dated.groupBy("day", "concept").agg(F.expr("count(concept) AS n_comments"))
    prev_day_window = "PARTITION BY concept ORDER BY unix_date(day) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return counts.filter("n_comments > 0").selectExpr(
        "*",
        "n_comments / sum(n_comments) OVER (PARTITION BY day) AS share",
        f"n_comments - coalesce(sum(n_comments) OVER ({prev_day_window}), 0) AS n_change",
    )


def related_articles(embedded: DataFrame, rank: int, n: int = TOP_N) -> DataFrame:
    """Find each article's ``n`` nearest articles by cosine similarity of summed comment embeddings."""
    sums_sql = ", ".join(f"sum(embedding[{concept}])" for concept in range(rank))
    article_totals = (
        embedded.filter("article_id IS NOT NULL")
        .groupBy("article_id")
        .agg(F.expr(f"CAST(array({sums_sql}) AS array<double>) AS total"))
    )
    articles = materialize(
        article_totals.select("article_id", unit("total").alias("vector"))
    )
    matched = knn_self_join(articles, rank, n, "article_id")
    return explode_ranked_matches(matched, "article_id AS related_article_id", "score")
