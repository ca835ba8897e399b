"""Text classification by score-weighted k-nearest-neighbor voting over the training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.defaults import CLASSES, NEIGHBORS, THRESHOLD, Classes
from undertone.functions.scores import exceeds_threshold, share
from undertone.functions.vectors import dot, unit
from undertone.operators.joins import broadcast_if_small
from undertone.operators.model import LsaModel
from undertone.operators.nearest import Digest, NearestIndex, explode_ranked_matches
from undertone.operators.search import build_document_index
from undertone.operators.tfidf import compute_tfidf_weights
from undertone.sources.workspace import materialize


def sum_match_scores(matches: str = "matches") -> Column:
    """Sum the scores in the ``matches`` array."""
    return F.expr(f"aggregate({matches}.score, 0D, (total, score) -> total + score)")


def topic_score(topic: Column | str, matches: str = "matches") -> Column:
    """Return the fraction of the total score in ``matches`` from documents labeled ``topic``.

    Negative scores are included, so the result can fall outside [0, 1]. It is null if the scores
    sum to zero or there are no matches. ``matches`` can be any SQL expression for a match array.
    """
    topic_total = F.aggregate(
        F.expr(matches),
        F.lit(0.0),
        lambda acc, match: F.when(match.label == topic, acc + match.score).otherwise(
            acc
        ),
    )
    return share(topic_total, sum_match_scores(matches))


def label_if(is_positive: Column, classes: Classes = CLASSES) -> Column:
    """Return ``predicted_label``: the positive class if ``is_positive``, otherwise the negative."""
    label = F.when(is_positive, classes.positive).otherwise(classes.negative)
    return label.alias("predicted_label")


class VoteClassifier:
    """Weighted k-NN classifier for ``terms`` arrays. An instance can be reused across batches.

    Neighbors are ranked by dot product, which favors long documents, or by cosine similarity if
    ``cosine`` is set.
    """

    def __init__(
        self,
        model: LsaModel,
        neighbors: int = NEIGHBORS,
        threshold: float = THRESHOLD,
        classes: Classes = CLASSES,
        cosine: bool = False,
    ):
        self._space = model.space
        self._index = build_document_index(model, neighbors, cosine)
        self._threshold = threshold
        self.classes = classes
        self._cosine = cosine

    def neighbors(self, df: DataFrame, postprocess: Digest | None = None) -> DataFrame:
        """Replace ``terms`` with ``matches``: each neighbor's ``doc_id``, ``label`` and ``score``.

        If given, ``postprocess`` then transforms the matches; see :meth:`NearestIndex.search`.
        """
        queries = self._space.project(df).drop("terms")
        if self._cosine:
            queries = queries.withColumn("vector", unit("vector"))
        return self._index.search(queries, digest=postprocess)

    def vote(self, matches_df: DataFrame) -> DataFrame:
        """Add ``topic_score`` and ``predicted_label`` to rows with ``matches``."""
        scored = matches_df.withColumn(
            "topic_score", topic_score(self.classes.positive)
        )
        return scored.select(
            "*",
            label_if(exceeds_threshold("topic_score", self._threshold), self.classes),
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``topic_score`` and ``predicted_label``, preserving all rows."""
        return self.neighbors(
            df, lambda matches_df: self.vote(matches_df).drop("matches")
        )


def score_by_topic(
    model: LsaModel, df: DataFrame, neighbors: int = NEIGHBORS
) -> DataFrame:
    """Replace ``terms`` with one row per training label (``topic``) and its ``topic_score``."""
    topics = materialize(model.documents.selectExpr("label AS topic").distinct())
    matches_by_topic = (
        VoteClassifier(model, neighbors).neighbors(df).join(broadcast_if_small(topics))
    )
    return matches_by_topic.withColumn("topic_score", topic_score(F.col("topic"))).drop(
        "matches"
    )


def compute_term_contributions(
    model: LsaModel,
    df: DataFrame,
    neighbors: int = NEIGHBORS,
    classes: Classes = CLASSES,
) -> DataFrame:
    """Decompose each row's topic score into a ``contribution`` per in-vocabulary ``term``.

    For fixed neighbors, the score is linear in the row's weights. A term contributes its weight
    times ``dot(V[t], pull)``, normalized by the total match score, where ``pull`` is the sum of
    the positive neighbors' embeddings.
    """
    space = model.space
    passthrough_cols = df.drop("terms").columns
    items = model.documents.select(
        "doc_id",
        F.col("embedding").alias("vector"),
        F.when(F.col("label") == classes.positive, F.col("embedding")).alias("pull"),
    )
    matches_df = NearestIndex(items, space.rank, neighbors, "doc_id").search(
        space.project(df)
    )
    positive_sum_sql = f"""
        aggregate(array_compact(matches.pull), array_repeat(0D, {space.rank}),
                  (total, pull) -> zip_with(total, pull, (x, y) -> x + y)) AS pull
    """
    scale = share(F.lit(1.0), sum_match_scores()).alias("scale")
    terms = space.terms()
    weights = compute_tfidf_weights(
        matches_df.select(*passthrough_cols, "terms", F.expr(positive_sum_sql), scale),
        terms,
    )
    term_vectors = weights.join(F.broadcast(terms.select("term_id", "v")), "term_id")
    contribution = (dot("pull", "v") * F.expr("weight * scale")).alias("contribution")
    return term_vectors.filter("scale IS NOT NULL").select(
        *passthrough_cols, "term", contribution
    )


def compute_voter_influence(
    classifier: VoteClassifier, labeled_df: DataFrame
) -> DataFrame:
    """Count each training document's votes and how many of them supported a misclassification."""
    predictions = classifier.vote(
        classifier.neighbors(labeled_df.selectExpr("label AS truth", "terms"))
    )
    votes = explode_ranked_matches(predictions, "doc_id", "label", "score")
    return votes.groupBy("doc_id", "label").agg(
        F.expr("count(*) AS n_votes"),
        F.expr("count_if(rank = 1) AS n_first"),
        F.expr(
            "count_if(predicted_label = label AND predicted_label != truth) AS n_misled"
        ),
        F.expr("sum(score) AS score_sum"),
    )
