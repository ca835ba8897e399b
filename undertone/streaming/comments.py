"""Streaming jobs over the live comment feed.

Each comment is counted exactly once, however late it or a duplicate arrives. That rules out a
watermark: every id stays in the deduplication state, and late comments update the aggregates for
their event-time hour or day.
"""

from abc import abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.defaults import CLASSES, NEIGHBORS, THRESHOLD, TOP_N, Classes
from undertone.functions.scores import level
from undertone.functions.times import utc_day, utc_hour
from undertone.operators.cleaning import extract_terms
from undertone.operators.corpus import deduplicate_comments, drop_short_docs
from undertone.operators.evaluation import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_precision_recall,
)
from undertone.operators.nearest import NearestIndex, explode_ranked_matches
from undertone.operators.partitioning import run_concurrently
from undertone.operators.vocabulary import fit_idf, term_statistics
from undertone.operators.voting import VoteClassifier
from undertone.operators.windows import top_n_per_group
from undertone.plans.maintenance import SNAPSHOT_INTERVAL, STATISTICS_TABLE
from undertone.sources.increments import TableSpec
from undertone.sources.lexicons import Lexicons
from undertone.sources.workspace import materialize
from undertone.streaming.job import StreamJob


def _sum_by(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that merges batches by grouping on ``key`` and summing other columns."""

    def sum_columns(df: DataFrame) -> DataFrame:
        sums = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in df.drop(key).columns
        ]
        return df.groupBy(key).agg(*sums)

    return sum_columns


class CommentJob(StreamJob):
    """Base job that deduplicates comments and cleans them with lexicons pinned on the first run."""

    # Columns to select besides ``comment_id`` and ``text``, and the input filter condition.
    columns: tuple[str, ...] = ()
    condition = "true"

    def __init__(self, path: str, lexicons: Lexicons, tables: Mapping[str, TableSpec]):
        spark = lexicons.stopwords.sparkSession
        lexicon_tables = lexicons.tables().items()
        super().__init__(spark, path, tables)
        pinned_tables = run_concurrently(
            spark, lambda item: self.pin_table(*item), lexicon_tables
        )
        self._lexicons = Lexicons(*pinned_tables)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        filtered_df = stream_df.filter(self.condition).select(
            "comment_id", *self.columns, "text"
        )
        return deduplicate_comments(filtered_df)

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return self.changes_from_terms(
            extract_terms(batch_df, self._lexicons, redeliveries=False)
        )

    @abstractmethod
    def changes_from_terms(self, comments_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to append to each table, given new comments and their ``terms``."""


class CleanComments(CommentJob):
    """Maintain a table with each comment's ``clean_text``."""

    columns = ("label",)

    def __init__(self, path: str, lexicons: Lexicons):
        cleaned_spec = TableSpec("comment_id bigint, label string, clean_text string")
        super().__init__(path, lexicons, {"cleaned": cleaned_spec})

    def changes_from_terms(self, comments_df: DataFrame) -> dict[str, DataFrame]:
        clean_text = F.array_join("terms", " ").alias("clean_text")
        return {"cleaned": comments_df.select("comment_id", "label", clean_text)}

    def result(self) -> DataFrame:
        return self.store.read("cleaned")


class ClassificationJob(CommentJob):
    """Base job that classifies with the model version and settings pinned on the first run."""

    tables: Mapping[str, TableSpec]

    def __init__(
        self,
        path: str,
        lexicons: Lexicons,
        model_path: str,
        neighbors: int = NEIGHBORS,
        threshold: float = THRESHOLD,
        classes: Classes = CLASSES,
    ):
        super().__init__(path, lexicons, self.tables)
        settings = {"neighbors": neighbors, "threshold": threshold}
        model = self.pin_model(model_path, **settings, **asdict(classes))
        self._classifier = VoteClassifier(model, **settings, classes=classes)


class ScoreComments(ClassificationJob):
    """Maintain a table with each comment's ``topic_score`` and ``predicted_label``."""

    columns = ("article_id",)
    tables = {
        "predictions": TableSpec(
            "comment_id bigint, article_id bigint, topic_score double, predicted_label string"
        )
    }

    def changes_from_terms(self, comments_df: DataFrame) -> dict[str, DataFrame]:
        return {"predictions": self._classifier.classify(comments_df)}

    def result(self) -> DataFrame:
        return self.store.read("predictions")


class TermStatistics(CommentJob):
    """Maintain per-term counts. IDF is computed on read because each new document changes it."""

    def __init__(self, path: str, lexicons: Lexicons):
        super().__init__(path, lexicons, {"statistics": STATISTICS_TABLE})

    def changes_from_terms(self, comments_df: DataFrame) -> dict[str, DataFrame]:
        return {"statistics": term_statistics(drop_short_docs(comments_df))}

    def result(self) -> DataFrame:
        return fit_idf(self.store.read("statistics"))


class HourlyFlagRates(ClassificationJob):
    """Track the flag rate per posting hour, with precision and recall on reviewed comments."""

    columns = ("label", "posted_at")
    condition = "posted_at IS NOT NULL"
    tables = {
        "hours": TableSpec(
            "hour_start timestamp, n_comments bigint, n_flagged bigint, "
            + ", ".join(f"{name} bigint" for name in CONFUSION_COLUMNS),
            _sum_by("hour_start"),
        )
    }

    def changes_from_terms(self, comments_df: DataFrame) -> dict[str, DataFrame]:
        classes = self._classifier.classes
        predictions_df = self._classifier.classify(comments_df)
        hourly_counts_df = predictions_df.groupBy(
            utc_hour("posted_at").alias("hour_start")
        ).agg(
            F.expr("count(*) AS n_comments"),
            F.count_if(F.col("predicted_label") == classes.positive).alias("n_flagged"),
            *confusion_counts(classes),
        )
        return {"hours": hourly_counts_df}

    def result(self) -> DataFrame:
        rates_df = self.store.read("hours").selectExpr(
            "hour_start",
            "n_comments",
            "n_flagged",
            "n_flagged / n_comments AS flag_rate",
            *CONFUSION_COLUMNS,
        )
        return with_precision_recall(rates_df)


def _get_first_seen_days(occurrences_df: DataFrame) -> DataFrame:
    return occurrences_df.groupBy("term").agg(F.min("day").alias("day"))


class VocabularyDrift(CommentJob):
    """Track the out-of-vocabulary (OOV) rate and the number of new OOV terms per posting day."""

    columns = ("posted_at",)
    condition = "posted_at IS NOT NULL"

    def __init__(self, path: str, lexicons: Lexicons, vocabulary: DataFrame):
        daily_schema = "day date, n_comments bigint, n_terms bigint, n_unknown bigint, n_first_seen bigint"
        first_seen_spec = TableSpec(
            "term string, day date", _get_first_seen_days, SNAPSHOT_INTERVAL, key="term"
        )
        tables = {
            "days": TableSpec(daily_schema, _sum_by("day")),
            "first_seen": first_seen_spec,
        }
        super().__init__(path, lexicons, tables)
        self._known = F.broadcast(
            self.pin_table("terms", vocabulary.select("term", "term_id"))
        )

    def changes_from_terms(self, comments_df: DataFrame) -> dict[str, DataFrame]:
        occurrences_df = comments_df.select(
            utc_day("posted_at").alias("day"),
            F.posexplode_outer("terms").alias("position", "term"),
        ).join(self._known, "term", "left")
        counts_df = materialize(
            occurrences_df.groupBy(
                "day", F.expr("if(term_id IS NULL, term, NULL) AS term")
            ).agg(
                F.expr("count_if(coalesce(position, 0) = 0) AS n_comments"),
                F.expr("count(position) AS n_terms"),
                F.expr("count(position) - count(term_id) AS n_unknown"),
            )
        )
        first_seen_updates_df = materialize(
            _get_first_seen_days(counts_df.filter("term IS NOT NULL"))
            .join(self.store.read("first_seen").toDF("term", "old_day"), "term", "left")
            .filter("old_day IS NULL OR day < old_day")
        )
        # If a term's first-seen day moves earlier, increment the new day and decrement the old one.
        deltas_df = first_seen_updates_df.selectExpr(
            "stack(2, day, 1L, old_day, -1L) AS (day, n_first_seen)"
        )
        daily_df = counts_df.drop("term").unionByName(
            deltas_df.dropna(), allowMissingColumns=True
        )
        return {
            "days": _sum_by("day")(daily_df),
            "first_seen": first_seen_updates_df.drop("old_day"),
        }

    def result(self) -> DataFrame:
        return self.store.read("days").selectExpr(
            "day",
            "n_comments",
            "n_terms",
            "n_unknown",
            "try_divide(n_unknown, n_terms) AS unknown_share",
            "n_first_seen",
        )


def _get_top_matches(matches: DataFrame, n: int) -> DataFrame:
    sort_order = [level("score").desc(), F.desc("comment_id")]
    return top_n_per_group(matches, ["request_id"], sort_order, n)


class StandingSearches(CommentJob):
    """Maintain the running top ``n`` comments matching the ``terms`` of each ``request_id``."""

    def __init__(
        self,
        path: str,
        lexicons: Lexicons,
        model_path: str,
        requests: DataFrame,
        n: int = TOP_N,
    ):
        schema = "request_id bigint, rank int, comment_id bigint, score double"
        super().__init__(
            path,
            lexicons,
            {"matches": TableSpec(schema, partial(_get_top_matches, n=n))},
        )
        self._space = self.pin_model(model_path, n=n).space
        self._n = n
        pinned_requests_df = self.pin_table(
            "requests", requests.select("request_id", "terms")
        )
        self._probes = materialize(
            self._space.project(pinned_requests_df).drop("terms")
        )

    def changes_from_terms(self, comments_df: DataFrame) -> dict[str, DataFrame]:
        vectors_df = self._space.embed(comments_df, "vector").drop("terms")
        matches_df = NearestIndex(
            vectors_df, self._space.rank, self._n, "comment_id"
        ).search(self._probes)
        return {"matches": explode_ranked_matches(matches_df, "comment_id", "score")}

    def result(self) -> DataFrame:
        return self.store.read("matches")
