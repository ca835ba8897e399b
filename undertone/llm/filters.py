"""Toxicity and quality filters, trained on a labeled subset of the documents.

``labels`` has the columns ``doc_id``, ``toxic`` and ``quality``. Each label is 0, 1 or null if
unknown. Labels in the held-out fold (20%) are never read, so it can be used for evaluation.

Both filters score the full text of each row without truncation and treat null text as empty.
Duplicate rows get the same result, empty input gives empty output, and other columns are unchanged.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.llm.examples import is_held_out, get_sample_texts
from undertone.llm.quality import (
    QualityModel,
    QualitySettings,
    StrengthQuantiles,
    fit_quality_model,
    build_preference_pairs,
    quality_score,
    sample_quality_labels,
)
from undertone.llm.rejection import text_mark, drop_rejected
from undertone.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity_model
from undertone.sources.workspace import ScratchTables, materialize

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityFilter:
    """Scores and filters documents with a toxicity model, using only each row's own text."""

    LABEL: ClassVar[str] = "toxic"
    model: ToxicityModel

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityFilter":
        """Train on documents labeled toxic. Other labels are only used to estimate the prior."""
        train_labels = labels.filter(~is_held_out())
        prior = train_labels.selectExpr("coalesce(avg(int(toxic = 1)), 0D)").first()[0]
        corpus = documents.filter(~is_held_out())
        return cls(
            fit_toxicity_model(
                corpus, train_labels.filter("toxic = 1"), prior, settings
            )
        )

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 for toxic)."""
        return _with_prediction(documents, self.model.score("text"), TOXICITY_THRESHOLD)

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the non-toxic rows, keeping all columns."""
        return documents.filter(self.model.score("text") < TOXICITY_THRESHOLD)


@dataclass(frozen=True)
class QualityFilter:
    """Scores documents with a quality model and drops the lowest-scoring fraction.

    Attributes:
        model: computes each document's ``strength``, its raw quality score.
        judged: size-bounded sample of quality labels, with their strengths.
        drop_share: cutoff quantile. Defaults to the quantile that best fits the labels, so nothing
            is dropped from a corpus with no low-quality documents.
    """

    LABEL: ClassVar[str] = "quality"
    model: QualityModel
    judged: DataFrame
    drop_share: float | None = None

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
        drop_share: float | None = None,
    ) -> "QualityFilter":
        """Train on preference pairs that rank a high-quality document above a low-quality one."""
        sampled_labels = sample_quality_labels(
            labels.filter(~is_held_out()), settings.max_per_class
        )
        with ScratchTables(documents.sparkSession, "quality") as scratch:
            examples = scratch.keep(get_sample_texts(documents, sampled_labels))
            preferences = build_preference_pairs(sampled_labels, settings.partners)
            model = fit_quality_model(examples, preferences, settings)
            strengths = examples.select(
                "doc_id", model.strength("text").alias("strength")
            )
            scored_labels = materialize(
                strengths.join(F.broadcast(sampled_labels), "doc_id")
            )
        return cls(model, scored_labels, drop_share)

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 for high quality)."""
        strength = self.model.strength("text").alias("strength")
        strengths = materialize(documents.select("doc_id", strength))
        score = quality_score(
            F.col("strength"), self._cut(strengths), QUALITY_THRESHOLD
        )
        return _with_prediction(strengths, score, QUALITY_THRESHOLD)

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the high-quality rows, keeping all columns. Each text is scored only once."""
        strength = self.model.strength("text").alias("strength")
        with ScratchTables(documents.sparkSession, "quality") as scratch:
            strengths = scratch.keep(documents.select("doc_id", text_mark(), strength))
            low_quality = strengths.filter(F.col("strength") < self._cut(strengths))
            return drop_rejected(documents, low_quality)

    def _cut(self, strengths: DataFrame) -> float:
        quantiles = StrengthQuantiles.of(strengths)
        fraction = (
            quantiles.best_share(self.judged)
            if self.drop_share is None
            else self.drop_share
        )
        return quantiles.cut(fraction)


def _with_prediction(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = df.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
