"""Toxicity scoring with positive-unlabelled (PU) learning.

No negative labels are needed. Given the class prior (the known toxic fraction of unlabelled text),
the negative-class risk is the risk on unlabelled text minus the prior times that on toxic text.
Clamping this estimate at zero prevents overfitting. See
Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017).

The model is linear in hashed features (``cues``): whole words, and word prefixes, which cover all
inflections of a stem.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from undertone.kernels.arrays import to_lists
from undertone.llm.batches import (
    flatten_lists,
    map_slices,
    parent_indices,
    sanitize_text,
)
from undertone.llm.examples import sample_ids, get_sample_texts
from undertone.llm.shingles import hash_spans, split_words
from undertone.sources.workspace import ScratchTables

FEATURE_HASH_BITS = 22

TRAINING_STEPS = 300
LEARNING_RATE = 0.3
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.99

SPARSE_ROW_TYPE = "struct<columns: array<int>, values: array<float>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for feature extraction, feature selection, regularization and sampling.

    Attributes:
        stem_bytes: word prefix lengths, in bytes.
        padding_words: smoothing added to a text's word count when computing rates per 100 words.
        min_lift: minimum ratio of a feature's rate in confirmed texts to that in unlabelled texts.
        min_evidence: minimum z-score of the difference between those rates.
        most_uses: per-text cap on a feature's occurrences per 200 words during feature selection.
        weight_decay: L2 regularization strength.
        max_confirmed: maximum number of confirmed documents to train on.
        max_unlabelled: maximum number of unlabelled documents to train on.
    """

    stem_bytes: tuple[int, ...] = (4, 6)
    padding_words: int = 20
    min_lift: float = 2
    min_evidence: float = 2.5
    most_uses: float = 3
    weight_decay: float = 3e-6
    max_confirmed: int = 4000
    max_unlabelled: int = 12_000


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model with a bias and one weight per selected feature hash in ``cues``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    settings: ToxicitySettings

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1, where 0.5 or more is toxic. Null and empty texts score lowest."""

        def score_slice(texts: pa.Array) -> pa.Array:
            rows, columns, values = _build_feature_matrix(
                texts, self.cues, self.settings
            )
            logits = (
                np.bincount(rows, values * self.weights[columns], len(texts))
                + self.bias
            )
            return pa.array(_sigmoid(logits))

        return map_slices(score_slice, sanitize_text(text), "double")


def fit_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on samples of the confirmed toxic documents and of the full corpus.

    Texts are deduplicated within each sample. With no confirmed documents, or with a prior of 0,
    the model classifies nothing as toxic.

    Args:
        documents: the corpus, with ``doc_id`` and ``text``. Rows with a null ID are ignored.
        confirmed: the ``doc_id`` of documents known to be toxic.
        prior: the fraction of all documents that are toxic, confirmed or not.
        settings: hyperparameters, including sample size limits. Only a sparse matrix of sampled
            documents by selected features is collected to the driver, regardless of text length.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share from 0 to 1, not {prior}.")
    positive = sample_ids(confirmed, settings.max_confirmed, "confirmed")
    unlabelled = sample_ids(documents, settings.max_unlabelled, "unlabelled")
    with ScratchTables(documents.sparkSession, "toxicity") as scratch:
        sample = scratch.keep(
            positive.selectExpr("*", "true AS confirmed").union(
                unlabelled.selectExpr("*", "false")
            )
        )
        texts = F.broadcast(sample).join(get_sample_texts(documents, sample), "doc_id")
        deduplicated = texts.select(
            "confirmed", sanitize_text("text").alias("text")
        ).distinct()
        examples = scratch.keep(deduplicated)

        features = _select_features(examples, settings)
        sort_key = F.xxhash64("text").alias("order")
        row = _sparse_row(features, settings)
        table = examples.select("confirmed", sort_key, row).select(
            "confirmed", "order", "row.*"
        )
        table = table.toArrow().sort_by(
            [("confirmed", "ascending"), ("order", "ascending")]
        )

    (columns, sizes), (values, _) = flatten_lists(table["columns"]), flatten_lists(
        table["values"]
    )
    matrix = parent_indices(sizes), columns, values, len(features)
    is_confirmed = table["confirmed"].to_numpy()
    params = minimize_pu_risk(*matrix, is_confirmed, prior, settings.weight_decay)
    return ToxicityModel(features, params[:-1], float(params[-1]), settings)


def minimize_pu_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    n_features: int,
    is_confirmed: np.ndarray,
    prior: float,
    weight_decay: float = ToxicitySettings.weight_decay,
) -> np.ndarray:
    """Fit on a sparse COO matrix and return ``n_features`` non-negative weights, then the bias.

    With ``p`` the sigmoid of an example's logit, Adam minimizes
    ``prior * mean_confirmed(1 - p) + max(0, mean_unlabelled(p) - prior * mean_confirmed(p))``.
    """
    pos_weights = prior * is_confirmed / max(is_confirmed.sum(), 1)
    neg_weights = ~is_confirmed / max((~is_confirmed).sum(), 1) - pos_weights
    params, moment1, moment2 = np.zeros((3, n_features + 1))
    params[-1] = -1
    for step in range(1, TRAINING_STEPS + 1):
        logits = (
            np.bincount(rows, values * params[columns], len(is_confirmed)) + params[-1]
        )
        probs = _sigmoid(logits)
        neg_risk = np.sum(neg_weights * probs)
        logit_grads = (
            ((neg_risk >= 0) * neg_weights - pos_weights) * probs * (1 - probs)
        )
        weight_grads = np.bincount(columns, values * logit_grads[rows], n_features)
        gradient = np.append(
            weight_grads + weight_decay * params[:-1], logit_grads.sum()
        )

        moment1 += (1 - MOMENTUM) * (gradient - moment1)
        moment2 += (1 - SQUARE_MOMENTUM) * (gradient**2 - moment2)
        rms = np.sqrt(moment2 / (1 - SQUARE_MOMENTUM**step)) + 1e-9
        params -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * moment1
            / (1 - MOMENTUM**step)
            / rms
        )
        # Clamp weights at zero so that benign words cannot offset toxic ones.
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _select_features(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Return the sorted hashes of features significantly more frequent in confirmed documents."""
    counts = examples.selectExpr(
        "count_if(confirmed)", "count_if(NOT confirmed)"
    ).first()
    n_confirmed, n_unlabelled = (max(count, 1) for count in counts)
    feature_values = examples.select(
        "confirmed", _sparse_row(None, settings)
    ).selectExpr(
        "confirmed", "inline(arrays_zip(row.columns, row.values)) AS (cue, value)"
    )
    # Use fixed-point integers so that sums do not depend on aggregation order.
    capped_rate = f"bigint(least(2 * value * value, {settings.most_uses}) * 1e6)"
    rates = feature_values.groupBy("cue").agg(
        F.expr(f"sum(if(confirmed, {capped_rate}, 0)) / 1e6 / {n_confirmed} AS rate"),
        F.expr(
            f"(sum(if(confirmed, 0, {capped_rate})) / 1e6 + 1) / {n_unlabelled} AS usual"
        ),
        F.expr("count_if(confirmed) AS n_texts"),
    )
    # The square root stabilizes the variance: its standard error barely depends on the rate.
    std_error = (1 / n_confirmed + 1 / n_unlabelled) ** 0.5 / 2
    z_score = (F.sqrt("rate") - F.sqrt("usual")) / std_error
    has_min_lift = F.col("rate") >= settings.min_lift * F.col("usual")
    selected = rates.filter(has_min_lift & (z_score >= settings.min_evidence)).filter(
        "n_texts > 1"
    )
    return np.sort(selected.select("cue").toArrow()["cue"].to_numpy())


def _sparse_row(features: np.ndarray | None, settings: ToxicitySettings) -> Column:
    """Vectorize ``text`` with :func:`_build_feature_matrix` into a sparse ``row`` column."""

    def vectorize_slice(texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_feature_matrix(texts, features, settings)
        sizes = np.bincount(rows, minlength=len(texts))
        fields = columns.astype(np.int32), values.astype(np.float32)
        lists = [to_lists(pa.array(field), sizes) for field in fields]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    return map_slices(vectorize_slice, "text", SPARSE_ROW_TYPE).alias("row")


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray | None, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a COO matrix of texts by the sorted ``features``, or by all features if ``None``."""
    words = split_words(texts)
    text_indices = parent_indices(words.counts)
    rows, hashes = [text_indices], [words.hashes()]
    for length in settings.stem_bytes:
        long_enough = np.flatnonzero(words.ends - words.starts >= length)
        starts = words.starts[long_enough]
        rows.append(text_indices[long_enough])
        hashes.append(~hash_spans(words.data, starts, starts + length))
    rows = np.concatenate(rows)
    columns = (np.concatenate(hashes) >> (64 - FEATURE_HASH_BITS)).astype(int)

    if features is not None:
        is_selected = np.isin(columns, features, kind="table")
        rows = rows[is_selected]
        columns = np.searchsorted(features, columns[is_selected])
    entries, counts = np.unique(rows << FEATURE_HASH_BITS | columns, return_counts=True)
    rows, columns = np.divmod(entries, 2**FEATURE_HASH_BITS)
    return (
        rows,
        columns,
        np.sqrt(100 * counts / (words.counts[rows] + settings.padding_words)),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
