"""Score texts for quality with a Bradley-Terry ranker, and reject the lowest quantile."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    floor,
    lit,
    when,
    xxhash64,
)

from wardbook.llm.arrays import chunk_slices, to_list_array
from wardbook.llm.frames import bitmap_prefilter
from wardbook.llm.text_features import FEATURES, extract_features
from wardbook.operators.relational import join_skewed_to_aggregate, union_all
from wardbook.sources.scratch import materialize, scratch_scope

MAX_LABELLED = 20_000
PAIRS_PER_DOCUMENT = 4

# Each feature is expanded into a piecewise linear spline with knots at these values.
_KNOTS = np.array([0.0, 0.2, 0.4, 0.6, 0.8])
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50
# Bin width of the strength histogram. Strengths are bounded, so the number of bins is too.
_RESOLUTION = 0.001


@dataclass(frozen=True)
class QualityModel:
    """Bradley-Terry model that prefers a to b with probability sigmoid(strength(a) - strength(b)).

    Texts whose strength is below `cutoff` are rejected.
    """

    weights: np.ndarray
    cutoff: float = 0.0

    def strength(self, text: Column | str = "text") -> Column:
        """Return the Bradley-Terry strength of each text, computed over the full text."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            chunks = [
                _expand_spline_basis(extract_features(texts[rows])) @ self.weights
                for rows in chunk_slices(texts)
            ]
            # Round off floating-point noise, which depends on a row's position in its batch.
            return pa.array(np.concatenate(chunks).round(9))

        return arrow_udf(compute_strengths, "double")(text)

    def score(self, strength: Column) -> Column:
        """Return the probability that a text of this strength is preferred to one at the cutoff."""
        return 1 / (1 + exp(self.cutoff - strength))

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add or replace `score` and `predicted`, which is 1 if the score is at least 0.5, else 0.

        Only `text` is read, so identical texts get the same score regardless of other columns. A
        null text is scored as an empty string.
        """
        return _with_prediction(documents, self.score(self.strength()))

    def keep_accepted(self, documents: DataFrame) -> DataFrame:
        """Return the rows for which `classify` predicts 1, unchanged."""
        return documents.where(self.score(self.strength()) >= 0.5)


@dataclass(frozen=True)
class RankedCorpus:
    """A `model`, the `documents` used to set its cutoff, and the `doc_id` and `strength` of each."""

    model: QualityModel
    documents: DataFrame
    strengths: DataFrame

    def scores(self) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` for each row, without rereading the texts."""
        return _with_prediction(self.strengths, self.model.score(col("strength"))).drop(
            "strength"
        )

    def accepted(self) -> DataFrame:
        """Filter like `keep_accepted`, but only rescore texts whose id may have been rejected."""
        maybe_rejected = bitmap_prefilter(
            self.scores().where(col("predicted") == 0), "doc_id"
        )
        score = self.model.score(self.model.strength(when(maybe_rejected, col("text"))))
        return self.documents.where(~maybe_rejected | (score >= 0.5))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, **options: float
) -> QualityModel:
    """Run `rank_corpus` with these options and return its model, for scoring other documents."""
    with scratch_scope():
        return rank_corpus(documents, labels, **options).model


def rank_corpus(
    documents: DataFrame,
    labels: DataFrame,
    reject_quantile: float | None = None,
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> RankedCorpus:
    """Train a quality model on `labels` (`doc_id`, `quality` 0 or 1) and rank the documents.

    Weights are fitted on a seeded sample of at most `max_labelled` labelled documents, half from
    each class. Each is paired with `PAIRS_PER_DOCUMENT` documents of the other class, with the good
    one preferred. All documents are then ranked, and the cutoff is set at the `reject_quantile` of
    their strengths. The default is the quantile that misclassifies the fewest labelled documents.
    Tied documents fall on the same side of the cutoff.

    Labels that contain a null, refer to unknown documents or conflict are ignored. Unless both
    classes have labels, all texts tie and are accepted; this also covers empty input. For duplicate
    ids, the row with the greatest feature vector is used for training, while all rows are ranked
    and share the label. Long texts are never truncated.
    """
    if reject_quantile is not None and not 0 <= reject_quantile <= 1:
        raise ValueError("A quantile lies between 0 and 1")
    texts = documents.select("doc_id", "text")
    valid_labels = materialize(
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where(col("quality") == col("highest"))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .drop("highest")
    )
    positives, negatives = _sample_features(
        texts, valid_labels, max_labelled // 2, seed
    )
    ranker = QualityModel(
        fit_bradley_terry(_pair_differences(positives, negatives, seed))
    )
    strengths = materialize(texts.select("doc_id", ranker.strength().alias("strength")))
    cutoff = (
        _compute_cutoff(strengths, valid_labels, reject_quantile)
        if ranker.weights.any()
        else 0.0
    )
    return RankedCorpus(QualityModel(ranker.weights, cutoff), documents, strengths)


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights that minimise logistic loss on feature differences (preferred minus other)."""
    n_pairs = max(len(differences), 1)
    n_features = differences.shape[1]
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        error_probs = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = _L2_PENALTY * weights - differences.T @ error_probs / n_pairs
        hessian = (
            (differences.T * (error_probs * (1 - error_probs))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _with_prediction(rows: DataFrame, score: Column) -> DataFrame:
    scored = rows.withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _expand_spline_basis(features: np.ndarray) -> np.ndarray:
    return np.maximum(features[:, :, None] - _KNOTS, 0).reshape(
        -1, len(FEATURES) * len(_KNOTS)
    )


def _sample_features(
    texts: DataFrame, labels: DataFrame, max_per_class: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positive and negative features, up to `max_per_class` each, in deterministic order."""

    def compute_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [extract_features(texts[rows]) for rows in chunk_slices(texts)]
        )
        return to_list_array(
            values.round(9).ravel(), np.arange(len(values) + 1) * len(FEATURES)
        )

    sampling_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = union_all(
        labels.where(col("quality") == label).orderBy(sampling_key).limit(max_per_class)
        for label in (0, 1)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            arrow_udf(compute_features, "array<double>")("text").alias("all"),
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("all").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    is_positive = sample["quality"].to_numpy() == 1
    return _expand_spline_basis(features[is_positive]), _expand_spline_basis(
        features[~is_positive]
    )


def _pair_differences(
    positives: np.ndarray, negatives: np.ndarray, seed: int
) -> np.ndarray:
    if not len(positives) or not len(negatives):
        return positives[:0]
    rng = np.random.default_rng(seed)
    n_pairs = PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
    return (
        positives[rng.permutation(n_pairs) % len(positives)]
        - negatives[rng.permutation(n_pairs) % len(negatives)]
    )


def _compute_cutoff(
    strengths: DataFrame, labels: DataFrame, quantile: float | None
) -> float:
    """Return the strength at a quantile of all documents, using an exact histogram of strengths."""
    binned = strengths.select(
        "doc_id", floor(col("strength") / _RESOLUTION).alias("step")
    )
    histogram = (
        join_skewed_to_aggregate(binned, labels, ["doc_id"], "left")
        .groupBy("step")
        .agg(F.count("*"), *(count_if(col("quality") == label) for label in (1, 0)))
        .toArrow()
        .sort_by("step")
    )
    bins, *counts = (column.to_numpy() for column in histogram.columns)
    # Candidate cutoff i rejects the first i bins and lies midway between the last one and the next.
    rejected, false_negatives, true_negatives = (
        np.append(0, np.cumsum(count)) for count in counts
    )
    lower = np.append(bins[0] - 1, bins + 1)
    upper = np.append(bins, bins[-1] + 2)
    quantiles = rejected / rejected[-1]
    if quantile is None:
        errors = false_negatives + true_negatives[-1] - true_negatives
        best_indices = np.flatnonzero(errors == errors.min())
        quantile = quantiles[best_indices[np.argmax((upper - lower)[best_indices])]]
    cutoff_index = np.abs(quantiles - quantile).argmin()
    return float((lower[cutoff_index] + upper[cutoff_index]) / 2 * _RESOLUTION)
