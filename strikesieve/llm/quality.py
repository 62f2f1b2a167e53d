"""Text quality classifier trained with positive-unlabelled (PU) learning, using trusted texts as the positives.

Unlabelled text is a mixture of positives, with proportion `prior`, and negatives. The risk on negatives is therefore
the risk on unlabelled text minus `prior` times that on trusted text. This estimate is unbiased, but overfitting can
drive it below zero, so it is clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.llm.arrays import flatten_lists
from strikesieve.llm.batches import with_computed_columns
from strikesieve.llm.text_features import extract_text_features
from strikesieve.operators.execution import materialize

_STEPS, _LEARNING_RATE = 400, 0.1
# Ratios are noisy for short texts, so their deviations are shrunk toward zero: by half at this word count.
_SHRINKAGE_WORDS = 12


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation above and below its median in trusted text (`usual`)."""

    usual: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(cls, trusted: np.ndarray, unlabelled: np.ndarray) -> Self:
        """Fit on two `extract_text_features` matrices. If either has fewer than two rows, every text scores 0.5."""
        n_ratios = trusted.shape[1] - 1
        if min(len(trusted), len(unlabelled)) < 2:
            return cls(
                np.zeros(n_ratios), np.ones(n_ratios), np.zeros(2 * n_ratios + 1), 0.5
            )
        center = np.median(np.sqrt(trusted[:, 1:]), axis=0)
        scale = np.sqrt(unlabelled[:, 1:]).std(axis=0) + 0.02
        x_positive = _compute_deviations(trusted, center, scale)
        x_unlabelled = _compute_deviations(unlabelled, center, scale)
        prior = _estimate_class_prior(x_positive, x_unlabelled)
        return cls(
            center, scale, _fit_nnpu_weights(x_positive, x_unlabelled, prior), prior
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            (_compute_deviations(features, self.usual, self.scale) * self.weights).sum(
                axis=1
            )
        )


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    *,
    sample_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model using the documents in `trusted_ids` as positives and all documents as the unlabelled set.

    At most `sample_rows` distinct texts are used from each set. They are sampled by hash from the whole table, so the
    model doesn't depend on partitioning or row order. Null ids, duplicate ids and unmatched ids are tolerated.
    """
    sampled_ids = (
        trusted_ids.select(F.col(id_column).alias("id"))
        .distinct()
        .orderBy(F.xxhash64("id"), "id")
    )
    sampled_ids = F.broadcast(
        sampled_ids.limit(sample_rows).withColumn("trusted", F.lit(True))
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    uniform_hash = F.pmod(F.xxhash64(F.lit("unlabelled"), "id", "text"), 2**52) / 2**52
    flagged = texts.join(sampled_ids, "id", "left").withColumn(
        "unlabelled", uniform_hash * texts.count() < sample_rows
    )
    sample = flagged.filter("trusted OR unlabelled").withColumn(
        "key", F.xxhash64("text")
    )
    features_df = with_computed_columns(
        sample, ["text"], _extract_feature_lists, "features array<double>", consume=True
    )
    features_df = materialize(features_df.drop("id"))
    n_features = extract_text_features(pa.array([""])).shape[1]

    def collect_features(condition: Column) -> np.ndarray:
        table = (
            features_df.filter(condition)
            .dropDuplicates(["key"])
            .orderBy("key")
            .limit(sample_rows)
            .toArrow()
        )
        return flatten_lists(table["features"].combine_chunks())[0].reshape(
            -1, n_features
        )

    return QualityModel.fit(
        collect_features(F.col("trusted")), collect_features(F.col("unlabelled"))
    )


def with_quality_score(
    documents: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a document belongs to the trusted class, based only on its full text.

    Null or empty texts have no low-quality signals, so they score like a typical trusted text. Identical texts get
    identical scores. Input columns are preserved, except that `score` is overwritten. Empty input returns no rows.
    """
    return with_computed_columns(
        documents,
        [text_column],
        lambda texts: [model.scores(extract_text_features(texts))],
        "score double",
    )


def _extract_feature_lists(texts: pa.Array) -> list[list[np.ndarray]]:
    return [list(extract_text_features(texts))]


def _compute_deviations(
    features: np.ndarray, center: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    n_words = features[:, :1]
    deviation = (
        (np.sqrt(features[:, 1:]) - center)
        / scale
        * n_words
        / (n_words + _SHRINKAGE_WORDS)
    )
    magnitude = np.log1p(deviation**2)
    return np.hstack(
        [
            np.ones_like(n_words),
            magnitude * (deviation > 0),
            magnitude * (deviation < 0),
        ]
    )


def _fit_nnpu_weights(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positive @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        grad = -prior * _sigmoid(-positive_logits) @ positive / len(positive)
        if negative_risk > 0:
            grad += _sigmoid(unlabelled_logits) @ unlabelled / len(
                unlabelled
            ) - prior * _sigmoid(positive_logits) @ positive / len(positive)
        return grad

    return _minimize_adam(compute_gradient, positive.shape)


def _estimate_class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior from the fraction of unlabelled text in the region holding 90% of positives.

    The region comes from a positive-vs-unlabelled classifier with two-fold cross-fitting. Overestimating the prior
    forces negatives to be classified as positive, so two standard errors are subtracted.
    """
    fold_masks = []
    for fold in (0, 1):
        weights = _fit_logistic_weights(positive[fold::2], unlabelled[fold::2])
        threshold = np.quantile(positive[1 - fold :: 2] @ weights, 0.1)
        fold_masks.append(
            [
                sample[1 - fold :: 2] @ weights >= threshold
                for sample in (positive, unlabelled)
            ]
        )
    positive_mask, unlabelled_mask = (
        np.concatenate(masks) for masks in zip(*fold_masks)
    )
    std_error = np.sqrt(
        positive_mask.var() / len(positive) + unlabelled_mask.var() / len(unlabelled)
    )
    return float(
        np.clip(
            (unlabelled_mask.mean() - 2 * std_error) / positive_mask.mean(), 0.01, 0.99
        )
    )


def _fit_logistic_weights(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - _sigmoid(
            -positive @ weights
        ) @ positive / len(positive)

    return _minimize_adam(compute_gradient, positive.shape)


def _minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Run Adam with linear learning rate decay. The L2 penalty excludes the intercept and weakens with sample size."""
    n_rows, n_weights = shape
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    l2_penalty = (np.arange(n_weights) > 0) * (0.3 / n_rows + 3e-4)
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + l2_penalty * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * update
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
