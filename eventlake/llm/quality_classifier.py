"""Score document quality with regularised quadratic discriminant analysis (QDA).

Based on Friedman, "Regularized Discriminant Analysis" (1989). Each class is modelled as a multivariate
Gaussian over a few text statistics. Fitting runs a single aggregation over all labelled rows and
collects only the two classes' moments to the driver.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm import arrays
from eventlake.llm.blocks import Fields, sanitise_text, with_computed_fields
from eventlake.llm.words import Words
from eventlake.storage import unique_name

N_STATISTICS = 10
# Pseudo-count of plain words added to each text, so short texts don't produce extreme ratios.
_PRIOR_WORDS = 10
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian, defined by its ``mean`` and covariance Cholesky ``factor``."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.factor).T

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        mahalanobis_sq = np.square((features - self.mean) @ self._whitening).sum(axis=1)
        return (
            np.log(self.prior) - np.log(np.diag(self.factor)).sum() - mahalanobis_sq / 2
        )


@dataclass(frozen=True)
class Discriminant:
    bad: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the ``good`` class for each row of features."""
        log_odds = self.good.log_weight(features) - self.bad.log_weight(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_discriminant(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> Discriminant:
    """Fit the classifier on all documents with a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk by
    ``shrinkage`` towards a diagonal matrix of the overall variances.

    Labels with nulls or no matching document are ignored, and duplicate labels count once. A document
    with both labels contributes to both classes. If either class has no examples, every text scores
    the smoothed prior (n_good + 1) / (n_total + 2), which is 0.5 with no examples at all.
    """

    def extract_features(texts: pa.Array) -> Fields:
        offsets = np.arange(len(texts) + 1) * N_STATISTICS
        return {
            "x": arrays.to_list_array(compute_text_statistics(texts).ravel(), offsets)
        }

    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    featurised = with_computed_fields(
        documents, [sanitise_text()], extract_features, "x array<double>"
    )
    upper_indices = np.triu_indices(N_STATISTICS)
    mean_exprs = ", ".join(f"avg(x[{i}])" for i in range(N_STATISTICS))
    product_exprs = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in zip(*upper_indices))
    by_class = (
        featurised.select("doc_id", "x").join(valid_labels, "doc_id").groupBy("quality")
    )
    moments = by_class.agg(
        F.count("*"), F.expr(f"array({mean_exprs})"), F.expr(f"array({product_exprs})")
    )

    counts = np.zeros(2)
    means = np.zeros((2, N_STATISTICS))
    covariances = np.zeros((2, N_STATISTICS, N_STATISTICS))
    for quality, count, mean, product_sums in moments.collect():
        counts[int(quality)], means[int(quality)], covariance = (
            count,
            mean,
            covariances[int(quality)],
        )
        covariance[upper_indices] = covariance.T[upper_indices] = (
            np.array(product_sums) / count
        )
        covariance -= np.outer(mean, mean)
    return _build_regularised_discriminant(
        counts, means, covariances, pooling, shrinkage
    )


def _build_regularised_discriminant(
    counts: np.ndarray,
    means: np.ndarray,
    covariances: np.ndarray,
    pooling: float,
    shrinkage: float,
) -> Discriminant:
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        zero_mean = np.zeros(N_STATISTICS)
        identity = np.eye(N_STATISTICS)
        return Discriminant(
            *(ClassDensity(prior, zero_mean, identity) for prior in priors)
        )
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    total_variance = np.diag(pooled_cov) + counts.prod() * np.square(
        (means[1] - means[0]) / counts.sum()
    )
    blended_covs = (1 - pooling) * covariances + pooling * pooled_cov
    shrunk_covs = (1 - shrinkage) * blended_covs + np.diag(
        shrinkage * total_variance + _MIN_VARIANCE
    )
    return Discriminant(
        *map(ClassDensity, priors, means, np.linalg.cholesky(shrunk_covs))
    )


def score_quality(documents: DataFrame, model: Discriminant) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that each text is high quality.

    The score depends only on the text. Nulls are scored as empty strings, and long texts are never
    truncated. Every row is scored independently and returned. Input columns are preserved, except
    that an existing ``score`` is overwritten.
    """
    return _with_score(documents, model, "score")


def drop_low_quality(
    documents: DataFrame, model: Discriminant, min_score: float
) -> DataFrame:
    """Keep rows that score at least ``min_score`` in ``score_quality``, leaving their columns unchanged."""
    score_col = f"score_{unique_name()}"
    return (
        _with_score(documents, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def _with_score(
    documents: DataFrame, model: Discriminant, output_col: str
) -> DataFrame:
    def score_batch(texts: pa.Array) -> Fields:
        return {output_col: model.probability(compute_text_statistics(texts))}

    return with_computed_fields(
        documents, [sanitise_text()], score_batch, f"{output_col} double"
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, using log sizes and arcsine ratios to approximate normality."""
    words = Words(texts)
    byte_counts = words.byte_kinds(words.text_bounds)
    word_lengths = words.ends - words.starts
    n_words = words.counts + _PRIOR_WORDS
    n_chars = (
        arrays.sums(word_lengths, words.bounds)
        - byte_counts["continuation"]
        + 5 * _PRIOR_WORDS
    )
    unique_word_rows = arrays.distinct(words.rows << 32 | words.codes) >> 32
    ratios = [
        *(
            byte_counts[name] / n_chars
            for name in ("upper", "digit", "symbol", "stop", "other")
        ),
        arrays.sums(word_lengths <= 3, words.bounds) / n_words,
        arrays.sums(words.repeated(3), words.bounds) / n_words,
    ]
    return np.column_stack(
        [
            np.log(n_words),
            np.log(n_chars / n_words),
            np.log(np.bincount(unique_word_rows, minlength=len(texts)) + _PRIOR_WORDS)
            / np.log(n_words),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )
