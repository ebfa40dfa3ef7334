"""Quality filtering per language and source using robust multivariate outlier detection.

Each document's statistics are transformed into an approximately normal feature vector. Each population's centre and
covariance come from the minimum covariance determinant (MCD) estimator, which is robust to a minority of low-quality
documents. Fitting starts from the coordinate-wise median and runs concentration steps (Rousseeuw and Van Driessen,
Technometrics 1999), each of which refits on the rows nearest to the current estimate. A step is a single aggregation
over all rows that sums their moments by distance bin, so no task has to hold an entire population.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import store, text_bytes
from tillhouse.llm.text_statistics import TextStatistics, text_statistics

# Variance-stabilising transforms: log for ratios and arcsine square root for proportions.
_FEATURES = (
    "ln(word_chars / n_words)",
    "asin(sqrt(n_symbols / word_chars))",
    "asin(sqrt(n_capitals / word_chars))",
    "asin(sqrt(n_non_letters / word_chars))",
    "asin(sqrt(n_dup_lines / n_lines))",
    "asin(sqrt(n_repeat_words / n_words))",
)
_DIMENSIONS = len(_FEATURES)
# Indices of the symbol, duplicate-line and repeated-word proportions.
_SPARSE_FEATURE_INDICES = (1, 4, 5)
_LOWER_TRIANGLE_INDICES = [(i, j) for i in range(_DIMENSIONS) for j in range(i + 1)]
_MODEL_SCHEMA = "population long, centre array<double>, whitening array<double>, log_determinant double"
_BINS_PER_LOG_UNIT = 32
_BROADCAST_MODELS = 50_000


@dataclass(frozen=True)
class OutlierConfig:
    """Base rule thresholds and settings for the per-population models.

    ``support`` is the fraction of a population used for the estimate. A document is an outlier if its distance is above
    the threshold that a normal vector exceeds with probability ``tail``. The symbol, duplicate-line and repeated-word
    proportions are regularised with an extra standard deviation of ``least_spread``, because they are zero for most
    texts and a single occurrence should not cause a rejection. The other features use their observed covariance;
    ``ridge`` only keeps it invertible when one of them is constant.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    tail: float = 1e-4
    least_spread: float = 0.07
    min_population: int = 30
    max_steps: int = 12
    tolerance: float = 0.01
    ridge: float = 0.005

    @property
    def granted_spreads(self) -> list[float]:
        """Per-feature regularisation terms, expressed as standard deviations."""
        return [
            self.least_spread if i in _SPARSE_FEATURE_INDICES else self.ridge
            for i in range(_DIMENSIONS)
        ]


def detect_outliers(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``TextStatistics`` fields, ``base_failed``, Mahalanobis ``distance`` and ``kept``.

    Documents with too few words or too many repeated words fail the base rules and are neither kept nor used for
    fitting. The rest are scored against their ``lang`` and ``source`` population, falling back to the whole language if
    that pair has fewer than ``min_population`` valid documents. If the language is also too small, they are kept with a
    null distance. Rows tied at the support boundary are all included with fractional weight.

    Null text has zero words, and a null language or source is treated as a regular value. Every row is counted and
    returned once, including duplicates and rows without a ``doc_id``. Long texts are not truncated, and a distance
    equal to the threshold passes. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    fails_base_rules = f"n_words < {max(1, config.min_words)} OR 100 * n_repeat_words > {config.max_repeat_percent} * n_words"
    features = store(
        docs.select(
            "doc_id",
            F.xxhash64(F.to_json(F.array("lang", "source"))).alias("own"),
            F.xxhash64(F.to_json(F.array("lang"))).alias("wider"),
            text_statistics(text_bytes()).alias("statistics"),
        )
        .select("doc_id", "own", "wider", "statistics.*")
        .withColumn("base_failed", F.expr(fails_base_rules))
        .withColumn(
            "vector", F.when(~F.col("base_failed"), F.array(*map(F.expr, _FEATURES)))
        )
    )
    samples = features.filter("NOT base_failed").selectExpr(
        "explode(array(own, wider)) AS population", "vector"
    )
    models = fit_populations(samples, config)
    scored = features
    for level in ("own", "wider"):
        scored = scored.join(
            models.withColumnRenamed("population", level), level, "left"
        )
        scored = scored.withColumn(
            f"{level}_distance", F.sqrt(_squared_distance())
        ).drop(*models.columns)
    threshold = math.sqrt(_chi_square_quantile(1 - config.tail, _DIMENSIONS))
    return scored.select(
        "doc_id",
        *TextStatistics._fields,
        "base_failed",
        F.coalesce("own_distance", "wider_distance").alias("distance"),
    ).withColumn(
        "kept",
        ~F.col("base_failed") & F.coalesce(F.col("distance") <= threshold, F.lit(True)),
    )


def fit_populations(samples: DataFrame, config: OutlierConfig) -> DataFrame:
    """Fit a robust ``centre`` and ``whitening`` matrix for each ``population`` with enough feature ``vector`` rows.

    The matrix is the inverse Cholesky factor of the covariance, stored as a row-major lower triangle. Iteration stops
    when the mean log-determinant of the covariances decreases by less than the tolerance.
    """
    models = store(_initialise_from_medians(samples, config))
    # Each model is about 300 bytes. Above the broadcast limit, AQE splits the skewed join for large populations.
    maybe_broadcast = (
        F.broadcast if models.count() <= _BROADCAST_MODELS else lambda df: df
    )
    products = [
        F.col("vector")[i] * F.col("vector")[j] for i, j in _LOWER_TRIANGLE_INDICES
    ]
    moments = [F.lit(1.0), *(F.col("vector")[i] for i in range(_DIMENSIONS)), *products]
    previous_log_det = math.inf
    for _ in range(config.max_steps):
        models = store(
            samples.join(maybe_broadcast(models), "population")
            .groupBy(
                "population",
                F.floor(F.log1p(_squared_distance()) * _BINS_PER_LOG_UNIT).alias("bin"),
            )
            .agg(F.array(*map(F.sum, moments)).alias("moments"))
            .groupBy("population")
            .applyInArrow(lambda bins: _concentration_step(bins, config), _MODEL_SCHEMA)
        )
        log_det = models.agg(F.avg("log_determinant")).first()[0]
        if log_det is None or previous_log_det - log_det < config.tolerance:
            break
        previous_log_det = log_det
    return maybe_broadcast(models)


def _initialise_from_medians(samples: DataFrame, config: OutlierConfig) -> DataFrame:
    """Build initial models centred on the medians and scaled by the interquartile ranges."""
    quartiles = [
        F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 200)
        for i in range(_DIMENSIONS)
    ]
    normal_iqr = 2 * NormalDist().inv_cdf(0.75)
    scales = [
        F.hypot((q[2] - q[0]) / normal_iqr, F.lit(regularisation))
        for q, regularisation in zip(quartiles, config.granted_spreads)
    ]
    return (
        samples.groupBy("population")
        .agg(
            F.count("*").alias("size"),
            F.array(*(q[1] for q in quartiles)).alias("centre"),
            F.array(
                *(
                    1 / scales[i] if i == j else F.lit(0.0)
                    for i, j in _LOWER_TRIANGLE_INDICES
                )
            ).alias("whitening"),
        )
        .filter(F.col("size") >= config.min_population)
        .drop("size")
    )


def _squared_distance() -> Column:
    whitened = [[] for _ in range(_DIMENSIONS)]
    for flat_index, (i, j) in enumerate(_LOWER_TRIANGLE_INDICES):
        whitened[i].append(f"whitening[{flat_index}] * (vector[{j}] - centre[{j}])")
    return F.expr(" + ".join(f"pow({' + '.join(terms)}, 2)" for terms in whitened))


def _concentration_step(bins: pa.Table, config: OutlierConfig) -> pa.Table:
    """Refit one population on its nearest rows, using the count, sums and sums of products in each distance bin."""
    moments = np.array(bins.sort_by("bin")["moments"].to_pylist())
    counts = moments[:, 0]
    bin_weights = np.clip(
        (config.support * counts.sum() - (counts.cumsum() - counts)) / counts, 0, 1
    )
    size, sums, products = np.split(bin_weights @ moments, [1, 1 + _DIMENSIONS])
    centre = sums / size
    lower_indices = np.tril_indices(_DIMENSIONS)
    second_moments = np.zeros((_DIMENSIONS, _DIMENSIONS))
    second_moments[lower_indices] = second_moments.T[lower_indices] = products / size
    covariance = (second_moments - np.outer(centre, centre)) * _trimming_correction(
        config.support
    )
    cholesky_factor = np.linalg.cholesky(
        covariance + np.diag(np.square(config.granted_spreads))
    )
    return pa.table(
        {
            "population": bins["population"][:1],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor)[lower_indices]],
            "log_determinant": [2 * np.log(np.diag(cholesky_factor)).sum()],
        }
    )


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the normal approximation to ``(X / dof) ** (1 / 3)`` for chi-square X (Wilson and Hilferty, 1931)."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _trimming_correction(support: float) -> float:
    """Return the consistency factor for a covariance estimated from the central ``support`` fraction of normal data."""
    cutoff = _chi_square_quantile(support, _DIMENSIONS)
    return support / _wilson_hilferty_distribution(_DIMENSIONS + 2).cdf(
        (cutoff / (_DIMENSIONS + 2)) ** (1 / 3)
    )
