"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, COLT 1998).

Each of a document's two feature views has its own classifier. In every round, both score all unlabelled documents,
and each is refitted with pseudo-labels sampled from the other's confident predictions of either class. A held-out
labelled set is used to calibrate the views and fit their blend weights. Two targets are trained together: whether a
document is well formed (``quality``) and whether it is abusive (``toxic``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import cycle, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import release_unused_memory
from tillhouse.llm.frames import (
    hash_fraction,
    store,
    unnest_input_columns,
    normalised_text,
    working_space,
    nest_input_columns,
)
from tillhouse.llm.logistic import SparseLogistic, fit_blend
from tillhouse.llm.quality_views import VIEWS, document_views

TARGETS = ("quality", "toxic")
_OTHER_VIEW = dict(zip(VIEWS, reversed(VIEWS)))
_CLASSIFIERS = tuple(product(TARGETS, VIEWS))
# The log-odds histogram uses bins of width 0.1; values above 50 fall into the last bin.
_STEPS_PER_UNIT = 10
_MAX_STEP = 500

# Classifiers keyed by (target, view).
Classifiers = Mapping[tuple[str, str], SparseLogistic]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters and sample size limits.

    Training uses at most ``max_labelled`` labelled rows, of which the fraction ``calibration_share`` is held out,
    plus at most ``max_pseudo`` pseudo-labelled rows in each of the ``exchanges`` rounds. Each sample is also capped
    at about ``sample_bytes`` of features. A prediction is confident if its probability is at least ``confidence``
    and it is not in the lowest ``doubtful`` fraction of the view's qualifying predictions of that class in the
    corpus. The pseudo-label sample is stratified equally by target, view and class; any quota that a rare stratum
    leaves unused goes to the others.
    """

    exchanges: int = 2
    max_labelled: int = 8000
    max_pseudo: int = 2000
    sample_bytes: int = 32 << 20
    calibration_share: float = 0.25
    confidence: float = 0.97
    doubtful: float = 0.25
    pseudo_importance: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated classifiers and per-target blend coefficients: a weight for each view's log-odds, then a bias."""

    classifiers: Classifiers
    blends: Mapping[str, np.ndarray]

    def score(
        self, docs: DataFrame, min_quality: float = 0.5, max_toxic: float = 0.5
    ) -> DataFrame:
        """Add the probabilities ``quality_score`` and ``toxic_score``, and ``kept``, true if both pass their thresholds.

        Reads ``text``, ``lang`` and ``source``. Null text is treated as empty, and a null language or source as its
        own category. Returns one row per input row, without a shuffle. Thresholds are inclusive, so a model trained
        without labels, which scores everything 0.5, keeps every row. Long texts are not truncated, and duplicate rows
        get equal scores. Input columns are preserved unless an output has the same name. Empty input returns no rows.
        """
        scored = nest_input_columns(
            docs, log_odds=_log_odds(self.classifiers, document_views())
        )
        quality, toxic = (self._probability(target) for target in TARGETS)
        return unnest_input_columns(
            scored,
            quality_score=quality,
            toxic_score=toxic,
            kept=(quality >= min_quality) & (toxic <= max_toxic),
        )

    def _probability(self, target: str) -> Column:
        *weights, bias = self.blends[target].tolist()
        log_odds = (
            sum(
                weight * F.col("log_odds")[f"{target}_{view}"]
                for weight, view in zip(weights, VIEWS)
            )
            + bias
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on documents and ``labels`` (``doc_id``, and 0/1 ``quality`` and ``toxic``) for a subset.

    A null label is ignored for its target. Duplicate labels are averaged, and labels with no matching document are
    ignored. Duplicate texts are sampled and held out together, to avoid leakage between training and calibration.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        *(F.avg(F.col(target).cast("double")).alias(target) for target in TARGETS)
    )
    text_hash = F.xxhash64(normalised_text()).alias("text_hash")
    with working_space(docs.sparkSession):
        model = _co_train(
            store(docs.select("doc_id", text_hash, document_views().alias("views"))),
            doc_labels,
            config,
        )
    release_unused_memory()
    return model


def _co_train(
    features: DataFrame, doc_labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    label_cols = [
        F.col(target).alias(f"{target}_{view}") for target, view in _CLASSIFIERS
    ]
    is_held_out = (
        hash_fraction("text_hash", F.lit("aside")) < config.calibration_share
    ).alias("set_aside")
    sample = _sample_labelled(
        features, doc_labels, config.max_labelled, config.sample_bytes
    )
    examples = [
        sample.select(
            "views.*", is_held_out, F.lit(1.0).alias("importance"), *label_cols
        ).toArrow()
    ]
    model = _fit(examples)

    for iteration in range(1, config.exchanges + 1):
        examples.append(
            _sample_pseudo_labelled(
                features, doc_labels, model.classifiers, iteration, config
            ).toArrow()
        )
        model = _fit(examples)
    return model


def _feature_bytes() -> Column:
    return (F.length("views.content") + F.length("views.page")).alias("size")


def _sample_labelled(
    features: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a bounded sample of the labelled documents. Only the features of sampled rows are shuffled."""
    sizes = features.select("doc_id", _feature_bytes()).join(doc_labels, "doc_id")
    n_rows, total_bytes = sizes.agg(F.count("*"), F.sum("size")).first()
    sample_key = hash_fraction("text_hash", "doc_id", F.lit(0))
    sampled = features.filter(
        sample_key < (min(max_rows / n_rows, max_bytes / total_bytes) if n_rows else 0)
    )
    return sampled.join(doc_labels, "doc_id").orderBy(sample_key).limit(max_rows)


def _sample_pseudo_labelled(
    features: DataFrame,
    doc_labels: DataFrame,
    classifiers: Classifiers,
    seed: int,
    config: CoTrainingConfig,
) -> DataFrame:
    """Score all unlabelled documents and return a bounded, stratified sample of the confident predictions.

    Documents are ranked pseudo-randomly within each (target, view, class) stratum, with one rank cutoff for all.
    A document is pseudo-labelled only by the strata it was sampled for, so one view's errors don't spread to the other.
    """
    features = features.withColumn(
        "draw", hash_fraction("text_hash", "doc_id", F.lit(seed))
    )
    log_odds = _log_odds(classifiers, F.col("views")).alias("log_odds")
    scored = features.select("doc_id", "text_hash", "draw", _feature_bytes(), log_odds)
    scored = store(scored.join(doc_labels, "doc_id", "left_anti").drop("doc_id"))
    predictions = _confident_predictions(scored, config)
    ranks = {
        classifier: F.col("draw") * prediction["rows"]
        for classifier, prediction in predictions.items()
    }
    ranked = scored.withColumn("place", F.least(*ranks.values())).filter(
        "place IS NOT NULL"
    )
    top = (
        ranked.select("place", "size")
        .orderBy("place")
        .limit(config.max_pseudo)
        .toArrow()
    )
    cutoff = float(
        top["place"]
        .to_numpy()[top["size"].to_numpy().cumsum() <= config.sample_bytes]
        .max(initial=-1)
    )

    pseudo_labels = {
        f"{target}_{_OTHER_VIEW[view]}": F.when(
            ranks[target, view] <= cutoff, predictions[target, view]["label"]
        )
        for target, view in _CLASSIFIERS
    }
    selected = ranked.filter(F.col("place") <= cutoff).groupBy("text_hash", "draw")
    selected = selected.agg(
        F.min("place").alias("place"), F.min_by("log_odds", "place").alias("log_odds")
    )
    sample = (
        features.join(F.broadcast(selected), ["text_hash", "draw"])
        .orderBy("place")
        .limit(config.max_pseudo)
    )
    return sample.withColumns(pseudo_labels).select(
        "views.*",
        F.lit(False).alias("set_aside"),
        F.lit(config.pseudo_importance).alias("importance"),
        *(f"{target}_{view}" for target, view in _CLASSIFIERS),
    )


def _log_odds(classifiers: Classifiers, views: Column) -> Column:
    """Return a struct of log-odds with one ``<target>_<view>`` field per classifier."""
    field_names = [f"{target}_{view}" for target, view in _CLASSIFIERS]

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def apply_classifiers(batch: pa.Array) -> pa.Array:
        outputs = [
            classifiers[target, view].log_odds(batch.field(view))
            for target, view in _CLASSIFIERS
        ]
        return pa.StructArray.from_arrays(outputs, field_names)

    return apply_classifiers(views)


def _confident_predictions(
    scored: DataFrame, config: CoTrainingConfig
) -> dict[tuple[str, str], Column]:
    """Return a struct per classifier, null unless confident: the 0/1 ``label`` and its confident count in ``rows``."""
    min_margin = float(np.log(config.confidence / (1 - config.confidence)))
    outputs = [F.col("log_odds")[f"{target}_{view}"] for target, view in _CLASSIFIERS]
    margins = F.array(*(sign * output for output in outputs for sign in (1, -1)))
    histogram = (
        scored.select(F.posexplode(margins).alias("verdict", "sureness"))
        .filter(F.col("sureness") >= min_margin)
        .groupBy(
            "verdict",
            F.least(F.floor(F.col("sureness") * _STEPS_PER_UNIT), F.lit(_MAX_STEP)),
        )
        .count()
    )
    counts = np.zeros((2 * len(outputs), _MAX_STEP + 1))
    for stratum, bin_index, count in histogram.collect():
        counts[stratum, bin_index] = count
    is_confident = counts.cumsum(axis=1) > config.doubtful * counts.sum(
        axis=1, keepdims=True
    )
    thresholds = np.maximum(
        min_margin, is_confident.argmax(axis=1) / _STEPS_PER_UNIT
    ).tolist()
    strata = [
        F.struct(F.lit(label).alias("label"), F.lit(n_rows).alias("rows"))
        for label, n_rows in zip(
            cycle((1.0, 0.0)), (counts * is_confident).sum(axis=1).tolist()
        )
    ]
    return {
        classifier: F.when(output >= thresholds[i], strata[i]).when(
            -output >= thresholds[i + 1], strata[i + 1]
        )
        for classifier, output, i in zip(
            _CLASSIFIERS, outputs, range(0, len(thresholds), 2)
        )
    }


def _fit(samples: list[pa.Table]) -> QualityModel:
    """Fit each classifier on its labelled training rows, then calibrate and blend on the held-out rows."""
    examples = pa.concat_tables(samples, promote_options="default")
    is_held_out = examples["set_aside"].to_numpy()
    sample_weight = examples["importance"].to_numpy()
    classifiers, blends = {}, {}
    for target in TARGETS:
        outputs = []
        for view in VIEWS:
            labels = examples[f"{target}_{view}"].to_numpy()
            train_mask = ~np.isnan(labels) & ~is_held_out
            holdout_mask = ~np.isnan(labels) & is_held_out
            uncalibrated = SparseLogistic.fit(
                examples[view], np.nan_to_num(labels), sample_weight * train_mask
            )
            holdout = examples[view].filter(holdout_mask)
            classifiers[target, view] = uncalibrated.calibrated(
                uncalibrated.log_odds(holdout), labels[holdout_mask]
            )
            outputs.append(classifiers[target, view].log_odds(holdout))
        blends[target] = fit_blend(
            np.column_stack(outputs), labels[holdout_mask], np.array([0.5, 0.5, 0.0])
        )
    return QualityModel(classifiers, blends)
