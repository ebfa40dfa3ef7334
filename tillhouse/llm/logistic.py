"""Logistic models that are fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import flatten_bytes

FEATURE_HASH_BITS = 20
_ROWS_PER_BATCH = 256
_MAX_FEATURES = 4000
_MIN_CHI_SQUARE = 15.0
_MIN_ROWS = 3
_PENALTY = 0.3
_NEWTON_STEPS = 8
_GRADIENT_STEPS = 12


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probabilities that belong to log-odds."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse matrix of zeros and ones with ``count`` rows, given by the row and slot of each one."""

    count: int
    rows: np.ndarray
    slots: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> SparseBinaryMatrix:
        """Read a binary column that holds the slots of each row as unsigned 32-bit integers."""
        data, offsets = flatten_bytes(packed)
        rows = np.arange(len(packed), dtype=np.int32).repeat(np.diff(offsets) // 4)
        return cls(len(packed), rows, data.view(np.uint32))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the slots' weights in each row."""
        return np.bincount(self.rows, weights[self.slots], self.count)


@dataclass(frozen=True)
class SparseLogistic:
    """Log-odds as a ``bias`` plus the ``weights`` of those ``slots`` that a row has."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, packed: pa.ChunkedArray, labels: np.ndarray, importance: np.ndarray
    ) -> SparseLogistic:
        """Fit with a ridge penalty on the slots that go with the label. Rows of importance 0 are not looked at."""
        slots = _select_features(packed, labels, importance)
        column_of = np.full(1 << FEATURE_HASH_BITS, -1, np.int32)
        column_of[slots] = np.arange(len(slots))
        rows = [np.arange(len(packed))]
        columns = [np.full(len(packed), len(slots))]
        for start, features in _iter_feature_batches(packed):
            used = (column_of[features.slots] >= 0) & (importance[start:] > 0)[
                features.rows
            ]
            rows.append(features.rows[used] + start)
            columns.append(column_of[features.slots[used]])
        with_bias = SparseBinaryMatrix(
            len(packed), np.concatenate(rows), np.concatenate(columns)
        )
        weights = _minimise_loss(with_bias, len(slots) + 1, labels, importance)
        return cls(slots, weights[:-1], float(weights[-1]))

    def log_odds(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The model's output for each row of packed features."""
        weights = np.zeros(1 << FEATURE_HASH_BITS, np.float32)
        sums = np.zeros(len(packed))
        weights[self.slots] = self.weights
        for start, features in _iter_feature_batches(packed):
            sums[start : start + features.count] = features.times(weights)
        return sums + self.bias

    def calibrated(self, log_odds: np.ndarray, labels: np.ndarray) -> SparseLogistic:
        """The model rescaled by Platt's method, given its outputs on labelled rows that it was not fitted on."""
        slope, shift = fit_blend(log_odds[:, None], labels, np.array([1.0, 0.0]))
        return SparseLogistic(
            self.slots, slope * self.weights, slope * self.bias + shift
        )


def fit_blend(inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Logistic weights for a few dense inputs and then a bias. With few rows they stay near ``prior``."""
    design = np.column_stack([inputs, np.ones(len(inputs))])
    # The loss never curves more than this, so each step lowers it.
    curvature = design.T @ design / 4 + np.eye(len(prior))
    weights = prior.astype(np.float64)
    for _ in range(500):
        weights -= np.linalg.solve(
            curvature, design.T @ (sigmoid(design @ weights) - labels) + weights - prior
        )
    return weights


def _iter_feature_batches(
    packed: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, SparseBinaryMatrix]]:
    """Unpacked features take several times the space, so only a few rows are unpacked at once."""
    start = 0
    for batch in pa.table({"packed": packed}).to_batches(_ROWS_PER_BATCH):
        yield start, SparseBinaryMatrix.unpack(batch["packed"])
        start += len(batch)


def _select_features(
    packed: pa.ChunkedArray, labels: np.ndarray, importance: np.ndarray
) -> np.ndarray:
    """The slots with the highest chi-square against the label, among those where it is beyond chance."""
    present, positive = np.zeros((2, 1 << FEATURE_HASH_BITS))
    for start, features in _iter_feature_batches(packed):
        for counts, weights in ((present, importance), (positive, importance * labels)):
            np.add.at(counts, features.slots, weights[start:][features.rows])
    total = importance.sum() + 1
    share = ((importance * labels).sum() + 0.5) / total
    slots = np.flatnonzero(present >= _MIN_ROWS)
    present = present[slots]
    positive = positive[slots]
    chi_square = (positive - share * present) ** 2 / (
        share * (1 - share) * present * (1 - present / total)
    )
    best = np.argsort(-chi_square, kind="stable")[:_MAX_FEATURES]
    return slots[best[chi_square[best] >= _MIN_CHI_SQUARE]]


def _minimise_loss(
    features: SparseBinaryMatrix,
    columns: int,
    labels: np.ndarray,
    importance: np.ndarray,
) -> np.ndarray:
    """Newton's method, each step found by conjugate gradients and halved until the loss falls."""

    def gather(per_row: np.ndarray) -> np.ndarray:
        return np.bincount(features.slots, per_row[features.rows], columns)

    def loss(trial: np.ndarray) -> float:
        log_odds = features.times(trial)
        return (
            importance @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + _PENALTY * (trial @ trial) / 2
        )

    weights = np.zeros(columns)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features.times(weights))
        curvature = importance * predicted * (1 - predicted)
        diagonal = gather(curvature) + _PENALTY
        residual = gather(importance * (labels - predicted)) - _PENALTY * weights
        step = np.zeros(columns)
        direction = residual / diagonal
        size = residual @ (residual / diagonal)
        for _ in range(_GRADIENT_STEPS):
            if size < 1e-9:
                break
            bent = gather(curvature * features.times(direction)) + _PENALTY * direction
            length = size / (direction @ bent)
            step = step + length * direction
            residual = residual - length * bent
            previous = size
            size = residual @ (residual / diagonal)
            direction = residual / diagonal + size / previous * direction
        current = loss(weights)
        while loss(weights + step) > current:
            step /= 2
        weights += step
    return weights
