"""Shared classifier utilities: training data sampling and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.corpus import deduplicate_by_id, filter_documents


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number of examples and total text bytes in a training sample."""

    max_examples: int = 20_000
    max_bytes: int = 48 << 20


def sample_training_examples(examples: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample untruncated texts (`doc_id`, `text`, `label`) by content hash, within `limits`.

    Texts are deduplicated per label so that a large group of duplicates cannot dominate training.
    Null text is treated as empty, and rows whose label is neither 0 nor 1 are dropped.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    examples = examples.select(
        F.col("doc_id").cast("long"), text, F.col("label").cast("int")
    )
    examples = deduplicate_by_id(examples.where(F.col("label").isin(0, 1)))
    deduplicated = examples.groupBy(F.xxhash64("text", "label").alias("draw")).agg(
        F.min("doc_id").alias("doc_id"), F.max(F.octet_length("text")).alias("bytes")
    )
    eligible = deduplicated.where(F.col("bytes") <= limits.max_bytes)
    sampled = eligible.orderBy("draw").limit(limits.max_examples)
    running_totals = sampled.withColumn(
        "so_far", F.sum("bytes").over(Window.orderBy("draw"))
    )
    return filter_documents(
        examples, running_totals.where(F.col("so_far") <= limits.max_bytes)
    )


@dataclass(frozen=True)
class PlattCalibration:
    """Sigmoid calibration that maps raw classifier scores to probabilities (Platt, 1999)."""

    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> PlattCalibration:
        """Fit by Newton's method until the loss stops decreasing. Scores must be out-of-sample."""
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        # Label smoothing keeps the slope finite when the scores separate the classes perfectly.
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design_matrix = np.column_stack([scores, np.ones(len(scores))])
        best = cls()
        while True:
            probabilities = best(scores)
            hessian = (
                design_matrix.T * probabilities * (1 - probabilities)
            ) @ design_matrix
            step = np.linalg.pinv(hessian) @ design_matrix.T @ (targets - probabilities)
            candidates = (
                cls(*([best.slope, best.intercept] + step / 2**n)) for n in range(10)
            )
            updated = min(
                candidates, key=lambda candidate: candidate.loss(scores, targets)
            )
            if updated.loss(scores, targets) >= best.loss(scores, targets) - 1e-9:
                return best
            best = updated

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self.slope * scores + self.intercept) / 2)) / 2

    def loss(self, scores: np.ndarray, targets: np.ndarray) -> float:
        """Return the total cross-entropy loss."""
        logits = self.slope * scores + self.intercept
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))
