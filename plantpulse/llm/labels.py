"""Labelled rows for the text classifiers: folds, bounded training samples, and the logistic fit they share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most, drawn by a hash of their id.
TRAINING_ROWS = 10_000


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's label is kept from training: its id falls in this fold. False for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """``text, label`` of up to ``rows`` labelled documents outside the held-out fold.

    Conflicting or missing labels and null texts are left out. The ids are
    chosen first, so that only their texts travel.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(folds, fold)).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("_other")).filter("label = _other").drop("_other")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return texts.select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"])[["text", "label"]]


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 60) -> np.ndarray:
    """Weights of a ridge logistic regression on targets from 0 to 1; the first feature is the unpenalised constant."""
    weights = np.zeros(features.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[0] = 1e-6

    def loss(w: np.ndarray) -> float:
        z = features @ w
        return float(np.sum(np.logaddexp(0, z) - target * z) + 0.5 * np.sum(ridge * w * w))

    now = loss(weights)
    for _ in range(steps):
        p = sigmoid(features @ weights)
        slope = features.T @ (p - target) + ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag(ridge + 1e-9)
        step = np.linalg.solve(curve, slope)
        while (new := loss(weights - step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        weights, gain, now = weights - step, now - new, new
        if gain < 1e-7 * max(1.0, now):
            break
    return weights


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
