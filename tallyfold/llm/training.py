"""Fold assignment, stratified sampling of labelled documents, and fitting of small models."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, crc32, lit, pmod, xxhash64

from tallyfold.llm.documents import sanitized_text

Model = TypeVar("Model")
_HASH_BUCKETS = 1 << 62
_BATCH_ROWS = 1024


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Return a stratified sample of at most ``per_class`` documents per class.

    The result has ``doc_id``, ``text``, ``label`` and ``weight``, the number of labelled documents
    each sampled row represents. Sampling uses a hash of the id, so it is independent of row order.
    Labels other than 0 and 1 are ignored, conflicts resolve to 1, and duplicate rows count once.
    """
    doc_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    class_sizes = doc_labels.agg(
        *(count_if(col("label") == value) for value in (0, 1))
    ).first()
    sample_key = pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    # Pre-filter so the sort does not collect ``per_class`` rows from every partition.
    negative, positive = (
        doc_labels.filter(
            (col("label") == value) & (sample_key * size <= 2 * per_class)
        )
        .orderBy(sample_key, "doc_id")
        .limit(per_class)
        .withColumn("weight", lit(max(size / per_class, 1.0)))
        for value, size in enumerate(class_sizes)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(negative.unionByName(positive)), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.max(sanitized_text()).alias("text"))
    )


def fit_on_executor(
    examples: DataFrame, fit: Callable[[pa.Table], Model]
) -> Model | None:
    """Fit a model to a bounded table on a single executor. Return None if the table is empty."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            model = fit(pa.Table.from_batches(all_batches))
            yield pa.record_batch({"model": [cloudpickle.dumps(model)]})

    result = examples.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    return cloudpickle.loads(result[0].model) if result else None


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the squared hinge loss by Newton's method (Keerthi and DeCoste, 2005)."""
    signs = 2.0 * labels - 1

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (features @ weights.astype(features.dtype)), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.square(hinge_losses(weights))

    weights = np.zeros(features.shape[1])
    while True:
        support = np.flatnonzero(hinge_losses(weights))
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for rows in np.array_split(support, len(support) // _BATCH_ROWS + 1):
            scale = np.sqrt(costs[rows])
            vectors = features[rows] * scale[:, None]
            hessian += vectors.T @ vectors
            rhs += (signs[rows] * scale) @ vectors
        step = np.linalg.solve(hessian, rhs) - weights
        best_weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(12)), key=loss
        )
        if loss(best_weights) >= loss(weights) * (1 - 1e-6):
            return best_weights
        weights = best_weights


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def with_score(docs: DataFrame, score: Column) -> DataFrame:
    """Add ``score`` and a ``predicted`` label: 1 if the score is at least 0.5, otherwise 0."""
    predicted = (col("score") >= 0.5).cast("int")
    return docs.withColumn("score", score).withColumn("predicted", predicted)
