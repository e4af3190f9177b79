"""Text quality by a vote of the nearest labelled documents.

Documents become latent-semantic vectors: weighted frequencies of byte trigrams
and of character-shape trigrams, projected on the leading singular vectors of a
labelled sample.  The sample's vectors are broadcast, every document is compared
with all of them in one matrix product per block, and the labels of the most
similar ones are averaged, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.tables import fold, read_table
from trialframe.llm.text import pieces, text_buffer

HALF = 2048

# Letters and digits become one sign per class; punctuation stays as it is.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = _SHAPE[0x80:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


@dataclass
class LabelledVectors:
    """Unit vectors of the labelled sample with their labels, and how to make such vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def _bucket(signs: np.ndarray) -> np.ndarray:
    x = signs.astype(np.uint32)
    code = x[:-2] * np.uint32(65536) + x[1:-1] * np.uint32(256) + x[2:]
    return ((code * np.uint32(2654435769)) >> np.uint32(21)).astype(np.int64)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: damped trigram frequencies, raw in one half and of shapes in the other."""
    data, offsets = text_buffer(texts)
    out = np.zeros((len(texts), 2 * HALF), np.float32)
    if len(data) < 3:
        return out
    last = np.minimum(offsets[1:] - 2, len(data) - 2)
    sizes = np.maximum(last - offsets[:-1], 0)
    row = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(row)) + np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
    for half, signs in enumerate((data, _SHAPE[data])):
        found = np.bincount(row * HALF + _bucket(signs)[at], minlength=len(texts) * HALF)
        share = found.reshape(len(texts), HALF) / np.maximum(sizes, 1)[:, None]
        out[:, half * HALF : (half + 1) * HALF] = np.sqrt(share)
    return out


def _vectors(rows: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    found = (rows * weights) @ axes
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), np.float32(1e-9))


def _leading_axes(rows: np.ndarray, axes: int, steps: int = 8) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration; needs little more room than the rows."""
    found = np.random.default_rng(0).normal(size=(rows.shape[1], axes + 16)).astype(np.float32)
    for _ in range(steps):
        found = np.linalg.qr(rows.T @ (rows @ found))[0]
    _, _, turn = np.linalg.svd(rows @ found, full_matrices=False)
    return np.ascontiguousarray(found @ turn[:axes].T)


def fit_neighbours(labelled: DataFrame, most: int = 4000, axes: int = 64) -> LabelledVectors:
    """Make the reference vectors from ``id, text, label`` (0 or 1).

    At most ``most`` rows are used, chosen by a hash of their ids; that bounds what is
    sent to the driver and broadcast.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = [x.tobytes() for x in features(batch.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("label")], names=["row", "label"])

    known = labelled.where("label IS NOT NULL")
    chosen = known.select("id").orderBy(F.xxhash64("id"), "id").limit(most)
    found = (
        known.join(F.broadcast(chosen.distinct()), "id", "left_semi")
        .select("text", F.col("label").cast("int").alias("label"))
        .mapInArrow(run, "row binary, label int")
        .toArrow()
    )
    rows = np.frombuffer(b"".join(found["row"].to_pylist()), np.float16).reshape(-1, 2 * HALF).astype(np.float32)
    labels = found["label"].to_numpy().astype(np.float32)
    if not len(rows):
        return LabelledVectors(np.ones(2 * HALF, np.float32), np.zeros((2 * HALF, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    # Rare trigrams say more about a document than those that all share.
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
    basis = _leading_axes(rows * weights, axes)
    return LabelledVectors(weights, basis, _vectors(rows, weights, basis), labels, float(labels.mean()))


def vote(model: LabelledVectors, rows: np.ndarray, neighbours: int = 15) -> np.ndarray:
    """The similarity-weighted share of label 1 among each row's nearest labelled documents."""
    k = min(neighbours, len(model.labels))
    if not k:
        return np.full(len(rows), model.prior)
    cosine = _vectors(rows, model.weights, model.axes) @ model.vectors.T
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** 8
    # One more vote of small weight for the overall share decides when nothing is near.
    return ((weight * model.labels[near]).sum(axis=1) + 1e-3 * model.prior) / (weight.sum(axis=1) + 1e-3)


def score_quality(documents: DataFrame, model: LabelledVectors) -> DataFrame:
    """``id, score`` for every row of ``id, text``; higher means label 1 is likelier.

    Null, empty and very short texts get the share of label 1 among all labelled
    documents, and so does everything if there are no labels (then 0.5).
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            scores = vote(shared.value, features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInArrow(run, f"id {id_type}, score double")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four of five folds of the labels."""
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    labelled = documents.join(labels.where(fold("id", 5) != 0), "id")
    scored = score_quality(documents, fit_neighbours(labelled))
    return scored.select(
        F.col("id").alias("doc_id"),
        (fold("id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
