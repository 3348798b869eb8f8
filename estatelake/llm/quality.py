"""Judge the quality of texts by their nearest labelled neighbours.

A text is described by how often each pair of adjacent bytes occurs in it (hashed
to ``TERMS`` terms, rare pairs weighing more) and by how many of its words repeat
the word before.  A singular value decomposition of the labelled texts turns this
into a short vector.  The labelled vectors go to every executor; blocks of texts
are multiplied with all of them, which gives exact cosines, and the labels of the
nearest ones vote, weighted by similarity.

The labelled sample is bounded by ``max_examples``, so the model has the same size
for any corpus; every text is scored whole.  A text without any pair (NULL, empty
or one character) gets the mean label, and without usable labels every score is
0.5.  Rows whose label or text is missing are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TERMS = 1024
#: Share of a vector's length that goes to the repetition of words.
REPEAT_WEIGHT = 0.6
#: Texts scored at once: a block's cosines with all examples take 8 MB.
BLOCK = 250


def describe(texts: list[str | None]) -> np.ndarray:
    """Square roots of shares: ``TERMS`` byte pairs, then repeated and other words."""
    rows = np.zeros((len(texts), TERMS + 2), np.float32)
    for row, text in zip(rows, texts, strict=True):
        raw = (text or "").encode("utf-8", "replace")
        if len(raw) < 2:
            continue
        code = np.frombuffer(raw, np.uint8).astype(np.int32)
        row[:TERMS] = np.sqrt(np.bincount((code[:-1] * 251 + code[1:] * 7919) % TERMS, minlength=TERMS) / (len(raw) - 1))
        words = raw.split()
        repeated = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
        row[TERMS:] = repeated**0.5, (1 - repeated) ** 0.5
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    """Labelled latent vectors and what turns a text into such a vector."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15
    sharpness: int = 32

    @classmethod
    def fit(cls, described: np.ndarray, labels: np.ndarray, dimensions: int = 16) -> QualityModel:
        rarity = np.log((len(labels) + 1) / ((described > 0).sum(axis=0) + 1)).astype(np.float32) + 0.2
        model = cls(rarity, np.eye(TERMS + 2, dtype=np.float32), np.empty(0), labels.astype(np.float32))
        terms = model.weigh(described)
        axes = np.random.default_rng(0).standard_normal((TERMS + 2, dimensions + 16)).astype(np.float32)
        for _ in range(12):  # subspace iteration towards the largest singular vectors
            axes = np.linalg.qr(terms.T @ (terms @ axes))[0]
        axes = axes @ np.linalg.svd(terms @ axes, full_matrices=False)[2].T[:, :dimensions]
        return cls(rarity, axes, _unit(terms @ axes), model.labels)

    def weigh(self, described: np.ndarray) -> np.ndarray:
        return np.hstack([_unit(described[:, :TERMS] * self.rarity[:TERMS]), described[:, TERMS:] * REPEAT_WEIGHT])

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = _unit(self.weigh(describe(texts)) @ self.axes) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(float) ** self.sharpness
        few = 1e-12
        votes = (weight * self.labels[nearest]).sum(axis=1) + few * self.labels.mean()
        return np.clip(votes / (weight.sum(axis=1) + few), 0, 1)


def is_held_out(doc_id: str | Column, folds: int = 5) -> Column:
    """Whether a document is kept out of learning: one fold of a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 8192, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> QualityModel:
    """Fit a model on at most ``max_examples`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id from all labels, so it is the same every time.
    """
    wanted = (labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~is_held_out("id"))
              .orderBy(F.xxhash64("id"), "label").limit(max_examples))
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(wanted), "id")

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = describe(frame["text"].tolist())
            yield pd.DataFrame({"label": frame["label"], "row": [r.tobytes() for r in rows]})

    rows = (found.where("text IS NOT NULL").select("label", "text")
            .mapInPandas(features, "label int, row binary").orderBy("row", "label").limit(max_examples).toPandas())
    if not len(rows):
        return QualityModel(*(np.empty(0, np.float32),) * 4)
    described = np.frombuffer(b"".join(rows["row"]), np.float32).reshape(len(rows), -1)
    return QualityModel.fit(described, rows["label"].to_numpy())


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """The likelihood, from 0 to 1, that a text is labelled 1."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            parts = [model.score(batch.iloc[at : at + BLOCK].tolist()) for at in range(0, len(batch), BLOCK)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score(text)


def quality_report(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document and the class it implies."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), quality_score(model).alias("score"))
    return scored.select("*", (F.col("score") >= threshold).cast("int").alias("predicted"))
