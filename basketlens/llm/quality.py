"""Score text quality by the labels of the most similar labelled texts.

A text is described by its surface, not its topic: the shapes of its words
(letter case, digits, marks), which shapes follow each other, and how soon
words come again.  The counts are weighted by rarity and projected to a
latent space by a singular value decomposition of the labelled sample.  The
sample's vectors go to every task, their number being bounded, and every
document is compared with all of them by exact cosine, block by block.  The
nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.labelled import PER_CLASS, labelled_sample
from basketlens.llm.text import SPACES, Rolling, Texts, mix, texts

BUCKETS = 1024
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK_ROWS = 512


def _shapes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("a") : ord("z") + 1] = table[128:] = ord("a")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


def surface_counts(rows: Texts) -> np.ndarray:
    """Rows by buckets: how often each hashed surface feature occurs, as a share of the words."""
    data, starts, ends, first = rows.words(SPACES, lower=False)
    n, counts = len(starts), np.diff(first)
    total = np.zeros((len(rows), BUCKETS), np.float32)
    if not n:
        return total
    row = np.repeat(np.arange(len(rows)), counts)
    # A shape names each run of like characters once: "Word's" is "Aa'a".
    shape = _shapes()[data]
    runs = np.append(True, shape[1:] != shape[:-1])
    runs[starts] = True
    place = np.append(0, np.cumsum(runs))
    shapes = Rolling(shape[runs]).spans(place[starts], place[ends])

    words = Rolling(data).spans(starts, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(words, kind="stable")
    gap = np.zeros(n, np.int64)
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]]) + 1
    gap[order[again]] = order[again] - order[again - 1]
    gap = np.minimum(np.ceil(np.log2(gap + 1)), 6).astype(np.uint64)

    follows = mix(shapes[1:] + mix(shapes[:-1]))[row[1:] == row[:-1]]
    for values, at in ((shapes, row), (follows, row[1:][row[1:] == row[:-1]]), (mix(gap + np.uint64(7)), row)):
        slots = at * BUCKETS + (values >> np.uint64(54)).astype(np.int64)
        total += np.bincount(slots, minlength=total.size).reshape(total.shape).astype(np.float32)
    return total / np.maximum(counts, 1).astype(np.float32)[:, None]


@dataclass
class Neighbours:
    """Labelled vectors in the latent space; ``share`` is the part of them with label 1."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Neighbours:
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = np.sqrt(counts) * rarity
        _, axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
        model = cls(rarity, axes[:, ::-1][:, :DIMENSIONS].astype(np.float32), np.zeros((0, 0)), labels.astype(np.float32), float(labels.mean()) if len(labels) else 0.5)
        model.vectors = model.project(counts)
        return model

    def project(self, counts: np.ndarray) -> np.ndarray:
        x = (np.sqrt(counts) * self.rarity) @ self.axes
        return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The nearest vectors' labels, weighted by similarity; the classes' sizes are evened out."""
        scores = np.full(len(counts), self.share)
        if not len(self.labels) or self.share in (0.0, 1.0):
            return scores
        weight = np.where(self.labels == 1, 0.5 / self.share, 0.5 / (1 - self.share))
        k = min(NEIGHBOURS, len(self.labels))
        x = self.project(counts)
        for at in range(0, len(x), BLOCK_ROWS):
            cosines = x[at : at + BLOCK_ROWS] @ self.vectors.T
            near = np.argpartition(cosines, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 8 * weight[near]
            total = votes.sum(axis=1)
            some = total > 0
            scores[at : at + BLOCK_ROWS][some] = ((votes * self.labels[near]).sum(axis=1)[some] / total[some]).clip(0, 1)
        return scores


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in texts(batches):
        counts = surface_counts(chunk)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in counts], pa.binary()), chunk.rows.column("label")], ["counts", "label"])


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, *, label: str = "quality", id: str = "doc_id", text: str = "text", per_class: int = PER_CLASS) -> Neighbours:
    """Describe at most ``per_class`` labelled documents of each class, for voting."""
    sample = labelled_sample(docs, labels, label, usable, id=id, text=text, per_class=per_class)
    rows = sample.mapInArrow(_described, "counts binary, label int").toPandas()
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, BUCKETS)
    return Neighbours.fit(counts, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: Neighbours, *, text: str = "text") -> DataFrame:
    """Each row and column of ``docs`` with ``quality_score`` added: 0 to 1, higher is better.

    It replaces a column of that name.  Null and blank texts get the sample's
    share of good texts, as does every text when the sample has one class only.
    """
    docs = docs.drop("quality_score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts(batches, text):
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns, pa.array(model.score(surface_counts(chunk)).astype(np.float64))], [*names, "quality_score"])

    return docs.mapInArrow(score, docs.withColumn("quality_score", F.lit(None).cast("double")).schema)
