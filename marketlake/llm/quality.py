"""Text quality scores from a linear model over n-gram indicators weighted by class ratios.

The features of a text are the byte n-grams that occur in it, hashed to a fixed table.
Each is scaled by the log of how much more often it occurs in good than in poor texts, the
vector is brought to unit length, and a linear model with squared hinge loss is fitted to it
by dual coordinate descent. Margins become probabilities through a logistic curve fitted to
rows that the model had not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import training
from marketlake.llm.words import BLOCK_BYTES, text_bytes, word_hashes

MULTIPLIER = np.uint32(2654435761)


def table_size(bits: int) -> int:
    """The hashed n-grams and one more place, for a word that repeats at once."""
    return (1 << bits) + 1


class NgramIndicators:
    """Distinct hashed byte n-grams of texts, with one scratch table for all calls."""

    def __init__(self, sizes: tuple[int, ...] = (1, 2, 3, 4), bits: int = 18):
        self.sizes, self.shift = sizes, np.uint32(32 - bits)
        self.seen = np.zeros(table_size(bits), dtype=bool)

    def of_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's byte n-grams, and whether a word stands three times in a row."""
        data, ends = text_bytes(texts)
        words, places = word_hashes(texts)
        again = np.concatenate([[0], np.cumsum((words[2:] == words[1:-1]) & (words[1:-1] == words[:-2])), [0, 0]])
        for row in range(len(ends) - 1):
            a, b = places[row], places[row + 1] - 2
            self.seen[-1] = b > a and again[b] > again[a]
            yield self.of(data[ends[row] : ends[row + 1]])

    def of(self, data: np.ndarray) -> np.ndarray:
        longest = max(self.sizes)
        for start in range(0, len(data), BLOCK_BYTES):
            part = data[start : start + BLOCK_BYTES + longest - 1].astype(np.uint32)
            code = np.zeros(len(part), np.uint32)
            for size in range(1, min(longest, len(part)) + 1):
                code = (code[: len(part) - size + 1] + part[size - 1 :] + np.uint32(1)) * MULTIPLIER
                if size in self.sizes:
                    self.seen[(code ^ (code >> np.uint32(15))) * MULTIPLIER >> self.shift] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found.astype(np.uint32)


@dataclass
class QualityModel:
    """Per hashed n-gram: its share of the margin and of the vector's squared length."""

    pull: np.ndarray
    square: np.ndarray
    slope: float
    offset: float
    bits: int
    sizes: tuple[int, ...]

    def margin(self, grams: np.ndarray) -> float:
        return float(self.pull[grams].sum() / max(np.sqrt(self.square[grams].sum()), 1e-9))

    def probability(self, margin: np.ndarray | float) -> np.ndarray | float:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _weights(rows: list[np.ndarray], good: np.ndarray, size: int, cost: float, epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Class log-ratios of the n-grams, and the model fitted to the scaled indicators."""
    seen = np.ones((2, size))
    for grams, label in zip(rows, good):
        seen[int(label), grams] += 1
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    vectors = [ratio[grams] / max(np.linalg.norm(ratio[grams]), 1e-9) for grams in rows]
    sign, weight, dual = np.where(good, 1.0, -1.0), np.zeros(size), np.zeros(len(rows))
    ridge, order = 1 / (2 * cost), np.random.default_rng(7)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            grams, vector = rows[i], vectors[i]
            slope = sign[i] * (weight[grams] @ vector) - 1 + ridge * dual[i]
            new = max(dual[i] - slope / (1 + ridge), 0.0)
            if new != dual[i]:
                weight[grams] += (new - dual[i]) * sign[i] * vector
                largest, dual[i] = max(largest, abs(new - dual[i])), new
        if largest < 1e-3:
            break
    return ratio, weight


def fit_curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities (Newton steps)."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    design, point = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(design @ point, -30, 30)))
        slope = design.T @ (guess - target) + 1e-3 * point
        curve = (design * (guess * (1 - guess))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        point -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(point[0]), float(point[1])


def fit_rows(rows: list[np.ndarray], good: np.ndarray, bits: int, sizes: tuple[int, ...], cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit to rows of distinct n-grams; with one class only, every score is that class's share."""
    size = table_size(bits)
    if len(rows) < 10 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(size), np.ones(size), 0.0, float(np.log(share / (1 - share))), bits, sizes)
    spare = np.arange(len(rows)) % 4 == 0
    both = lambda part: good[part].any() and not good[part].all()
    curve = (4.0, 0.0)
    if both(spare) and both(~spare):
        ratio, weight = _weights([r for r, s in zip(rows, spare) if not s], good[~spare], size, cost, epochs)
        trial = QualityModel(ratio * weight, ratio**2, 1, 0, bits, sizes)
        curve = fit_curve(np.array([trial.margin(r) for r, s in zip(rows, spare) if s]), good[spare])
    ratio, weight = _weights(rows, good, size, cost, epochs)
    return QualityModel(ratio * weight, ratio**2, *curve, bits, sizes)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 4000, bits: int = 18, sizes: tuple[int, ...] = (1, 2, 3, 4)) -> QualityModel:
    """Fit to about `max_rows` labelled documents, chosen by a hash of their ids.

    `max_rows` bounds what reaches the driver: their distinct n-grams, about 6 KB a document.
    """
    chosen = training.sampled(training.agreed_labels(labels, label), max_rows)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = NgramIndicators(sizes, bits)
        for batch in batches:
            found = [row.tobytes() for row in grams.of_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "grams"])

    pairs = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    rows = pairs.mapInArrow(featured, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int, grams binary").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["grams"]))
    return fit_rows([np.frombuffer(r["grams"], np.uint32) for r in rows], np.array([r["label"] == 1 for r in rows], dtype=bool), bits, sizes)


def scorer(model: QualityModel) -> Callable[[Column], Column]:
    """A column function: text to the probability, 0 to 1, that it is good (null as empty)."""

    @F.arrow_udf("double")
    def good(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams = NgramIndicators(model.sizes, model.bits)
        for texts in batches:
            margins = np.array([model.margin(row) for row in grams.of_texts(texts)])
            yield pa.array(model.probability(margins), pa.float64())

    return good
