"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine.

Terms are words and their beginnings, so that a stem counts under any ending. Only terms
that occur clearly more often in toxic examples span the vectors: in whole vocabularies the
topic of a text would decide what is near, not its tone. The examples lie in an inverted
index in blocks. For each block and term it holds the largest weight, which bounds the cosine
of every example in the block; a search visits blocks by falling bound and stops when the
bound is below the last of the nearest examples found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import training
from marketlake.llm.quality import fit_curve
from marketlake.llm.words import shingle_hashes, word_hashes

HEADS = (4, 5, 6, 7, 8)
BLOCK = 64
RESULT = "score double, evidence array<struct<doc_id: bigint, similarity: double>>"


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct terms (hashes of words and word beginnings) and their counts."""
    hashes, places = word_hashes(texts, HEADS)
    for a, b in zip(places, places[1:]):
        terms, counts = np.unique(hashes[:, a:b], return_counts=True)
        yield terms[terms > 0], counts[terms > 0]


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors over the chosen terms, in blocks of similar ones."""

    terms: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    plain_share: float
    neighbours: int = 15
    slope: float = 1.0
    offset: float = 0.0
    peaks: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        starts = np.arange(0, len(self.vectors), BLOCK)
        self.peaks = np.maximum.reduceat(self.vectors, starts, axis=0) if len(starts) else np.zeros((0, len(self.terms)))

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of a text's known terms, at unit length."""
        if not len(self.terms) or not len(terms):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        weight = (1 + np.log(counts[known])) * self.idf[at[known]]
        return at[known], weight / max(np.linalg.norm(weight), 1e-12)

    def nearest(self, at: np.ndarray, weight: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, exact; ties go to the earlier example."""
        bounds = self.peaks[:, at] @ weight
        found, cosines, last = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(found) >= self.neighbours and bounds[block] < last - 1e-12):
                break
            own = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.vectors)))
            own = own[own != skip]
            found, cosines = np.concatenate([found, own]), np.concatenate([cosines, self.vectors[own][:, at] @ weight])
            best = np.lexsort((found, -cosines))[: self.neighbours]
            found, cosines = found[best], cosines[best]
            last = cosines[-1] if len(cosines) else 0.0
        return found[cosines > 0], cosines[cosines > 0]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Log-odds of toxic among the neighbours, weighted by cosine."""
        weight = cosines**2
        share = (weight @ self.toxic[found] + self.plain_share) / (weight.sum() + 1)
        return float(np.log(share / (1 - share)))

    def score(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """0 to 1. A text without any chosen term scores as the examples without one."""
        if not len(found):
            return self.plain_share
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.vote(found, cosines) + self.offset, -30, 30))))


def build_index(rows: list[tuple[int, np.ndarray, np.ndarray, bool]], least_z: float = 6.0, least_texts: int = 5) -> ExampleIndex:
    """Choose the terms and index the examples: rows of (id, terms, counts, toxic)."""
    toxic = np.array([row[3] for row in rows], dtype=bool)
    terms, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *(row[1] for row in rows)]), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), [len(row[1]) for row in rows])
    total = np.bincount(place, minlength=len(terms))
    bad = np.bincount(place[toxic[owner]], minlength=len(terms))
    sides = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    share = total / max(len(rows), 1)
    gap = (bad / sides[0] - (total - bad) / sides[1]) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / sides[0] + 1 / sides[1]))
    chosen = (gap >= least_z) & (total >= least_texts)
    idf = np.log((len(rows) + 1) / (total[chosen] + 1)) + 1
    index = ExampleIndex(terms[chosen], idf, np.zeros((0, int(chosen.sum()))), toxic[:0], np.zeros(0, np.int64), 0.0)
    vectors, plain = np.zeros((len(rows), len(index.terms))), np.ones(len(rows), dtype=bool)
    for i, (_, own, counts, _) in enumerate(rows):
        at, weight = index.vector(own, counts)
        vectors[i, at], plain[i] = weight, not len(at)
    order = np.flatnonzero(~plain)
    if len(order):
        order = order[np.lexsort((order, vectors[order].max(axis=1), vectors[order].argmax(axis=1)))]
    ids = np.array([row[0] for row in rows], dtype=np.int64)
    share = float((toxic[plain].sum() + 0.5) / (plain.sum() + 1))
    index = ExampleIndex(index.terms, idf, vectors[order], toxic[order], ids[order], min(max(share, 1e-3), 1 - 1e-3))
    if len(order) > 20 and toxic[order].any() and not toxic[order].all():
        votes = np.array([index.vote(*index.nearest(np.flatnonzero(v), v[v > 0], skip=i)) for i, v in enumerate(index.vectors)])
        index.slope, index.offset = fit_curve(votes, index.toxic)
    return index


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 4000) -> ExampleIndex:
    """Index about `max_rows` labelled documents, chosen by a hash of their ids.

    `max_rows` bounds what reaches the driver: their distinct terms, about 12 KB a document.
    Of near copies, which would make every word of theirs look telling, one example stays.
    """
    chosen = training.sampled(training.agreed_labels(labels, label), max_rows)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [(terms.tobytes(), counts.astype(np.uint32).tobytes()) for terms, counts in term_counts(texts)]
            runs, ends = shingle_hashes(texts, 5)
            least = [int(runs[a:b].min() >> np.uint64(1)) if b > a else 0 for a, b in zip(ends, ends[1:])]
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("label"), pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.binary()), pa.array(least, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "terms", "counts", "least_run"])

    pairs = docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    rows = pairs.mapInArrow(counted, "doc_id bigint, label int, terms binary, counts binary, least_run bigint").collect()
    first = {(row["least_run"], row["label"]): row for row in sorted(rows, key=lambda row: -row["doc_id"])}
    kept = sorted(first.values(), key=lambda row: row["doc_id"])
    return build_index([(r["doc_id"], np.frombuffer(r["terms"], np.uint64), np.frombuffer(r["counts"], np.uint32), r["label"] == 1) for r in kept])


def scorer(index: ExampleIndex) -> Callable[[Column], Column]:
    """A column function: text to its score and the three nearest examples (null as empty)."""

    @F.arrow_udf(RESULT)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[bytes, tuple[float, list]] = {}
        for texts in batches:
            hashes, places = word_hashes(texts, HEADS)
            hit = np.zeros(hashes.shape, dtype=bool)
            if len(index.terms):
                for line, own in enumerate(hashes):
                    hit[line] = index.terms[np.minimum(np.searchsorted(index.terms, own), len(index.terms) - 1)] == own
            some = np.concatenate([[0], np.cumsum(hit.any(axis=0))])
            scores, evidence = [], []
            for a, b in zip(places, places[1:]):
                terms, counts = np.zeros(0, np.uint64), np.zeros(0)
                if some[b] > some[a]:
                    terms, counts = np.unique(hashes[:, a:b][hit[:, a:b]], return_counts=True)
                key = terms.tobytes() + counts.astype(np.float64).tobytes()
                if key not in known:
                    found, cosines = index.nearest(*index.vector(terms, counts))
                    near = [{"doc_id": int(index.ids[i]), "similarity": float(c)} for i, c in zip(found[:3], cosines[:3])]
                    if len(known) > 100_000:
                        known.clear()
                    known[key] = index.score(found, cosines), near
                scores.append(known[key][0])
                evidence.append(known[key][1])
            near = pa.array(evidence, pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64())])))
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), near], ["score", "evidence"])

    return lambda text: scored(F.lower(text))
