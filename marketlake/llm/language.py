"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent runs of one to three letters, in order. A
document gets the same kind of list, and goes to the language for which its n-grams are
least out of place, summed over the list; an n-gram that a profile lacks counts as far as
the profile is long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm import training

UNKNOWN = "und"
LONGEST = 3
CODE_BITS = 21  # of a code point, so that three fit exactly into 64 bits
PIECE_CHARS = 1 << 18
# Texts further than this from every profile (0: same order, 1: no n-gram in common) are in no
# learned language. Texts in a learned one stay below 0.62; short lists vary more, so they get leeway.
FARTHEST = 0.65


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text's letters, with one space between words, and their counts."""
    parts = []
    for start in range(0, len(text), PIECE_CHARS):
        codes = np.frombuffer(text[start : start + PIECE_CHARS].encode("utf-32-le", "replace"), np.uint32)
        letter = letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32).astype(np.int64)
        follows = np.concatenate([[False], letter[:-1]])
        codes = np.concatenate([[32], codes[letter | follows], [32]])
        runs, all_runs = codes, [codes[codes != 32]]
        for size in range(2, LONGEST + 1):
            runs = (runs[:-1] << CODE_BITS) | codes[size - 1 :]
            all_runs.append(runs)
        parts.append(np.unique(np.concatenate(all_runs), return_counts=True))
    if len(parts) < 2:
        return parts[0] if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams in order; equal counts in order of their code."""
    if len(grams) > length:
        least = np.partition(counts, len(counts) - length)[len(counts) - length]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:length]


@dataclass
class Profiles:
    """Ranks of all languages' n-grams: one line per language, `length` where it lacks one."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The nearest language, the confidence in it, and whether it is near enough to be the text's.

        Without any letter, these are `und`, 0 and false.
        """
        own = ranked(*ngram_counts(text or ""), self.length)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0, False
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        places = np.where(known, self.ranks[:, at], self.length)
        apart = np.where(places < self.length, np.abs(places - np.arange(len(own))), self.length).mean(axis=1) / self.length
        best = int(np.argmin(apart))
        score = float(1 / np.exp((apart[best] - apart) / 0.02).sum())
        return self.languages[best], score, bool(apart[best] <= FARTHEST + len(own) ** -0.5)


def profiles_of(ranks: dict[str, np.ndarray], length: int) -> Profiles:
    """Line up each language's ranked n-grams."""
    languages = sorted(ranks)
    grams = np.unique(np.concatenate([np.zeros(0, np.int64), *ranks.values()]))
    lines = np.full((len(languages), len(grams)), length)
    for line, language in zip(lines, languages):
        line[np.searchsorted(grams, ranks[language])] = np.arange(len(ranks[language]))
    return Profiles(languages, grams, lines, length)


def train(docs: DataFrame, max_rows: int = 400, length: int = 400) -> Profiles:
    """Profiles from about `max_rows` documents of each language in `lang`, chosen by a hash.

    The n-grams are counted by Spark; `length` n-grams of each language reach the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                grams, counts = ngram_counts(text.as_py() or "")
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    rows = training.sampled(docs.where("lang is not null").select("doc_id", "lang", "text"), max_rows, by="lang")
    totals = rows.mapInArrow(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranks: dict[str, list[tuple[int, int]]] = {}
    for row in totals.withColumn("place", order).where(F.col("place") <= length).collect():
        ranks.setdefault(row["lang"], []).append((row["place"], row["gram"]))
    return profiles_of({lang: np.array([gram for _, gram in sorted(own)], np.int64) for lang, own in ranks.items()}, length)


def identifier(profiles: Profiles) -> Callable[[Column], Column]:
    """A column function: text to `lang`, the confidence `score` (0 to 1), and `near`.

    `near` is false where the text is far from all learned languages.
    """

    @F.arrow_udf("lang string, score double, near boolean")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [profiles.predict(text.as_py()) for text in texts]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], ["lang", "score", "near"])

    return lambda text: identified(F.lower(text))
