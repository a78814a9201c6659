"""Grouping spelling variants: words one edit apart, and the frequent form that each rare one stands for.

Two words of one edit share their first half or their last half. So each word is sent to the
words that share a half with it, and their list is sorted, read from the shared half on. A word
is compared with the whole sorted list at once: neighbours in the list share a beginning, for which
the three rows of the edit matrix within reach of the diagonal are computed only once, and a
range whose shared beginning is already more than one edit away is skipped as a whole. The work
for a word depends on how the list branches, not on its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.groups import CELL, dealt
from marketlake.llm.tables import written

BLOCK = 1 << 17  # words that share a half and are compared in one place
ROWS = 1 << 17  # words read before they are compared
QUERIES = 1 << 15
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """The runs of basic and Western European letters of a text, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit("([a-z\\u00C0-\\u00FF]+)"), F.lit(1))


def word_counts(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """How often each long enough `word` occurs, if often enough."""
    long = words.where(F.char_length("word") >= least_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def by_halves(words: DataFrame) -> DataFrame:
    """Each word in the lists of its halves.

    `shorter` is the length of the shorter word of the pairs that a list is for; `spelled` begins
    with the shared half and is the word reversed in lists of last halves (`reversed`).
    """
    shorter = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("shorter")
    sides = F.explode(F.array(F.struct(F.lit(False).alias("reversed"), F.col("word").alias("spelled")), F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("spelled")))).alias("side")
    listed = words.select("word", "n", shorter).where("shorter > 1").select("word", "n", "shorter", sides).select("word", "n", "shorter", "side.*")
    half = F.expr("left(spelled, if(reversed, shorter - shorter div 2, shorter div 2))")
    return listed.withColumn("list", F.xxhash64("shorter", "reversed", half))


def near_pairs(letters: np.ndarray, lengths: np.ndarray, places: np.ndarray, shorter: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of rows that are one edit apart, in lists sorted within each place.

    `letters` holds a word per row, padded with zeros to `shorter` + 3. Pairs are compared if they
    are in one place, share their first `shared` letters and one of them has `shorter` letters.
    """
    rows = len(letters)
    differ = letters[1:] != letters[:-1]
    common = np.concatenate([[-1], np.where(places[1:] == places[:-1], differ.argmax(axis=1), 0)])
    found = [np.zeros((2, 0), np.int64)]
    lists = np.flatnonzero(common < shared)
    list_ends = np.append(lists[1:], rows)
    for first in range(0, rows, QUERIES):
        word = np.arange(first, min(first + QUERIES, rows))
        own = np.searchsorted(lists, word, side="right") - 1
        start, end = lists[own], list_ends[own]
        word, start, end = (values[end - start > 1] for values in (word, start, end))
        # Edits between the range's shared beginning and the word's, one letter shorter, as long, one longer.
        less, same, more = np.ones(len(word), np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        for depth in range(shared, shorter + 1):
            starts = np.flatnonzero(common <= depth)
            ends = np.append(starts[1:], rows)
            low = np.searchsorted(starts, start)
            counts = np.searchsorted(starts, end) - low
            parent = np.repeat(np.arange(len(word)), counts)
            part = np.arange(len(parent)) + np.repeat(low - np.cumsum(counts) + counts, counts)
            letter = letters[starts[part], depth]
            kept = letter > 0  # zero: the word has ended
            parent, part, letter = parent[kept], part[kept], letter[kept]
            word, start, end = word[parent], starts[part], ends[part]
            next_less = np.minimum(less[parent] + (letter != letters[word, depth - 1]), same[parent] + 1)
            next_same = np.minimum(np.minimum(same[parent] + (letter != letters[word, depth]), more[parent] + 1), next_less + 1)
            next_more = np.minimum(more[parent] + (letter != letters[word, depth + 1]), next_same + 1)
            near = np.minimum(np.minimum(next_less, next_same), next_more) <= 1
            word, start, end, less, same, more = (values[near] for values in (word, start, end, next_less, next_same, next_more))
            if depth + 1 == shorter:
                edits = np.where(lengths[word] == shorter, same, more)
                hit = (edits == 1) & (lengths[start] == shorter)
                found.append(np.stack([word[hit], start[hit]]))
            elif depth == shorter:
                hit = (less == 1) & (lengths[word] == shorter)
                found.append(np.stack([word[hit], start[hit]]))
    return tuple(np.concatenate(found, axis=1))


def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Per word of complete places: how many words are near, and the most frequent of them."""
    keys = [rows.column(name).to_numpy() for name in CELL]
    places = np.cumsum(np.concatenate([[0], np.any([key[1:] != key[:-1] for key in keys], axis=0)]))
    apart = keys[1] != keys[2]
    blocks, counts = rows.column("_block").to_numpy(), rows.column("n").to_numpy()
    kinds = rows.column("shorter").to_numpy() * 2 + rows.column("reversed").to_numpy()
    spelled, words = rows.column("spelled").combine_chunks(), rows.column("word").combine_chunks()
    for kind in np.unique(kinds).tolist():
        some, shorter = np.flatnonzero(kinds == kind), kind // 2
        shared = shorter - shorter // 2 if kind % 2 else shorter // 2
        texts = [text.encode("latin-1") for text in spelled.take(pa.array(some)).to_pylist()]
        letters = np.frombuffer(b"".join(text.ljust(shorter + 3, b"\0") for text in texts), np.uint8).reshape(len(some), -1)
        lengths = np.array([len(text) for text in texts])
        word, near = near_pairs(letters, lengths, places[some], shorter, shared)
        ok = ~apart[some[word]] | (blocks[some[word]] != blocks[some[near]])
        if kind % 2:  # pairs that share the first half too are found there
            half = np.arange(1, shorter // 2 + 1)
            firsts = letters[np.arange(len(some))[:, None], lengths[:, None] - half]
            ok &= (firsts[word] != firsts[near]).any(axis=1)
        word, near = some[word[ok]], some[near[ok]]
        if len(word):
            own = words.take(pa.array(near))
            order = np.lexsort((pc.rank(own, "ascending", tiebreaker="dense").to_numpy(), -counts[near], word))
            first = np.flatnonzero(np.diff(word[order], prepend=-1))
            best = near[order][first]
            columns = [words.take(pa.array(word[order][first])), pa.array(np.diff(np.append(first, len(word)))), words.take(pa.array(best)), pa.array(counts[best])]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Per word with any near word: their number `n_near`, and `form`, the most frequent, with its `form_n`."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if rows >= ROWS and batch.num_rows:
                keys = [batch.column(name).to_numpy() for name in CELL]
                last = tuple(held[-1].column(name)[-1].as_py() for name in CELL)
                new = np.flatnonzero(np.any([key != value for key, value in zip(keys, last)], axis=0))
                if len(new):
                    cut = int(new[0])
                    yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held, rows, batch = [], 0, batch.slice(cut)
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
        if held:
            yield from compare(pa.Table.from_batches(held))

    placed = dealt(by_halves(words), "list", "word", BLOCK)
    ordered = placed.repartition(*CELL).sortWithinPartitions(*CELL, "shorter", "reversed", "spelled")
    found = ordered.mapInArrow(compared, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("least"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.least")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each `word` leads to, following `form` from word to word.

    Each round doubles the steps taken. A form is ten times as frequent as its word or more, so a
    count of 64 bits leaves room for 18 steps: five rounds are enough.
    """
    now = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    for _ in range(5):
        if now.where("moved").isEmpty():
            break
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = written(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return now.select("word", "root")


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Per distinct `word` with its count `n`: `form`, `root`, `n`, `n_near` and `form_n`.

    Near words differ by exactly one inserted, deleted or replaced character. The `form` is the
    most frequent near word (of equals, the first by code points) if it is at least `ratio` (10
    or more) times as frequent as the word, else null, as is its count `form_n`. `root` is where
    forms lead to, the word itself without one. Words hold characters up to U+00FF and no zero.
    """
    words = written(words.select("word", "n"), "words")
    found = written(words.join(near_words(words), "word", "left"), "near")
    is_form = F.col("form_n") >= ratio * F.col("n")
    chosen = found.select("word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"))
    last = roots(chosen.where("form is not null"))
    return chosen.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
