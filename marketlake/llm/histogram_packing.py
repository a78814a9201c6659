"""Packing documents into as few training sequences as possible, over the whole corpus at once.

How many sequences are needed depends on the lengths alone, and there are no more lengths than
a sequence has tokens. So the corpus is reduced to a histogram of lengths, and the packing is
planned as a linear program over configurations, that is sets of lengths that fill one sequence:
how often is each used, so that every length is covered? Multiplicative weights solve it: lengths
that lag behind get dearer, and a knapsack finds the configuration of the highest price. The
solution is rounded down to whole sequences; what that leaves, a number that the sequence length
bounds, is packed by best fit.

The plan is a small table: the k-th piece of a length goes to this sequence, at this offset.
Pieces are numbered within their length by their task's own count and the counts of the tasks
before it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import written
from marketlake.llm.tokens import LETTER, SPACE, Encoder

WORD = re.compile(f"[{LETTER}]++(?![^{SPACE}.,;:!?])|[^{SPACE}]+")
PLAIN = re.compile(f"[{LETTER}]+")
CASED = re.compile("[^\0-ɏ]|İ|<")  # characters whose case depends on their place, and special tokens
REMEMBERED = 1_000_000
SHORT = 64  # characters of a word that is remembered
OFFERED = 48  # lengths that one knapsack chooses from
STEP = 0.5  # the most of a length's pieces that one configuration takes at once


class WordEncoder(Encoder):
    """Ids of texts by a vocabulary whose tokens tell where a word ends; white space has none.

    Words are encoded many in one string and told apart by those ends.
    """

    def __init__(self, path: str):
        super().__init__(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.lowers = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.words: dict[str, bytes] = {}

    def encode_words(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit numbers."""
        for start in range(0, len(texts), 256):
            cut = [WORD.findall(text.lower() if self.lowers and not CASED.search(text) else text) for text in texts[start : start + 256]]
            if len(self.words) > REMEMBERED:
                self.words.clear()
            new = set().union(*cut).difference(self.words)
            plain = [word for word in new if len(word) <= SHORT and PLAIN.fullmatch(word)]
            for first in range(0, len(plain), 4096):
                some = plain[first : first + 4096]
                strings = [" ".join(some[at : at + 64]) for at in range(0, len(some), 64)]
                ids = np.concatenate([np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)])
                ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
                if len(ends) == len(some):
                    whole = ids.tobytes()
                    self.words.update(zip(some, (whole[a:b] for a, b in zip([0, *ends], ends))))
            other = list(new.difference(self.words))
            self.words.update(zip(other, self.encode_all(other)))
            yield from (b"".join(map(self.words.__getitem__, words)) for words in cut)
            for word in other:
                if len(word) > SHORT:
                    del self.words[word]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python process."""
    return WordEncoder(path)


def knapsack(prices: np.ndarray, offered: np.ndarray, size: int) -> list[int]:
    """The lengths, each at most once, of at most `size` together whose prices add up to the most."""
    best, taken = np.zeros(size + 1), np.zeros((len(offered), size + 1), bool)
    for item, length in enumerate(offered.tolist()):
        added = best[: size + 1 - length] + prices[length]
        np.greater(added, best[length:], out=taken[item, length:])
        np.maximum(best[length:], added, out=best[length:])
    room, chosen = size, []
    for item in range(len(offered) - 1, -1, -1):
        if taken[item, room]:
            chosen.append(int(offered[item]))
            room -= chosen[-1]
    return chosen


def configurations(pieces: np.ndarray, size: int) -> Iterator[tuple[list[int], float]]:
    """Fractional uses of configurations that together cover `pieces[length]` pieces of each length.

    A length's weight, and with it its price, falls exponentially with the share of its pieces
    that is covered; longer pieces cost more a token, up to twice, as they are harder to place. Each
    step covers a length whole or by `STEP` of its pieces, so the number of steps depends on the
    number of lengths only.
    """
    uncovered, random, lengths = pieces.astype(float), np.random.default_rng(0), np.flatnonzero(pieces)
    while len(lengths):
        weight = np.exp(uncovered[lengths] / pieces[lengths] / 8)
        prices = np.zeros(size + 1)
        prices[lengths] = weight * lengths * (1 + lengths / size)
        chance = np.sqrt(uncovered[lengths]) * np.exp(3 * lengths / size)
        offered = lengths[np.argsort(random.exponential(size=len(lengths)) / chance)[:OFFERED]]
        chosen = knapsack(prices, offered, size)
        uses = min(min(uncovered[length], STEP * pieces[length]) for length in chosen)
        uncovered[chosen] -= uses
        yield chosen, uses
        lengths = lengths[uncovered[lengths] > 1e-9 * pieces[lengths]]


def best_fit(pieces: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Best-fit decreasing, whole runs of equal lengths and equal sequences at a time."""
    rooms: list[list[tuple[list[int], int]]] = [[] for _ in range(size + 1)]
    open_rooms = np.zeros(size + 1, bool)
    for length in np.flatnonzero(pieces)[::-1].tolist():
        left = int(pieces[length])
        while left:
            room = length + int(open_rooms[length:].argmax())
            held, copies = rooms[room].pop() if open_rooms[room] else ([], left)
            room = size - sum(held)
            each = min(room // length, left)
            used = min(copies, left // each)
            if held and copies > used:
                rooms[room].append((held, copies - used))
            open_rooms[room] = bool(rooms[room])
            rooms[room - each * length].append((held + [length] * each, used))
            open_rooms[room - each * length] = True
            left -= each * used
    return [group for groups in rooms for group in groups]


def plan(pieces: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Lengths of a sequence's pieces and the number of such sequences, for all pieces.

    Full configurations are used as often as the linear program says, rounded down.
    """
    left, full = pieces.copy(), []
    for chosen, uses in configurations(pieces, size):
        whole = int(uses + 1e-6)
        if whole and sum(chosen) == size:
            left[chosen] -= whole
            full.append((chosen, whole))
    return full + best_fit(left, size)


def places(groups: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """Where the k-th piece of each length goes: runs of pieces with their first sequence and offset."""
    runs, sequence, numbered = [], 0, Counter()
    for lengths, copies in groups:
        offset = 0
        for length in lengths:
            runs.append((length, numbered[length], sequence, offset))
            numbered[length] += copies
            offset += length
        sequence += copies
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "first": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def placed(groups: list[tuple[list[int], int]]) -> Callable[[Column, Column], Column]:
    """A column function: a piece's length and its number among those of that length to its place."""
    table = places(groups)
    key = table["length"] << 48 | table["first"]

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lengths, numbers in batches:
            number = numbers.to_numpy(zero_copy_only=False)
            run = np.searchsorted(key, lengths.to_numpy(zero_copy_only=False) << 48 | number, side="right") - 1
            sequence = table["sequence"][run] + number - table["first"][run]
            yield pa.StructArray.from_arrays([pa.array(sequence), pa.array(table["offset"][run])], ["sequence_id", "offset"])

    return found


def encoded_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """The documents' tokens in pieces; `part` and `nth` number the pieces of a length within a task."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, seen = word_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                rows = []
                for row, ids in enumerate(own.encode_words([text or "" for text in some.column("text").to_pylist()])):
                    ids += end
                    for start in range(0, len(ids) // 4, size):
                        length = min(size, len(ids) // 4 - start)
                        rows.append((row, start // size, start, length, ids[4 * start : 4 * (start + length)], part, seen[length]))
                        seen[length] += 1
                row, *columns = zip(*rows)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([some.column("doc_id").take(pa.array(row)), *map(pa.array, columns, kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, part bigint, nth bigint")


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: `doc_id`, `piece` (from 0), its `start` among the document's tokens,
    `length`, `ids` (little-endian unsigned 32-bit), `sequence_id` and `offset` there.

    Every document ends with `end_id`; a null text is that id alone. Only documents longer than
    `size` are cut, into full sequences and a rest. Repeated rows are packed each. Only `doc_id`
    and `text` are read, so other columns cannot clash. `tokenizer` must mark the ends of words.
    """
    pieces = written(encoded_pieces(docs, tokenizer, size, end_id), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most `size` rows
        histogram[length] = n
    place = placed(plan(histogram, size))
    found = pieces.join(counts, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return found.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
