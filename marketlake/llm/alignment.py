"""Aligning the tokens of two tokenizers over the same texts, and counting which ids match.

Tokenizer A is byte-level and reads a space and the text; B is a piece model, which adds that
space itself. Where a token of A and one of B end at the same byte, the two are linked, and the
tokens since the last such place form a group.

Texts are shuffled by their full content first, so each distinct text is encoded and aligned
once; its links count as often as the text occurs. Of two linked tokens, the shorter is the end
of the longer. The two vocabularies therefore allow no more linked id pairs than their tokens
have bytes (under a million), however large the corpus is, so the table of pair counts may go
to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex as re
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import written
from marketlake.llm.tokens import LETTER, PART, SPACE

# Where a piece of B reaches over other white space, only a plain space after other characters starts a part.
FROM_SPACE = re.compile(f" (?:[^ ]+|(?<=[{SPACE}]) )*")
LETTERS_END = re.compile(r"(?<=\p{L})(?=\P{L})")
LONG = 1 << 15  # characters of a part that is cut further
SHORT = 64  # characters of a part that is remembered
REMEMBERED = 600_000
JOINED = 512

TOKENS = "n_a bigint, n_b bigint, groups_sha256 string, pairs binary"


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, which writes every byte as one printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return out


class Aligner:
    """Aligns texts part by part; short parts repeat often and are remembered."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.a_bytes = byte_level_tokens(self.a.get_vocab(with_added_tokens=True))
        model = sentencepiece_model_pb2.ModelProto()
        with open(pieces, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False  # the parts carry the space themselves
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        names = [piece.piece for piece in model.pieces]
        if any(re.search(f"[^▁]▁|[{LETTER}][.,;:!?]", name) for name in names):
            raise ValueError(f"{pieces} has pieces that go on after a word, so texts can't be aligned in parts")
        self.b_bytes = [bytes([int(name[3:5], 16)]) if piece.type == piece.BYTE else name.replace("▁", " ").encode() for name, piece in zip(names, model.pieces)]
        if len(self.a_bytes) * len(names) > 1 << 32:
            raise ValueError("a pair of ids must fit into 32 bits")
        self.reached = "".join({space for name in names for space in re.findall(f"(?<=[^▁{SPACE}])[{SPACE}]", name)})
        self.a_sizes, self.b_sizes = (np.array([len(token) for token in tokens], np.int64) for tokens in (self.a_bytes, self.b_bytes))
        self.joint = {name[k : k + 2] for name in names for k in range(len(name) - 1)}
        marked = [[f"{i}{mark}" for i in range(max(len(self.a_bytes), len(names)))] for mark in ",|;"]
        self.marked, self.bar, self.end = sum(marked, []), len(marked[0]), 2 * len(marked[0])
        self.known: dict[str, tuple | None] = {}

    def shorter(self, part: str) -> list[str]:
        """A long part, cut where letters end and no piece of B goes on."""
        cuts = [0]
        for place in LETTERS_END.finditer(part):
            if place.start() - cuts[-1] >= LONG and part[place.start() - 1 : place.start() + 1] not in self.joint:
                cuts.append(place.start())
        return [part[start:end] for start, end in zip(cuts, [*cuts[1:], len(part)])]

    def parts_of(self, text: str) -> list[str]:
        """The text after a space, cut where neither tokenizer has a token across."""
        parts = (FROM_SPACE if any(space in text for space in self.reached) else PART).findall(f" {text}")
        if len(text) <= LONG or max(map(len, parts)) <= LONG:
            return parts
        return [piece for part in parts for piece in (self.shorter(part) if len(part) > LONG else [part])]

    def align(self, parts: list[str], joined: int = JOINED) -> Iterator[tuple | None]:
        """Numbers of A's and B's tokens, the groups as text and the linked pairs of each part.

        None where the tokens' bytes differ from the part. Several parts are encoded in one
        string, as each string has a price of its own.
        """
        strings = ["".join(parts[at : at + joined]) for at in range(0, len(parts), joined)]
        found_a = self.a.encode_batch_fast(strings, add_special_tokens=False)
        for k, (string, a, b) in enumerate(zip(strings, found_a, self.b.encode(strings, num_threads=1))):
            own, a, data = parts[k * joined : (k + 1) * joined], a.ids, string.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
                yield from [None] if len(own) == 1 else self.align(own, 1)
                continue
            a, b = np.array(a), np.array(b)
            ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
            common, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
            pairs = (a[at_a] * len(self.b_bytes) + b[at_b]).astype("<u4").tobytes()
            order = np.argsort(np.concatenate([2 * np.searchsorted(common, ends_a), 2 * np.searchsorted(common, ends_b) + 1]), kind="stable")
            a[at_a] += self.bar
            b[at_b] += self.end
            groups = list(map(self.marked.__getitem__, np.concatenate([a, b])[order].tolist()))
            last = np.searchsorted(common, np.cumsum([len(part.encode()) for part in own]))
            n_a, n_b = at_a[last] + 1, at_b[last] + 1
            i = m = first = 0
            for j, n, end in zip(n_a.tolist(), n_b.tolist(), (4 * last + 4).tolist()):
                yield j - i, n - m, "".join(groups[i + m : j + n]), pairs[first:end]
                i, m, first = j, n, end

    def align_all(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, bytes]]:
        """Token numbers, the checksum of the groups and the linked pairs of each text."""
        for start in range(0, len(texts), 256):
            cut = [self.parts_of(text) if text else [] for text in texts[start : start + 256]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = list(set().union(*cut).difference(self.known))
            alone = [part for part in new if len(part) > SHORT or not part[0].isspace() or part[-1].isspace()]
            new = list(set(new).difference(alone))
            for parts, joined in ((new, JOINED), (alone, 1)):
                for first in range(0, len(parts), 4096):
                    some = parts[first : first + 4096]
                    self.known.update(zip(some, self.align(some, joined)))
            for parts in cut:
                found = list(map(self.known.__getitem__, parts))
                if not found or None in found:
                    yield 0, 0, "", b""
                    continue
                n_a, n_b, groups, pairs = zip(*found)
                yield sum(n_a), sum(n_b), hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(), b"".join(pairs)
            for part in alone:
                if len(part) > SHORT:
                    del self.known[part]


@cache
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner per pair of files and Python process."""
    return Aligner(byte_level, pieces)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids; `copies` tells how often a text occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                links = some.column("pairs").to_pylist()
                copies = np.repeat(some.column("copies").to_numpy(), [len(own) // 4 for own in links])
                pairs, place = np.unique(np.frombuffer(b"".join(links), "<u4"), return_inverse=True)
                total = np.zeros(len(pairs), np.int64)
                np.add.at(total, place, copies)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(total)], ["pair", "links"])

    found = aligned.select("copies", "pairs").mapInArrow(counted, "pair bigint, links bigint")
    return found.groupBy("pair").agg(F.sum("links").alias("links"))


def link_measures(counts: DataFrame, size_b: int) -> Callable[[Column], Column]:
    """A column function: a text's linked pairs to `n_best` and `count_sum` under the corpus's counts."""
    table = counts.orderBy("pair").toArrow()  # bounded by the vocabularies
    pairs, links = table.column("pair").to_numpy().astype(np.uint32), table.column("links").to_numpy()
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, links)
    best = links == highest[pairs % size_b]

    @F.arrow_udf("n_best bigint, count_sum bigint")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = np.zeros((2, len(batch)), np.int64)
            for row, own in enumerate(batch):
                place = np.searchsorted(pairs, np.frombuffer(own.as_py(), "<u4"))
                out[:, row] = best[place].sum(), links[place].sum()
            yield pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["n_best", "count_sum"])

    return measured


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of `docs`: how its tokens under two vocabularies match.

    `n_a` and `n_b` are the numbers of tokens, `n_groups` of groups and `n_links` of linked
    tokens. A pair's count is the number of links in the corpus between its two ids: `count_sum`
    adds it up over the row's links, `n_best` counts the links whose pair is the most frequent
    of its B id (ties included). `groups_sha256` is the checksum of the groups as text,
    `a1,a2|b1;a3|b2,b3`. A text that is null, empty or not given back by either tokenizer's
    bytes has zeros and an empty string. Only `doc_id` and `text` are read, so other columns
    cannot clash; repeated rows and null ids are kept.
    """
    key = F.unhex(F.sha2("text", 256)).alias("key")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level, pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                n_a, n_b, checksums, pairs = zip(*own.align_all(some.column("text").to_pylist()))
                columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(checksums), pa.array(pairs, pa.binary())]
                yield pa.RecordBatch.from_arrays([some.column("key"), some.column("copies"), *columns], ["key", "copies", "n_a", "n_b", "groups_sha256", "pairs"])

    distinct = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = written(distinct.select(key, "copies", "text").mapInArrow(encoded, f"key binary, copies bigint, {TOKENS}"), "aligned")
    measured = link_measures(pair_counts(aligned), len(aligner(byte_level, pieces).b_bytes))
    n_links = (F.octet_length("pairs") / 4).cast("bigint")
    measures = aligned.select("key", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), measured("pairs").alias("found"), "groups_sha256")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "found.n_best", "found.count_sum"]
    return docs.select("doc_id", key).join(measures, "key", "left").select(
        "doc_id", *(F.coalesce(name, F.lit(0)).alias(name.split(".")[-1]) for name in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
