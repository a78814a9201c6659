"""Near copies among documents: pairs with a high Jaccard similarity of their word runs.

An LSH forest proposes, exact comparison decides. Each document has several sequences of
minimum hashes; documents that agree on the first few of a sequence stand together in its
sorted prefix trie. Documents connected by shared prefixes are compared with one another, over
the whole sets of their word runs. The forest is read at the longest prefix that finds a pair
of the least similarity asked for with the wanted chance, so that every document is compared
in one pass, however many close copies there are beside weaker pairs.

A passage that many documents share, such as a licence, connects documents that aren't alike.
Large groups are therefore divided before they are compared: two similar documents always share
one of their rarest word runs, whatever tells which runs are rare, so long as both go by the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.groups import dealt, each_place, links_within
from marketlake.llm.tables import written
from marketlake.llm.words import mix, shingle_hashes

BLOCK = 256
TERMS_AT_ONCE = 4096
TALLY_BITS = 20  # word runs of large groups are counted in a table of this fixed size (4 MB)


def _keyed(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' word runs, their offsets, and per text a key that equal word sequences share."""
    runs, ends = shingle_hashes(texts, size)
    keys, some = np.zeros(len(texts), np.uint64), np.flatnonzero(np.diff(ends))
    if len(some):
        place = np.arange(len(runs)) - np.repeat(ends[some], np.diff(ends)[some])
        keys[some] = np.add.reduceat(mix(runs + place.astype(np.uint64), 1), ends[some])
    for i in np.flatnonzero(np.diff(ends) == 0):  # without a word, texts are alike only if equal
        keys[i] = int.from_bytes(blake2b((texts[i].as_py() or "").encode(), digest_size=8).digest(), "big")
    return runs, ends, keys


def _signatures(docs: DataFrame, size: int, trees: int, depth: int) -> DataFrame:
    """Per row: `doc_id`, the text's `key` and its minimum hashes `lows` (empty without a word)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                runs, ends, keys = _keyed(part.column("text"), size)
                some = np.flatnonzero(np.diff(ends))
                lows = np.zeros((len(some), trees * depth), np.uint32)
                for k in range(trees * depth if len(some) else 0):
                    turned = (runs ^ np.uint64(0x5851F42D4C957F2D * (k + 1) % 2**64)) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
                    lows[:, k] = np.minimum.reduceat(turned, ends[some]) >> np.uint64(32)
                signatures = [b""] * part.num_rows
                for i, row in zip(some.tolist(), lows):
                    signatures[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(keys.view(np.int64)), pa.array(signatures, pa.binary())], ["doc_id", "key", "lows"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(signed, f"doc_id {kind}, key bigint, lows binary")


def _word_sets(rows: DataFrame, size: int) -> DataFrame:
    """Replace `text` by the sorted distinct hashes of its word runs `runs` and its own key `found`.

    Rows are not filtered by the key here: the planner would move that filter, and with it the
    hashing of every document, below the join that picks the few documents to compare.
    """

    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out, found = [], []
            for at in range(0, len(texts), 512):
                runs, ends, keys = _keyed(texts.slice(at, 512), size)
                out += [np.unique(runs[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
                found.append(keys.view(np.int64))
            keys = np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.StructArray.from_arrays([pa.array(keys), pa.array(out, pa.binary())], ["key", "runs"])

    sets.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    made = rows.withColumn("made", F.arrow_udf(sets, "key bigint, runs binary")(F.lower("text"))).drop("text")
    return made.select("*", F.col("made.key").alias("found"), "made.runs").drop("made")


def _tally_places(runs: np.ndarray, component: int) -> np.ndarray:
    """Where the runs of a group's document are counted; rare runs may share a place."""
    return (mix(runs, component % 2**64) >> np.uint64(64 - TALLY_BITS)).astype(np.int64)


def _divided(sets: DataFrame, threshold: float) -> DataFrame:
    """Divide groups of more than a block into those that share one of their rarest runs.

    Documents that are alone afterwards are left out. No pair at `threshold` or more is parted:
    such a pair shares that part of the larger set, so the rest of each set and one run more,
    taken in one order of all runs, have a run in common.
    """
    large = written(sets.groupBy("component").count().where(F.col("count") > BLOCK).select("component"), "large-groups")
    if large.isEmpty():
        return sets
    members = sets.join(large, "component", "left_semi")

    def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TALLY_BITS, np.int64)
        for batch in batches:
            for component, own in zip(batch.column("component").to_pylist(), batch.column("runs")):
                np.add.at(total, _tally_places(np.frombuffer(own.as_py(), np.uint64), component), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])

    counted = members.select("component", "runs").mapInArrow(tallied, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    tally = np.zeros(1 << TALLY_BITS, np.uint32)
    tally[counted.column("place").to_numpy()] = np.minimum(counted.column("n").to_numpy(), 2**32 - 1)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(batch.column("key"), batch.column("found")))  # another text may have the same id
            few = []
            for component, own in zip(batch.column("component").to_pylist(), batch.column("runs")):
                runs = np.frombuffer(own.as_py(), np.uint64)
                order = np.lexsort((runs, tally[_tally_places(runs, component)]))
                few.append(runs[order[: len(runs) - int(np.ceil(threshold * len(runs) - 1e-9)) + 1]].view(np.int64))
            owner = np.repeat(np.arange(len(few)), [len(own) for own in few])
            numbers = [pa.array(batch.column(name).to_numpy()[owner]) for name in ("component", "key")]
            yield pa.RecordBatch.from_arrays([*numbers, pa.array(np.concatenate([np.zeros(0, np.int64), *few]))], ["component", "key", "run"])

    rare = members.select("component", "key", "found", "runs").mapInArrow(rarest, "component bigint, key bigint, run bigint")
    shared = rare.groupBy("component", "run").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first != last")
    near = components(rare.join(shared, ["component", "run"]).select("key", "first"))
    again = members.drop("component").join(near.withColumnRenamed("node", "key"), "key")
    return sets.join(large, "component", "left_anti").unionByName(again)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, by products of incidence matrices."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(place, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    keep = shared[place]
    place, owner = number[place[keep]], owner[keep]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), TERMS_AT_ONCE):
        a, b = np.searchsorted(place, [first, first + TERMS_AT_ONCE])
        has = np.zeros((len(sets), TERMS_AT_ONCE), np.float32)
        has[owner[a:b], place[a:b] - first] = 1
        out += has @ has.T
    return out


def _comparer(threshold: float):
    """The number of each document's links and a spanning set of edges in one place."""

    def compare(rows: pa.Table, left: int, right: int) -> pa.RecordBatch:
        rows = rows.filter(pc.equal(rows.column("key"), rows.column("found")))  # another text may have the same id
        ids, first = np.unique(rows.column("key").to_numpy(), return_index=True)
        rows = rows.take(first)
        copies, block = rows.column("copies").to_numpy(), rows.column("_block").to_numpy()
        sets = [np.frombuffer(own, np.uint64) for own in rows.column("runs").to_pylist()]
        sizes = np.array([len(own) for own in sets], np.float64)
        common = _common(sets).astype(np.float64)
        alike = common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)
        linked = alike >= threshold - 1e-12
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block[None, :]
        root = links_within(linked)
        arrays = [pa.array(ids), pa.array(ids[root]), pa.array((linked @ copies.astype(np.float64)).astype(np.int64))]
        return pa.RecordBatch.from_arrays(arrays, ["key", "root", "links"])

    return compare


def near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, trees: int = 16, depth: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per document: `doc_id`, `class_id`, `n_links` and `copies`.

    `class_id` is the smallest id among the documents connected by links; `n_links` counts the
    other documents at `threshold` or more, exact copies included; `copies` counts the
    documents with the same words, itself included. Case and punctuation do not count. A text
    of fewer than `size` words is one run of words. Texts without a word (nulls are empty
    texts) link only with equal ones. Rows that repeat an id, or have none, are documents of their own. Only
    `doc_id` and `text` are read. `recall` is the chance at which a pair at `threshold` must be
    found, as far as prefixes of one hash allow.
    """
    own = written(_signatures(docs, size, trees, depth), "signatures")
    texts = written(own.groupBy("key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.min("lows").alias("lows")), "texts")
    length = next((n for n in range(depth, 1, -1) if 1 - (1 - threshold**n) ** trees >= recall), 1)
    prefixes = F.array(*(F.struct(F.lit(t).alias("tree"), F.expr(f"substring(lows, {4 * depth * t + 1}, {4 * length})").alias("prefix")) for t in range(trees)))
    leaves = texts.where("length(lows) > 0").select("key", F.explode(prefixes).alias("leaf")).select("key", "leaf.*")
    shared = leaves.groupBy("tree", "prefix").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    near = components(leaves.join(shared, ["tree", "prefix"]).where("key != first").select("key", "first")).withColumnRenamed("node", "key")
    members = near.join(texts.select("key", "rep", "copies"), "key")
    read = docs.select(F.col("doc_id").alias("id"), "text").join(members, F.col("id").eqNullSafe(F.col("rep"))).drop("id", "rep")
    sets = written(_word_sets(read, size), "word-runs")
    cells = dealt(_divided(sets, threshold), "component", "key", BLOCK)
    found = written(each_place(cells, _comparer(threshold), "key bigint, root bigint, links bigint"), "links")
    grouped = components(found.where("key != root").select("key", "root")).withColumnRenamed("node", "key")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = texts.drop("lows").join(grouped, "key", "left").join(links, "key", "left").withColumn("component", F.coalesce("component", "key"))
    classes = known.groupBy("component").agg(F.min("rep").alias("class_id"))
    counted = known.join(classes, "component").select("key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies")
    return own.select("doc_id", "key").join(counted, "key").select("doc_id", "class_id", "n_links", "copies")
