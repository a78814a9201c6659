"""Near-duplicate embeddings by nearest-neighbour descent.

Every vector keeps a short list of near vectors. The lists start from small groups of vectors on
the same side of random planes, and improve in rounds in which the neighbours of each vector
are compared with one another. So many groupings are drawn that even a pair that is just close
enough shares one of them with the wanted chance. A list that is full of links may hide more of
them. Vectors with such lists are therefore searched again among themselves, each without the
vectors that it is already connected with, until no list is full of links. In the end all
connected vectors are compared with one another, in places of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.groups import dealt, each_place, links_within
from marketlake.llm.tables import written

BLOCK = 512
PLANES = 24


def unit_rows(column: pa.Array) -> np.ndarray:
    """Lists of one length as unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosines(rows: pa.Table, left: int, right: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct vectors of a place: their keys, rows and cosines (-1 where not to compare)."""
    keys, first = np.unique(rows.column("key").to_numpy(), return_index=True)
    vectors = unit_rows(rows.column("vector").take(pa.array(first)))
    cosine = vectors @ vectors.T
    np.fill_diagonal(cosine, -1)
    if left != right:
        block = rows.column("_block").to_numpy()[first]
        cosine[block[:, None] == block[None, :]] = -1
    return keys, first, cosine


def _neighbours(length: int, least: float):
    """The nearest of each vector within a place, without those of its own `part`, as rows `key`, `other`, `cosine`."""

    def compare(rows: pa.Table, left: int, right: int) -> pa.RecordBatch:
        part = rows.column("part").to_numpy()
        if (part == part[0]).all():
            rows = rows.slice(0, 1)
        keys, first, cosine = _cosines(rows, left, right)
        part = part[first]
        cosine[part[:, None] == part[None, :]] = -1
        near = np.argsort(-cosine, axis=1, kind="stable")[:, :length]
        value = np.take_along_axis(cosine, near, axis=1)
        row, place = np.nonzero(value >= least)
        return pa.RecordBatch.from_arrays([pa.array(keys[row]), pa.array(keys[near[row, place]]), pa.array(value[row, place])], ["key", "other", "cosine"])

    return compare


def _linker(threshold: float):
    """Links of each vector within a place, and a spanning set of edges."""

    def compare(rows: pa.Table, left: int, right: int) -> pa.RecordBatch:
        keys, first, cosine = _cosines(rows, left, right)
        linked = cosine >= threshold
        copies = rows.column("copies").to_numpy()[first]
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[links_within(linked)]), pa.array((linked @ copies.astype(np.float64)).astype(np.int64))], ["key", "root", "links"])

    return compare


def _shortest(lists: DataFrame, length: int) -> DataFrame:
    order = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("cosine"), "other"))
    return lists.distinct().withColumn("_place", order).where(F.col("_place") <= length).drop("_place")


def _groupings(count: int, threshold: float, recall: float, leaf: int) -> int:
    """How many groupings of `count` vectors bring a pair at `threshold` together with chance `recall`.

    A random plane parts two vectors with a chance of their angle by pi.
    """
    planes = min(max(math.ceil(math.log2(max(count, 1) / leaf)), 0), PLANES)
    together = (1 - math.acos(min(max(threshold, -1.0), 1.0)) / math.pi) ** planes
    return 1 if together >= recall else math.ceil(math.log(1 - recall) / math.log(1 - together))


def _sides(vectors: DataFrame, trees: int, leaf: int, seed: int) -> DataFrame:
    """The vectors once for each of `trees` groupings into leaves of about `leaf` rows."""

    @F.arrow_udf("array<int>")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            lengths = np.diff(column.offsets.to_numpy())
            out = np.zeros((len(column), trees), np.int32)
            for size in np.unique(lengths):
                own = np.flatnonzero(lengths == size)
                planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), trees * PLANES))
                side = (unit_rows(column.take(pa.array(own))) @ planes > 0).reshape(len(own), trees, PLANES)
                out[own] = side @ (1 << np.arange(PLANES))
            yield pa.array(list(out), pa.list_(pa.int32()))

    sizes = vectors.groupBy("space").agg(F.greatest(F.ceil(F.log2(F.count("*") / leaf)), F.lit(0)).cast("int").alias("_bits"))
    coded = vectors.join(sizes, "space").select("key", "vector", "part", "space", "_bits", F.posexplode(codes("vector")).alias("_tree", "_code"))
    mask = F.expr(f"_code & (shiftleft(1, least(_bits, {PLANES})) - 1)")
    return coded.select("key", "vector", "part", F.xxhash64("space", "_tree", mask).alias("group"))


def _descended(vectors: DataFrame, near: float, length: int, trees: int, leaf: int, seed: int) -> DataFrame:
    """The `length` nearest of each vector among those of another `part`, at cosine `near` or more."""
    started = each_place(dealt(_sides(vectors, trees, leaf, seed), "group", "key", BLOCK), _neighbours(length, near), "key bigint, other bigint, cosine double")
    lists = written(_shortest(started, length), "neighbours")
    size = lists.agg(F.count("*"), F.sum("cosine")).first()
    for _ in range(4 if size[0] else 0):
        around = lists.select(F.col("key").alias("group"), F.col("other").alias("key")).unionByName(lists.select(F.col("key").alias("group"), "key")).distinct()
        local = each_place(dealt(around.join(vectors.select("key", "vector", "part"), "key"), "group", "key", BLOCK), _neighbours(length, near), "key bigint, other bigint, cosine double")
        lists = written(_shortest(lists.unionByName(local), length), "neighbours")
        new = lists.agg(F.count("*"), F.sum("cosine")).first()
        if new[0] - size[0] < 0.01 * new[0] and new[1] - size[1] < 0.001 * new[1]:
            break
        size = new
    return lists


def linked_vectors(vectors: DataFrame, threshold: float = 0.98, near: float = 0.9, length: int = 10, trees: int = 8, leaf: int = 256, recall: float = 0.999, max_rounds: int = 50) -> DataFrame:
    """One row per vector: `vec_id`, `n_links`, `component_id` and `kept`.

    Vectors are compared when `label` is equal and not null and they have one length, by cosine
    in double precision. Vectors that are null, empty, zero or hold a null or non-finite number
    link with nothing. `n_links` counts the other vectors at `threshold` or more, equal ones
    included; `component_id` is the smallest connected id. Rows that repeat an id are vectors
    of their own. Lists keep the `length` nearest vectors at cosine `near` or more. `recall`
    is the least chance at which a pair at `threshold` is compared; at least `trees` groupings
    are drawn. Other columns are not read.
    """
    sound = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    own = vectors.select("vec_id", "label", "embedding", F.when(sound, F.xxhash64("label", "embedding")).alias("key"))
    groups = own.where("key is not null").groupBy("key", F.xxhash64("label", F.size("embedding")).alias("space"))
    distinct = written(groups.agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("vector")), "vectors")
    searched, joined = distinct.withColumn("part", F.col("key")), None
    for attempt in range(max_rounds):
        largest = searched.groupBy("space").count().agg(F.max("count")).first()[0] or 0
        lists = _descended(searched, near, length, max(trees, _groupings(largest, threshold, recall, leaf)), leaf, attempt)
        links = lists.where(F.col("cosine") >= threshold).select("key", "other")
        joined = components(links if joined is None else links.unionByName(joined.select("key", F.col("part").alias("other")))).toDF("key", "part")
        full = links.groupBy("key").count().where(F.col("count") >= length).select("key")
        searched = written(distinct.join(joined, "key").join(full, "key"), "searched")
        if searched.isEmpty():
            break
    else:
        raise RuntimeError(f"lists of near vectors were still full of links after {max_rounds} rounds")
    members = joined.withColumnRenamed("part", "component").join(distinct.select("key", "vector", "copies"), "key")
    found = written(each_place(dealt(members, "component", "key", BLOCK), _linker(threshold), "key bigint, root bigint, links bigint"), "links")
    connected = components(found.where("key != root").select("key", "root")).withColumnRenamed("node", "key")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = distinct.select("key", "rep", "copies").join(connected, "key", "left").join(links, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = known.groupBy("component").agg(F.min("rep").alias("component_id"))
    counted = known.join(smallest, "component").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = own.select("vec_id", "key").join(counted, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
