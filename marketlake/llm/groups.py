"""Comparing all members of groups of any size in tasks of bounded size.

A group of up to a block of rows is compared in one place. A larger one is dealt into blocks,
and every pair of blocks is compared in a place of its own, so that a group that holds a third
of all rows spreads over the cluster and still has every pair compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CELL = ["_group", "_left", "_right"]


def dealt(rows: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """The rows with their place `_group`, `_left`, `_right` and their own block `_block`.

    Groups of one row are left out. A row of a group of n blocks comes to n places.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1").withColumn("_blocks", F.ceil(F.col("_n") / block).cast("int"))
    placed = rows.join(sizes, group).withColumn("_block", F.pmod(F.xxhash64(key), "_blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return placed.withColumn("_other", other).select(
        F.col(group).alias("_group"),
        F.least("_block", "_other").alias("_left"),
        F.greatest("_block", "_other").alias("_right"),
        "_block",
        *[c for c in rows.columns if c != group],
    )


def each_place(cells: DataFrame, compare: Callable[[pa.Table, int, int], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply `compare(rows, left, right)` to the rows of each place.

    Places are gathered by a shuffle and a sort and read one after the other, so a task holds
    the rows of one place at a time.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        place = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in CELL])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                here = tuple(keys[:, a].tolist())
                if held and here != place:
                    yield compare(pa.Table.from_batches(held), place[1], place[2])
                    held = []
                place = here
                held.append(batch.slice(a, b - a))
        if held:
            yield compare(pa.Table.from_batches(held), place[1], place[2])

    return cells.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(compared, schema)


def links_within(linked: np.ndarray) -> np.ndarray:
    """For each node of a small graph (a symmetric boolean matrix), the first node it reaches."""
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root))
        new = np.minimum(new, root)
        new = new[new]
        if (new == root).all():
            return root
        root = new

