"""Helpers shared by the operators: broadcasts of bounded tables and scalable numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering bucket: the most rows any single window task has to sort.
NUMBERING_BUCKET = 1 << 20
# Rows of a day that are joined in one place; a larger day is divided.
DAY_PART = 200_000


def broadcast_days(df: DataFrame) -> DataFrame:
    """Broadcast a table keyed by dates: its size is bounded by the calendar, not by the data.

    One row per day (or per run date and carried date) stays in the thousands over
    decades of history, so no size check is needed.
    """
    return F.broadcast(df)


def join_in_days(rows: DataFrame, keyed: DataFrame, key: str, part: Column, how: str = "inner") -> DataFrame:
    """Join rows with a table of their days on ``run_date`` and ``key``, leaving each day in few partitions.

    A join by both columns scatters a day over all tasks, so that a write by day has to move
    every row again. Here both sides move once, to the part of their day that ``part`` gives
    from the key; the result can be written as it lies. ``how`` is inner or left.
    """
    names = [c for c in keyed.columns if c not in ("run_date", key)]
    ours = rows.withColumn("_ours", F.lit(True))
    theirs = keyed.where(F.col("run_date").isNotNull() & F.col(key).isNotNull()).select("run_date", key, F.struct(*names).alias("_match"))
    placed = ours.unionByName(theirs, allowMissingColumns=True).withColumn("_part", part).repartition("run_date", "_part")
    matches = F.collect_list("_match").over(Window.partitionBy("run_date", "_part", key))
    found = placed.withColumn("_matches", matches).where("_ours")
    explode = {"inner": F.explode, "left": F.explode_outer}[how]
    joined = found.select(*rows.columns, explode("_matches").alias("_match"))
    return joined.select(*rows.columns, *[F.col(f"_match.{c}").alias(c) for c in names])


def number_in_buckets(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "n",
) -> DataFrame:
    """Number rows 1..n within each group by ``order``, one small window per bucket.

    ``bucket`` is an integral column that never decreases along ``order`` within a group.
    A window over a whole group would pull the group into one task; a day of quotes, or
    every asset name, can be a large share of all rows. Instead the bucket sizes (a small
    table) give each bucket its starting offset through a running sum, and ``row_number``
    runs only within a bucket.
    """
    group_cols = list(group_cols)
    tagged = df.withColumn("_bucket", bucket.cast("long"))
    keys = group_cols + ["_bucket"]
    sizes = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order)
    return (
        tagged.join(offsets, keys)
        .withColumn(name, (F.row_number().over(within) + F.col("_offset")).cast("long"))
        .drop("_bucket", "_offset")
    )


def dense_number(
    df: DataFrame,
    order_col: str,
    group_cols: Sequence[str] = (),
    prefix_cols: Sequence[str] = (),
    name: str = "n",
    bucket: int = NUMBERING_BUCKET,
) -> DataFrame:
    """Number rows 1..n within each group, ordered by ``(*prefix_cols, order_col)``.

    ``order_col`` is integral and unique within ``(group, prefix)``; rows are cut into
    buckets of ``order_col // bucket`` (see :func:`number_in_buckets`). Prefix columns
    (such as a run date ahead of a position) become part of the bucket: buckets are
    ranked by (prefix, slice) inside each group.
    """
    group_cols = list(group_cols)
    prefix_cols = list(prefix_cols)
    slice_ = F.floor(F.col(order_col) / F.lit(bucket)).cast("long")
    if not prefix_cols:
        return number_in_buckets(df, slice_, [F.col(order_col)], group_cols, name)
    # Rank the distinct (prefix, slice) pairs densely; that rank is the bucket.
    tagged = df.withColumn("_slice", slice_)
    pairs = tagged.select(*group_cols, *prefix_cols, "_slice").distinct()
    ranked = pairs.withColumn(
        "_pair", F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(*prefix_cols, "_slice"))
    )
    joined = tagged.join(ranked, group_cols + prefix_cols + ["_slice"])
    out = number_in_buckets(joined, F.col("_pair"), [F.col(c) for c in prefix_cols] + [F.col(order_col)], group_cols, name)
    return out.drop("_slice", "_pair")


def in_order(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n by ``order``, which should tell rows apart, without one global window.

    Spark sorts the rows into ranges; a row's number is its place in its range plus the
    sizes of the ranges before it, a table with one row per range. The sorted rows are
    checkpointed, so that the ranges stay as they were counted.
    """
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    number = F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return joined.withColumn(name, number).drop("_part", "_offset", "_place")


def rank_by_value(df: DataFrame, value: str, name_col: str = "name", alias: str = "position") -> DataFrame:
    """1-based position by ``value`` descending, ties by name in binary order, NULL name last."""
    order = [F.col(name_col).isNull().asc(), F.col(value).desc(), F.col(name_col).asc()]
    return in_order(df, order, alias).withColumn(alias, F.col(alias).cast("int"))
