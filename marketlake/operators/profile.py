"""Exploration profiles of the lake: shapes, missing values, summaries and previews."""

from __future__ import annotations

import datetime as dt
import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SILVER_PROFILE_COLUMNS = [
    "coin_id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_pct_24h",
    "collected_at",
]

QUARTILES = (0.25, 0.5, 0.75)


def null_profile(silver: DataFrame, cols: Sequence[str] = SILVER_PROFILE_COLUMNS) -> DataFrame:
    """One row per column: ordinal, name, type, missing values and the table's row count.

    A single aggregation computes every count; ``stack`` turns it into rows. Infinite
    values are not missing.
    """
    types = dict(silver.dtypes)
    counts = silver.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    stack = ", ".join(f"{i + 1}, '{c}', '{types[c]}', _n{i}" for i, c in enumerate(cols))
    rows = counts.selectExpr(
        f"stack({len(cols)}, {stack}) as (ordinal, column_name, data_type, null_count)", "_rows as row_count"
    )
    return rows.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        "column_name",
        "data_type",
        F.col("null_count").cast("long").alias("null_count"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def _interpolate(found: dict[int, float], n: int, probs: Sequence[float]) -> list[float]:
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo_r, hi_r = math.floor(pos), math.ceil(pos)
        lo, hi = found[lo_r], found[hi_r]
        frac = pos - lo_r
        out.append(lo if frac == 0 or lo == hi else lo + frac * (hi - lo))
    return out


def _inside(low: float | None, high: float | None) -> Column:
    """Whether a value lies between two others, both excluded; None is no limit."""
    inside = F.lit(True)
    if low is not None:
        inside = inside & (F.col("v") > low)
    return inside if high is None else inside & (F.col("v") < high)


def _narrowed(values: DataFrame, ranges: dict[int, tuple], accuracy: int = 1000) -> tuple[dict[int, float], dict[int, tuple]]:
    """Values of the ranks that are settled, and smaller ranges ``(low, high, below, inside)`` for the others.

    Two scans with one small aggregate each: a sketch of every range proposes a lower and an
    upper value close to the rank, and counting tells exactly on which side of them it lies.
    """
    sketches = []
    for rank, (low, high, below, inside) in ranges.items():
        share, margin = (rank - below) / inside, 2 / accuracy
        limits = [max(share - margin, 0.0), min(share + margin, 1.0)]
        sketches.append(F.percentile_approx(F.when(_inside(low, high), F.col("v")), limits, accuracy).alias(f"q{rank}"))
    limits = values.agg(*sketches).first()
    counts = []
    for rank in ranges:
        low, high = limits[f"q{rank}"]
        counts += [F.count_if(F.col("v") < low), F.count_if(F.col("v") <= low), F.count_if(F.col("v") < high), F.count_if(F.col("v") <= high)]
    counted, settled, narrower = list(values.agg(*counts).first()), {}, {}
    for k, (rank, (low, high, below, inside)) in enumerate(ranges.items()):
        new_low, new_high = limits[f"q{rank}"]
        to_low, with_low, to_high, with_high = counted[4 * k : 4 * k + 4]
        if to_low <= rank < with_low:
            settled[rank] = new_low
        elif to_high <= rank < with_high:
            settled[rank] = new_high
        elif rank < to_low:
            narrower[rank] = (low, new_low, below, to_low - below)
        elif rank >= with_high:
            narrower[rank] = (new_high, high, with_high, below + inside - with_high)
        else:
            narrower[rank] = (new_low, new_high, with_low, to_high - with_low)
    return settled, narrower


def quantile_summary(values: DataFrame, col: str, probs: Sequence[float] = QUARTILES, most: int = 50_000) -> tuple[dict, list[float | None]]:
    """Count, mean, sample deviation, min, max and exact interpolated quantiles at ``p * (n - 1)``.

    The ranks around each quantile are found by counting in ever narrower value ranges. Only
    when a range holds at most ``most`` rows are its values counted one by one; the rows are
    never sorted or written out.
    """
    v = values.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ).first().asDict()
    n = stats["count"]
    if n == 0:
        return stats, [None for _ in probs]
    ranks = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    found: dict[int, float] = {}
    ranges = {rank: (None, None, 0, n) for rank in ranks}
    while wide := {rank: r for rank, r in ranges.items() if r[3] > most}:
        settled, narrower = _narrowed(v, wide)
        found |= settled
        ranges = {rank: narrower.get(rank, r) for rank, r in ranges.items() if rank not in settled}
    if ranges:
        near = functools.reduce(operator.or_, [_inside(low, high) for low, high in {r[:2] for r in ranges.values()}])
        counted = sorted(v.where(near).groupBy("v").count().collect())
        for rank, (low, high, below, _) in ranges.items():
            for value, copies in counted:
                if (low is None or value > low) and (high is None or value < high):
                    below += copies
                    if below > rank:
                        found[rank] = value
                        break
    return stats, _interpolate(found, n, probs)


def exact_quantiles(values: DataFrame, col: str, probs: Sequence[float] = QUARTILES) -> list[float | None]:
    """Exact linearly interpolated quantiles at ``p * (n - 1)`` (see :func:`quantile_summary`)."""
    return quantile_summary(values, col, probs)[1]


def price_describe(silver: DataFrame, col: str = "current_price") -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max.

    The result is one row built from the collected statistics.
    """
    stats, (q25, q50, q75) = quantile_summary(silver, col)
    spark = silver.sparkSession
    return spark.createDataFrame(
        [(stats["count"], stats["mean"], stats["std"], stats["min"], q25, q50, q75, stats["max"])],
        "count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double",
    )


def price_describe_approx(silver: DataFrame, col: str = "current_price", accuracy: int = 10_000) -> DataFrame:
    """As :func:`price_describe`, with sketch quartiles (rank error at most count / accuracy).

    Everything is one aggregation: the quantile sketches merge map-side.
    """
    v = silver.where(F.col(col).isNotNull())
    agg = v.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"),
        F.percentile_approx(col, list(QUARTILES), accuracy).alias("q"),
        F.max(col).alias("max"),
    )
    return agg.select(
        "count", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max"
    )


def silver_preview(silver: DataFrame, n: int = 5) -> DataFrame:
    """The first rows by run date and snapshot position (a top-k, not a sort of everything)."""
    return (
        silver.orderBy("run_date", "pos")
        .limit(n)
        .select("run_date", "pos", "coin_id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "collected_at")
    )


def snapshot_top_n(silver: DataFrame, page: int = 1, size: int = 50) -> DataFrame:
    """Per run date, one page of assets by market cap descending (ties by coin_id), numbered from 0.

    The rank filter lets Spark keep only the top ``page * size`` rows per day in every task
    before the shuffle, so a day is never sorted whole.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    w = Window.partitionBy("run_date").orderBy(F.col("market_cap").desc(), F.col("coin_id").asc())
    ranked = silver.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= page * size)
    kept = ranked.where(F.col("_rank") > (page - 1) * size)
    return kept.select(
        "run_date",
        (F.col("_rank") - 1).cast("long").alias("pos"),
        "coin_id",
        "name",
        "symbol",
        "current_price",
        "market_cap",
    )


def bronze_summary(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Per landed day: ingestion time of the first page, declared count, first record's name and price."""
    per_day = pages.groupBy("run_date").agg(
        F.min_by("collected_at", F.struct("page_offset", "page_id")).alias("collected_at"),
        F.sum("record_count").cast("long").alias("declared_count"),
    )
    first = raw.groupBy("run_date").agg(F.min_by(F.struct("name", "current_price"), F.col("pos")).alias("_f"))
    return per_day.join(first, "run_date", "left").select(
        "run_date",
        "collected_at",
        "declared_count",
        F.col("_f.name").alias("first_name"),
        F.col("_f.current_price").alias("first_price"),
    )


def bronze_date_coverage(pages: DataFrame, raw: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every calendar date of a range with its counted pages and records; ``present`` when any."""
    spark = pages.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("run_date")
    )
    page_counts = pages.groupBy("run_date").agg(F.count(F.lit(1)).alias("pages"))
    record_counts = raw.groupBy("run_date").agg(F.count(F.lit(1)).alias("records"))
    out = days.join(page_counts, "run_date", "left").join(record_counts, "run_date", "left")
    return out.select(
        "run_date",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        (F.coalesce("pages", F.lit(0)) > 0).alias("present"),
    )
