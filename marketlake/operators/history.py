"""What the Silver history says about each asset over time.

Everything here runs along one asset's days. Their number is bounded by the calendar, so a
window over an asset stays small however many assets there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_finite


def asset_versions(silver: DataFrame) -> DataFrame:
    """One row per period in which an asset kept its name and ticker.

    The warehouse dimension keeps an asset's first name for good; this is the history beside
    it. White space around a name doesn't count. Missing days don't end a period, and going
    back to an earlier name starts a new one. ``valid_to`` is the next period's first day,
    NULL for the last; ``days`` counts the asset's Silver rows in the period.
    """
    days = Window.partitionBy("coin_id").orderBy("run_date")
    named = silver.select("coin_id", "run_date", "symbol", F.regexp_replace("name", r"(?U)^\s+|\s+\z", "").alias("name"))
    known = F.struct("name", "symbol")
    changed = F.coalesce(known != F.lag(known).over(days), F.lit(True))
    versions = named.withColumn("_changed", changed.cast("int")).withColumn("version", F.sum("_changed").over(days).cast("int"))
    periods = versions.groupBy("coin_id", "version").agg(
        F.first("name").alias("name"), F.first("symbol").alias("symbol"), F.min("run_date").alias("valid_from"), F.count(F.lit(1)).alias("days")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("coin_id").orderBy("version"))
    return periods.select("coin_id", "version", "name", "symbol", "valid_from", valid_to.alias("valid_to"), "days")


def asset_performance(silver: DataFrame) -> DataFrame:
    """Return, volatility and deepest fall of every asset over its finite prices.

    ``volatility`` is the sample deviation of the log returns between successive prices,
    whatever the gap (NULL with fewer than two returns). ``max_drawdown_pct`` is the deepest
    fall below the highest price so far. All are ratios, so an asset's unit of price
    doesn't matter.
    """
    days = Window.partitionBy("coin_id").orderBy("run_date")
    peak = F.max("current_price").over(days)
    series = silver.where(is_finite("current_price")).select(
        "coin_id",
        "run_date",
        "name",
        "current_price",
        F.ln(F.col("current_price") / F.lag("current_price").over(days)).alias("log_return"),
        (100 * (1 - F.col("current_price") / peak)).alias("fall"),
    )
    return series.groupBy("coin_id").agg(
        F.max_by("name", "run_date").alias("name"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        (100 * (F.max_by("current_price", "run_date") / F.min_by("current_price", "run_date") - 1)).alias("return_pct"),
        F.stddev_samp("log_return").alias("volatility"),
        F.max("fall").alias("max_drawdown_pct"),
    )


def price_panel(silver: DataFrame) -> DataFrame:
    """A complete daily price series per asset, from its first known day to its last.

    A day is known if price and market cap are finite. Each known day is repeated up to the
    day before the next one, so a gap carries the last known values; ``observed_on`` tells
    which day they are from.
    """
    days = Window.partitionBy("coin_id").orderBy("run_date")
    known = silver.where(is_finite("current_price") & is_finite("market_cap"))
    until = F.coalesce(F.date_sub(F.lead("run_date").over(days), 1), F.col("run_date"))
    return known.withColumn("_until", until).select(
        "coin_id",
        F.explode(F.sequence("run_date", "_until")).alias("price_date"),
        F.col("run_date").alias("observed_on"),
        "name",
        F.col("current_price").alias("price"),
        "market_cap",
    )


def market_index(panel: DataFrame, categories: DataFrame) -> DataFrame:
    """A daily index per category, and of the whole market as category 0, that follows price moves alone.

    ``panel`` is :func:`price_panel`, ``categories`` gives each ``coin_id`` its
    ``category_key``. A group grows from one day to the next as its assets' prices do, weighted
    by their market caps of the day before; an asset counts only where it has both days, so
    listings and delistings move nothing. The index starts at 100.
    """
    days = Window.partitionBy("coin_id").orderBy("price_date")
    before, cap = F.lag("price").over(days), F.lag("market_cap").over(days)
    moves = panel.select("coin_id", "price_date", cap.alias("cap"), (cap * (F.col("price") / before)).alias("grown"))
    grouped = moves.join(categories.select("coin_id", "category_key"), "coin_id").groupBy("category_key", "price_date").agg(
        F.count("cap").alias("assets"), F.sum("cap").alias("cap"), F.sum("grown").alias("grown")
    )
    market = grouped.groupBy(F.lit(0).cast("bigint").alias("category_key"), "price_date").agg(
        F.sum("assets").alias("assets"), F.sum("cap").alias("cap"), F.sum("grown").alias("grown")
    )
    found = grouped.unionByName(market)
    # One row per group and calendar day from here on; days without any asset keep the index.
    limits = found.groupBy("category_key").agg(F.min("price_date").alias("first"), F.max("price_date").alias("last"))
    calendar = limits.select("category_key", F.explode(F.sequence("first", "last")).alias("price_date"))
    growth = F.when(F.col("cap") != 0, F.col("grown") / F.col("cap")).otherwise(1.0)
    so_far = Window.partitionBy("category_key").orderBy("price_date")
    growths = F.collect_list(F.coalesce(growth, F.lit(1.0))).over(so_far)
    return calendar.join(found, ["category_key", "price_date"], "left").select(
        "category_key",
        F.col("price_date").alias("index_date"),
        F.coalesce("assets", F.lit(0)).alias("assets"),
        F.aggregate(growths, F.lit(100.0), lambda index, step: index * step).alias("index_value"),
    )
