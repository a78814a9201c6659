"""The warehouse as the dashboards read it: the star view and the eight sheets.

Sheets identify assets by name, not id, and sum over every loaded day; :func:`between_dates`
limits the facts of any sheet to a day or a range of days. Facts are reduced
per asset key (and date where needed) before they meet the asset dimension, so the
join and the per-name grouping see one row per key instead of one per fact; a popular
name shared by many ids never piles its facts into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas, seeds
from .common import broadcast_days, rank_by_value

PANELS = [
    "kpi_current_price",
    "kpi_market_cap",
    "top_market_cap",
    "top_current_price",
    "volatility",
    "price_evolution",
    "category_analysis",
    "platform_analysis",
]


def between_dates(fact: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Facts from ``start`` to ``end``, both included; ``None`` leaves that side open.

    The filter is on date_key, by which the warehouse partitions its facts, so other days aren't read.
    """
    if start is not None:
        fact = fact.where(F.col("date_key") >= int(start.strftime("%Y%m%d")))
    if end is not None:
        fact = fact.where(F.col("date_key") <= int(end.strftime("%Y%m%d")))
    return fact


def star_view(
    fact: DataFrame, assets: DataFrame, calendar: DataFrame, categories: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Each fact with its asset, calendar, category and platform attributes (left joins).

    Category and platform come through the fact's own keys. Categories and platforms are
    fixed lists and the calendar is bounded by days, so those sides are broadcast; the
    asset side grows with the number of assets, so the planner chooses its join.
    """
    a = assets.select("crypto_key", "coin_id", "name", "symbol")
    c = broadcast_days(calendar.select(*schemas.columns(schemas.DIM_DATE)))
    cat = F.broadcast(categories.select("category_key", "category_name", "category_desc"))
    plat = F.broadcast(platforms.select("platform_key", "platform_name", "blockchain"))
    joined = (
        fact.select(*schemas.FACT_COLUMNS)
        .join(a, "crypto_key", "left")
        .join(c, "date_key", "left")
        .join(cat, "category_key", "left")
        .join(plat, "platform_key", "left")
    )
    return joined.select(
        *schemas.FACT_COLUMNS,
        "coin_id",
        "name",
        "symbol",
        *schemas.columns(schemas.DIM_DATE)[1:],
        "category_name",
        "category_desc",
        "platform_name",
        "blockchain",
    )


def filter_by_name(star: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Keep facts whose asset name is in ``names`` exactly; ``None`` keeps everything."""
    rows = star if names is None else star.where(F.col("name").isin(list(names)))
    return rows.select("fact_id", "crypto_key", "date_key", "name", "current_price", "market_cap", "full_date")


def _named(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Attach the asset name by crypto_key; facts without an asset row get a NULL name."""
    return df.join(assets.select("crypto_key", "name"), "crypto_key", "left")


def _select_names(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    return df if names is None else df.where(F.col("name").isin(list(names)))


def name_day_totals(fact: DataFrame, assets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sums of price, market cap and daily range per (name, date, category, platform).

    Reduced per (crypto_key, date_key, category_key, platform_key) first, then named and
    dated, then reduced again. Every sheet is a further reduction of this table.
    """
    per_key = fact.groupBy("crypto_key", "date_key", "category_key", "platform_key").agg(
        F.sum(F.col("current_price")).alias("price"),
        F.sum(F.col("market_cap")).alias("cap"),
        F.sum((F.col("high_24h") - F.col("low_24h"))).alias("range"),
    )
    dated = _named(per_key, assets).join(
        broadcast_days(calendar.select("date_key", "full_date")), "date_key", "left"
    )
    return dated.groupBy("name", "full_date", "category_key", "platform_key").agg(
        F.sum("price").alias("price"), F.sum("cap").alias("cap"), F.sum("range").alias("range")
    )


def kpi_total(fact: DataFrame, measure: str) -> DataFrame:
    """Grand total of a measure over every fact and day; NULL when there are none."""
    return fact.agg(F.sum(measure).alias("value"))


def ranked_by_name(fact: DataFrame, assets: DataFrame, value: Column, alias: str, limit: int | None = None) -> DataFrame:
    """Sum a per-fact value by asset name, rank descending (ties by name, NULL name last)."""
    per_key = fact.groupBy("crypto_key").agg(F.sum(value).alias("_v"))
    per_name = _named(per_key, assets).groupBy("name").agg(F.sum("_v").alias(alias))
    ranked = rank_by_value(per_name, alias).select("name", alias, "position")
    if limit is not None:
        ranked = ranked.where(F.col("position") <= limit)
    return ranked


def top_market_cap(fact: DataFrame, assets: DataFrame) -> DataFrame:
    return ranked_by_name(fact, assets, F.col("market_cap"), "total_market_cap")


def top_current_price(fact: DataFrame, assets: DataFrame, limit: int | None = None) -> DataFrame:
    return ranked_by_name(fact, assets, F.col("current_price"), "total_current_price", limit)


def volatility_by_asset(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Summed daily range, high minus low: an absolute spread, not a deviation."""
    return ranked_by_name(fact, assets, F.col("high_24h") - F.col("low_24h"), "volatility")


def price_evolution(
    fact: DataFrame, assets: DataFrame, calendar: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Current price summed per asset name and calendar date; gaps are not filled."""
    per_key = fact.groupBy("crypto_key", "date_key").agg(
        F.sum(F.col("current_price")).alias("_p")
    )
    named = _select_names(_named(per_key, assets), names)
    dated = named.join(broadcast_days(calendar.select("date_key", "full_date")), "date_key", "left")
    return dated.groupBy("name", "full_date").agg(F.sum("_p").alias("total_current_price"))


def manual_sort_order(categories: DataFrame, name_col: str = "category_name") -> Column:
    """The dashboard's fixed category order; unlisted names follow from 9 up in key order."""
    listed = F.array_position(F.array(*[F.lit(n) for n in seeds.CATEGORY_MANUAL_ORDER]), F.col(name_col))
    unlisted_rank = F.sum(F.when(listed == 0, 1).otherwise(0)).over(
        Window.orderBy("category_key").rowsBetween(Window.unboundedPreceding, 0)
    )
    n = len(seeds.CATEGORY_MANUAL_ORDER)
    return F.when(listed > 0, listed).otherwise(F.lit(n) + unlisted_rank).cast("int")


def category_manual_order(categories: DataFrame) -> DataFrame:
    """The category dimension with its manual sort order (a window over the few category rows)."""
    return categories.select("category_key", "category_name", manual_sort_order(categories).alias("sort_order"))


def _names_per(fact: DataFrame, assets: DataFrame, key: str) -> DataFrame:
    """Distinct non-null names per dimension key, by two reductions instead of a distinct count."""
    pairs = fact.select(key, "crypto_key").distinct()
    named = _named(pairs, assets).where(F.col("name").isNotNull())
    return named.select(key, "name").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("names"))


def category_analysis(fact: DataFrame, assets: DataFrame, categories: DataFrame) -> DataFrame:
    counts = _names_per(fact, assets, "category_key")
    cats = category_manual_order(categories)
    return cats.join(counts, "category_key", "left").select(
        "category_key",
        "category_name",
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        "sort_order",
    )


def names_per_category_approx(
    fact: DataFrame, assets: DataFrame, categories: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct names per category with HyperLogLog++ sketches.

    Sketches merge map-side, so no distinct set is ever gathered; ``rsd`` is the relative
    standard deviation. A category without names is exactly 0.
    """
    pairs = fact.select("category_key", "crypto_key").distinct()
    named = _named(pairs, assets)
    counts = named.groupBy("category_key").agg(F.approx_count_distinct("name", rsd).alias("names"))
    cats = category_manual_order(categories)
    return cats.join(counts, "category_key", "left").select(
        "category_key",
        "category_name",
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        "sort_order",
    )


def platform_analysis(fact: DataFrame, assets: DataFrame, platforms: DataFrame) -> DataFrame:
    counts = _names_per(fact, assets, "platform_key")
    position = F.row_number().over(Window.orderBy(F.lower("platform_name"), "platform_name", "platform_key"))
    return platforms.join(counts, "platform_key", "left").select(
        "platform_key",
        "platform_name",
        F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        position.cast("int").alias("position"),
    )


def ten_best_ranks(
    fact: DataFrame, assets: DataFrame, n: int = 10, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The n facts with the best provider rank over all days (or those chosen), with asset name and ticker.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps n rows.
    """
    joined = between_dates(fact, start, end).join(assets.select("crypto_key", "name", "symbol"), "crypto_key")
    top = joined.orderBy("market_cap_rank", "date_key", "crypto_key").limit(n)
    w = Window.orderBy("market_cap_rank", "date_key", "crypto_key")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "name",
        "symbol",
        "current_price",
        "market_cap",
        "market_cap_rank",
    )


def _panel(df: DataFrame, panel: str, label: Column, full_date: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        label.cast("string").alias("label"),
        full_date.cast("date").alias("full_date"),
        value.cast("double").alias("value"),
    )


def dashboard_panels(
    totals: DataFrame,
    categories: DataFrame,
    platforms: DataFrame,
    names: Sequence[str] | None = None,
    panels: Sequence[str] = PANELS,
) -> DataFrame:
    """The chosen sheets as one long table of (panel, label, full_date, value).

    ``totals`` is :func:`name_day_totals`. The name selection filters every sheet except
    top_market_cap, which stays the chooser.
    """
    chosen = _select_names(totals, names)
    null = F.lit(None)
    out = []
    for panel in panels:
        if panel == "kpi_current_price":
            out.append(_panel(chosen.agg(F.sum("price").alias("v")), panel, null, null, F.col("v")))
        elif panel == "kpi_market_cap":
            out.append(_panel(chosen.agg(F.sum("cap").alias("v")), panel, null, null, F.col("v")))
        elif panel == "top_market_cap":
            per = totals.groupBy("name").agg(F.sum("cap").alias("v"))
            out.append(_panel(per, panel, F.col("name"), null, F.col("v")))
        elif panel == "top_current_price":
            per = chosen.groupBy("name").agg(F.sum("price").alias("v"))
            out.append(_panel(per, panel, F.col("name"), null, F.col("v")))
        elif panel == "volatility":
            per = chosen.groupBy("name").agg(F.sum("range").alias("v"))
            out.append(_panel(per, panel, F.col("name"), null, F.col("v")))
        elif panel == "price_evolution":
            per = chosen.groupBy("name", "full_date").agg(F.sum("price").alias("v"))
            out.append(_panel(per, panel, F.col("name"), F.col("full_date"), F.col("v")))
        elif panel == "category_analysis":
            per = (
                chosen.where(F.col("name").isNotNull())
                .select("category_key", "name")
                .distinct()
                .groupBy("category_key")
                .agg(F.count(F.lit(1)).alias("n"))
            )
            full = F.broadcast(categories.select("category_key", "category_name")).join(per, "category_key", "left")
            out.append(_panel(full, panel, F.col("category_name"), null, F.coalesce("n", F.lit(0))))
        elif panel == "platform_analysis":
            per = (
                chosen.where(F.col("name").isNotNull())
                .select("platform_key", "name")
                .distinct()
                .groupBy("platform_key")
                .agg(F.count(F.lit(1)).alias("n"))
            )
            full = F.broadcast(platforms.select("platform_key", "platform_name")).join(per, "platform_key", "left")
            out.append(_panel(full, panel, F.col("platform_name"), null, F.coalesce("n", F.lit(0))))
        else:
            raise ValueError(f"unknown panel {panel!r}")
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def market_dashboard(
    fact: DataFrame,
    assets: DataFrame,
    calendar: DataFrame,
    categories: DataFrame,
    platforms: DataFrame,
    names: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """All eight sheets under one optional selection of names and days."""
    totals = name_day_totals(between_dates(fact, start, end), assets, calendar).checkpoint()  # eight panels read it
    return dashboard_panels(totals, categories, platforms, names)


def asset_detail(
    fact: DataFrame,
    assets: DataFrame,
    calendar: DataFrame,
    names: Sequence[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Drill-down for chosen names: the two KPIs, summed range per name and price history."""
    if names is None:
        raise ValueError("asset_detail needs a list of asset names")
    a = assets.select("crypto_key", "name").where(F.col("name").isin(list(names)))
    chosen_fact = between_dates(fact, start, end).join(a.select("crypto_key"), "crypto_key", "left_semi")
    totals = name_day_totals(chosen_fact, a, calendar)
    return dashboard_panels(
        totals, None, None, names, panels=["kpi_current_price", "kpi_market_cap", "volatility", "price_evolution"]
    )


def daily_returns(fact: DataFrame, assets: DataFrame) -> DataFrame:
    """Day-over-day price change per asset key, from one loaded day to the next.

    The window is partitioned by crypto_key and ordered by date_key, so a partition holds
    one asset's days: bounded by the number of loaded days, however many assets there are.
    The first loaded day of an asset has no previous price. A previous price of 0 gives
    a NULL percentage.
    """
    w = Window.partitionBy("crypto_key").orderBy("date_key")
    named = fact.select("crypto_key", "date_key", "current_price").join(
        assets.select("crypto_key", "name"), "crypto_key", "left"
    )
    prev_price = F.lag("current_price").over(w)
    prev_key = F.lag("date_key").over(w)
    with_prev = named.select("*", prev_key.alias("previous_date_key"), prev_price.alias("previous_price"))
    change = F.col("current_price") - F.col("previous_price")
    return with_prev.select(
        "crypto_key",
        "name",
        "date_key",
        "previous_date_key",
        "current_price",
        "previous_price",
        change.alias("price_change"),
        F.when(F.col("previous_price") != 0, change / F.col("previous_price") * 100).alias("price_change_pct"),
    )



def daily_market_report(
    fact: DataFrame, assets: DataFrame, calendar: DataFrame, categories: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Per loaded date and category: size, share of the day, change since the loaded date before, and leader.

    The leader has the best provider rank (0 means unknown and comes last), then the larger
    market cap, then the smaller fact id. ``start`` and ``end`` are date keys; they select rows
    and change no value. Facts are reduced to one row per date and category before any join.
    """
    if end is not None:
        fact = fact.where(F.col("date_key") <= end)
    best = F.struct(F.col("market_cap_rank") == 0, "market_cap_rank", -F.col("market_cap"), "fact_id")
    groups = fact.groupBy("date_key", "category_key").agg(
        F.count(F.lit(1)).alias("assets"),
        F.sum("market_cap").alias("market_cap"),
        F.sum("total_volume").alias("total_volume"),
        F.min_by("crypto_key", best).alias("crypto_key"),
    )
    # One row per loaded date; the window runs over dates, not over facts.
    days = groups.groupBy("date_key").agg(F.sum("market_cap").alias("day_cap"))
    days = days.withColumn("date_before", F.lag("date_key").over(Window.orderBy("date_key")))
    before = groups.select(F.col("date_key").alias("date_before"), "category_key", F.col("market_cap").alias("cap_before"))
    report = groups.join(broadcast_days(days), "date_key").join(before, ["date_before", "category_key"], "left")
    if start is not None:
        report = report.where(F.col("date_key") >= start)
    named = report.join(assets.select("crypto_key", F.col("name").alias("leader")), "crypto_key", "left")
    named = named.join(broadcast_days(calendar.select("date_key", "full_date")), "date_key", "left")
    named = named.join(F.broadcast(categories.select("category_key", "category_name")), "category_key", "left")
    return named.select(
        "date_key",
        "category_key",
        "full_date",
        "category_name",
        "assets",
        "market_cap",
        "total_volume",
        F.when(F.col("day_cap") != 0, F.col("market_cap") / F.col("day_cap")).alias("share_of_day"),
        F.when(F.col("cap_before") != 0, 100 * (F.col("market_cap") / F.col("cap_before") - 1)).alias("change_pct"),
        "leader",
    )
