"""Sheets limited to some days, on made-up facts."""

import datetime as dt

from marketlake import schemas
from marketlake.operators import dashboard


def _tables(spark):
    days = [dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 1)]
    keys = [int(day.strftime("%Y%m%d")) for day in days]
    measures = schemas.FACT_MEASURES
    rows = [(asset, key, 1, 1, asset, *[float(10**i * asset)] * len(measures)) for i, key in enumerate(keys) for asset in (1, 2)]
    columns = "crypto_key bigint, date_key bigint, category_key bigint, platform_key bigint, market_cap_rank bigint, "
    fact = spark.createDataFrame(rows, columns + ", ".join(f"{m} double" for m in measures))
    assets = spark.createDataFrame([(1, "One", "ONE"), (2, "Two", "TWO")], "crypto_key bigint, name string, symbol string")
    calendar = spark.createDataFrame(list(zip(keys, days)), "date_key bigint, full_date date")
    categories = spark.createDataFrame([(1, "Layer 1")], "category_key bigint, category_name string")
    platforms = spark.createDataFrame([(1, "Bitcoin")], "platform_key bigint, platform_name string")
    return days, fact, assets, calendar, categories, platforms


def _price(panels):
    return panels.where("panel = 'kpi_current_price'").first().value


def test_dashboard_and_detail_of_chosen_days(spark):
    days, fact, assets, calendar, categories, platforms = _tables(spark)
    whole = dashboard.market_dashboard(fact, assets, calendar, categories, platforms)
    last = dashboard.market_dashboard(fact, assets, calendar, categories, platforms, start=days[2])
    assert (_price(whole), _price(last)) == (333.0, 300.0)
    assert {r.full_date for r in last.where("panel = 'price_evolution'").collect()} == {days[2]}
    detail = dashboard.asset_detail(fact, assets, calendar, ["Two"], start=days[0], end=days[1])
    assert _price(detail) == 22.0


def test_best_ranks_of_one_day(spark):
    days, fact, assets, *_ = _tables(spark)
    best = dashboard.ten_best_ranks(fact, assets, start=days[1], end=days[1]).orderBy("position").collect()
    assert [(r.name, r.current_price) for r in best] == [("One", 10.0), ("Two", 20.0)]


def test_open_and_empty_ranges(spark):
    days, fact, *_ = _tables(spark)
    assert dashboard.between_dates(fact).count() == 6
    assert dashboard.between_dates(fact, end=days[0]).count() == 2
    assert dashboard.between_dates(fact, days[2], days[0]).count() == 0
