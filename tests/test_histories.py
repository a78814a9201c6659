"""Quartiles by counting, asset histories and delivery outcomes on small made-up rows."""

import datetime as dt
import uuid

import numpy as np
import pytest
from marketlake.operators import history, profile


@pytest.mark.parametrize("made", ["spread", "ties", "infinite"])
def test_quartiles_by_narrowing_ranges(spark, made):
    random = np.random.default_rng(1)
    values = {"spread": random.lognormal(0, 9, 5000), "ties": np.repeat([1.0, 2.0, 3.0, 1e-8], [1251, 2500, 1, 1248]), "infinite": np.append(np.arange(1, 3000.0), [np.inf] * 900)}[made]
    frame = spark.createDataFrame([(float(value),) for value in random.permutation(values)], "price double")
    _, found = profile.quantile_summary(frame, "price", most=20)
    assert found == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12)


def silver(spark, rows):
    days = [(coin, dt.date(2025, 1, day), name, symbol, price, cap) for coin, day, name, symbol, price, cap in rows]
    return spark.createDataFrame(days, "coin_id string, run_date date, name string, symbol string, current_price double, market_cap double")


def test_going_back_to_a_name_starts_a_version(spark):
    rows = [("a", 1, "A", "X", 1.0, 1.0), ("a", 2, " A\t", "X", 1.0, 1.0), ("a", 5, "A Classic", "X", 1.0, 1.0), ("a", 6, "A", "X", 1.0, 1.0), ("a", 7, "A", "Y", 1.0, 1.0)]
    found = history.asset_versions(silver(spark, rows)).orderBy("version").collect()
    assert [(row.name, row.symbol, row.valid_from.day, row.valid_to and row.valid_to.day, row.days) for row in found] == [
        ("A", "X", 1, 5, 2), ("A Classic", "X", 5, 6, 1), ("A", "X", 6, 7, 1), ("A", "Y", 7, None, 1)
    ]


def test_performance_and_index_ignore_the_unit_of_price(spark):
    prices = [10.0, 20.0, 5.0, float("inf"), 15.0]
    rows = [(coin, day + 1, coin, coin, price * unit, 100.0) for coin, unit in (("a", 1.0), ("b", 1e-8)) for day, price in enumerate(prices)]
    a, b = history.asset_performance(silver(spark, rows)).orderBy("coin_id").collect()
    assert (a.days, a.return_pct, a.max_drawdown_pct) == (4, pytest.approx(50), pytest.approx(75))
    assert (a.volatility, a.return_pct, a.max_drawdown_pct) == pytest.approx((b.volatility, b.return_pct, b.max_drawdown_pct))
    panel = history.price_panel(silver(spark, rows))
    assert [(row.price_date.day, row.observed_on.day, row.price) for row in panel.where("coin_id = 'a'").orderBy("price_date").collect()] == [(1, 1, 10), (2, 2, 20), (3, 3, 5), (4, 3, 5), (5, 5, 15)]
    kinds = spark.createDataFrame([("a", 1), ("b", 1)], "coin_id string, category_key bigint")
    index = history.market_index(panel, kinds).where("category_key = 0").orderBy("index_date").collect()
    assert [(row.assets, pytest.approx(row.index_value)) for row in index] == [(0, 100), (2, 200), (2, 50), (2, 50), (2, 150)]
