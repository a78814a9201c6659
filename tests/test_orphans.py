"""Every integrity check can fail: one orphan per foreign key, in a batch and in the warehouse."""

import datetime as dt

import pytest
from marketlake import schemas
from marketlake.operators import gold, warehouse

DAY = dt.date(2025, 1, 16)
GOOD = {"crypto_key": 1, "date_key": 20250116, "category_key": 1, "platform_key": 1}
KEYS = ["crypto_key", "date_key", "category_key", "platform_key"]


def _frames(spark, orphan):
    facts = [GOOD, GOOD | {orphan: None}, GOOD | {orphan: 99}]
    fact = spark.createDataFrame([(DAY, *(f[k] for k in KEYS)) for f in facts], "run_date date, " + ", ".join(f"{k} bigint" for k in KEYS))
    return fact, [spark.createDataFrame([(DAY, GOOD[k])], f"run_date date, {k} bigint") for k in KEYS]


@pytest.mark.parametrize("orphan", KEYS)
def test_orphans_are_counted(spark, orphan):
    fact, dims = _frames(spark, orphan)
    name = {"crypto_key": "asset"}.get(orphan, orphan.removesuffix("_key"))
    row = gold.gold_integrity(fact, *dims).first()
    assert not row.ok and row.failed_key == name and row[f"{name}_orphans"] == 2
    report = {r.key_column: r for r in warehouse.referential_integrity(fact, *dims).collect()}
    assert {k: r.orphan_rows for k, r in report.items()} == {k: 2 * (k == orphan) for k in KEYS}
    assert report[orphan].first_failure


def test_a_silver_row_without_its_asset_fails_the_batch(spark):
    columns = "run_date date, coin_id string, pos bigint, collected_at timestamp, market_cap_rank int, " + ", ".join(f"{c} double" for c in schemas.FACT_MEASURES)
    at = dt.datetime(2025, 1, 16, 12)
    silver = spark.createDataFrame([(DAY, coin, i, at, 1, *[1.0] * len(schemas.FACT_MEASURES)) for i, coin in enumerate(["known", "lost"])], columns)
    dim = spark.createDataFrame([(DAY, "known", 1, 1, 1)], "run_date date, coin_id string, crypto_key bigint, category_key bigint, platform_key bigint")
    _, (_, dates, categories, platforms) = _frames(spark, "crypto_key")
    row = gold.gold_integrity(gold.fact_rows(silver, dim), dim, dates, categories, platforms).first()
    assert row.asset_orphans == 1 and row.failed_key == "asset"
    assert gold.fact_prices(silver, dim).count() == 1
