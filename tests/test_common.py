import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators.common import dense_number, join_in_days
from marketlake.operators.profile import exact_quantiles


@pytest.mark.parametrize("bucket", [1, 3, 7, 1000])
def test_dense_number_matches_a_plain_row_number(spark, bucket):
    rng = random.Random(bucket)
    rows = []
    for g in range(4):
        positions = rng.sample(range(200), 40 + g)
        rows += [(g, p) for p in positions]
    df = spark.createDataFrame(rows, "g int, pos long")
    got = {(r.g, r.pos): r.n for r in dense_number(df, "pos", ["g"], bucket=bucket).collect()}
    want = {
        (r.g, r.pos): r.n
        for r in df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("pos"))).collect()
    }
    assert got == want


def test_dense_number_orders_by_prefix_then_column(spark):
    rows = [("2025-01-02", 0), ("2025-01-01", 5), ("2025-01-01", 1), ("2025-01-03", 2)]
    df = spark.createDataFrame(rows, "d string, k long")
    got = [(r.d, r.k, r.n) for r in dense_number(df, "k", prefix_cols=["d"], bucket=2).orderBy("n").collect()]
    assert got == [("2025-01-01", 1, 1), ("2025-01-01", 5, 2), ("2025-01-02", 0, 3), ("2025-01-03", 2, 4)]


@pytest.mark.parametrize("seed", [10, 10_000])
def test_exact_quantiles_match_numpy_interpolation(spark, seed):
    rng = random.Random(seed)
    values = [float(rng.choice([1, 1, 1, 2, 5, 7.5, 10, 1e-9, 3e6])) * rng.random() for _ in range(997)]
    values += [1.0] * 300  # heavy ties
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v")
    want = list(np.quantile(np.array(values), [0.25, 0.5, 0.75]))
    assert got == pytest.approx(want, rel=1e-12)


def test_exact_quantiles_small_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v") == [1.75, 2.5, 4.75]


@pytest.mark.parametrize("seed", [1, 4, 9])
def test_rank_by_value_matches_a_global_sort(spark, seed):
    from marketlake.operators.common import rank_by_value

    rng = random.Random(seed)
    rows = [(f"n{i:03d}", float(rng.choice([1, 2, 2, 3, 5, 8, 8, 8]))) for i in range(60)]
    rows += [(None, 100.0), ("z-null-value", None)]
    df = spark.createDataFrame(rows, "name string, v double")
    got = {r.name: r.position for r in rank_by_value(df, "v").collect()}
    named = sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    want = {name: i + 1 for i, (name, _) in enumerate(named)}
    want[None] = len(rows)
    assert got == want


def test_exact_quantiles_of_many_tied_values(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(3, 2, 30_000), np.full(10_000, 42.0), [np.inf]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(8)
    got = exact_quantiles(df, "v", probs=(0.1, 0.25, 0.5, 0.75, 0.9))
    want = list(np.quantile(values, [0.1, 0.25, 0.5, 0.75, 0.9]))
    assert got == pytest.approx(want, rel=1e-12)


def test_tiny_prices_and_ranges_keep_their_digits(spark):
    from marketlake.operators import dashboard

    # Made-up prices near 1e-8, where fixed-point sums would lose digits.
    facts = spark.createDataFrame(
        [(1, 20250101, 1, 1, 1.4e-8, 5e-9, 2e-9), (1, 20250102, 1, 1, 1.4e-8, 5e-9, 2e-9), (2, 20250101, 1, 1, 2.6e-8, 4e-9, 3.5e-9)],
        "crypto_key bigint, date_key bigint, category_key bigint, platform_key bigint, current_price double, high_24h double, low_24h double",
    ).withColumn("market_cap", F.lit(1.0))
    assets = spark.createDataFrame([(1, "one"), (2, "two")], "crypto_key bigint, name string")
    calendar = spark.createDataFrame([(20250101, None), (20250102, None)], "date_key bigint, full_date date")
    prices = [(r["name"], r["total_current_price"]) for r in dashboard.top_current_price(facts, assets).orderBy("position").collect()]
    assert prices == [("one", pytest.approx(2.8e-8)), ("two", pytest.approx(2.6e-8))]
    ranges = [(r["name"], r["volatility"]) for r in dashboard.volatility_by_asset(facts, assets).orderBy("position").collect()]
    assert ranges == [("one", pytest.approx(6e-9)), ("two", pytest.approx(5e-10))]
    history = {r["name"]: r["total_current_price"] for r in dashboard.price_evolution(facts, assets, calendar).where("name = 'two'").collect()}
    assert history == {"two": pytest.approx(2.6e-8)}
    detail = {(r["panel"], r["label"]): r["value"] for r in dashboard.asset_detail(facts, assets, calendar, ["one"]).collect()}
    assert detail["volatility", "one"] == pytest.approx(6e-9)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_join_in_days_finds_what_a_join_finds(spark, how):
    rows = spark.createDataFrame(
        [("d1", "a", 1), ("d1", "a", 2), ("d1", "b", 3), ("d2", "a", 4), ("d2", None, 5), (None, "a", 6)], "run_date string, id string, n int"
    )
    keyed = spark.createDataFrame(
        [("d1", "a", 10, None), ("d1", "a", 11, "x"), ("d2", "b", 12, "y"), ("d2", None, 13, "z"), (None, "a", 14, "z")],
        "run_date string, id string, key int, label string",
    )
    got = join_in_days(rows, keyed, "id", F.pmod(F.hash("id"), F.lit(3)), how)
    wanted = rows.join(keyed, ["run_date", "id"], how).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))
