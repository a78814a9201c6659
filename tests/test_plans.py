"""Plan shape: no Python in the hot path, no Cartesian products, filters and limits where they belong."""

import contextlib
import io

import pytest

from compare import data_dir
from marketlake.plans import queries

LAZY = [
    "bronze_unnest",
    "bronze_summary",
    "coerce_numeric",
    "normalize_symbol",
    "parse_utc_timestamp",
    "batch_rejections",
    "dedup_assets",
    "seed_lookup",
    "dim_crypto",
    "dim_date",
    "fact_prices",
    "fact_impute",
    "gold_integrity",
    "merge_dim_crypto",
    "merge_dim_date",
    "skip_loaded_dates",
    "star_view",
    "top_market_cap",
    "price_evolution",
    "category_analysis",
    "platform_analysis",
    "names_per_category_approx",
    "market_dashboard",
    "asset_detail",
    "referential_integrity",
    "snapshot_top_n",
    "silver_preview",
    "ten_best_ranks",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_udf_and_no_cartesian_product(spark, name):
    text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_daily_page_is_a_group_limit_before_the_shuffle(spark):
    text = plan_text(queries.snapshot_top_n(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_run_date_range_reaches_the_page_scan(spark):
    text = plan_text(queries.bronze_date_coverage(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(run_date), GreaterThanOrEqual(run_date,2025-01-01)" in text


def test_record_scan_reads_only_needed_columns(spark):
    text = plan_text(queries.snapshot_top_n(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "current_price" in line]
    assert scans and all("extra" not in line and "total_volume" not in line for line in scans)


def test_top_k_reports_plan_as_take_ordered(spark):
    for name in ("silver_preview", "ten_best_ranks"):
        assert "TakeOrderedAndProject" in plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))


def test_sheets_reduce_per_asset_key_before_the_name_join(spark):
    import re

    text = plan_text(queries.price_evolution(spark, data_dir("sf0.001")))
    assert re.search(r"Keys \[2\]: \[crypto_key#\d+L, date_key#\d+L\]", text), "facts are not reduced per key and day"
    assert re.search(r"Keys \[2\]: \[name#\d+, full_date#\d+\]", text), "no per-name aggregation"


def test_batch_keys_become_warehouse_keys_by_asset(spark):
    """The assets are made up: two days number them differently."""
    from marketlake.operators.warehouse import rekeyed_batches

    batches = spark.createDataFrame([("d1", 1, "a"), ("d1", 2, "b"), ("d2", 1, "b")], "run_date string, crypto_key bigint, coin_id string")
    assets = spark.createDataFrame([(70, "a"), (80, "b")], "crypto_key bigint, coin_id string")
    facts = spark.createDataFrame(
        [("d1", 1, 20250101, 1.0), ("d1", 2, 20250101, 2.0), ("d2", 1, 20250102, 3.0)],
        "run_date string, crypto_key bigint, date_key bigint, current_price double",
    )
    got = {(r.current_price, r.crypto_key, r.fact_id) for r in rekeyed_batches(facts, batches, assets).collect()}
    assert got == {(1.0, 70, 7020250101), (2.0, 80, 8020250101), (3.0, 80, 8020250102)}


def test_facts_move_once_on_their_way_into_gold_and_the_warehouse(spark):
    from marketlake import schemas
    from marketlake.operators.warehouse import rekeyed_batches
    from marketlake.plans import pipeline

    silver = spark.createDataFrame([], schemas.SILVER)
    mapping = spark.createDataFrame([], "coin_id string, category_key bigint, platform_key bigint")
    dim, _, fact, _ = pipeline.build_gold_frames(spark, silver, mapping)
    assets = spark.createDataFrame([], schemas.DIM_CRYPTO)
    for frame in (fact, rekeyed_batches(fact, dim, assets)):
        moves = [line for line in plan_text(frame).splitlines() if "hashpartitioning(run_date" in line]
        assert moves and all("_part" in line for line in moves)


def test_assets_of_a_day_move_once_on_their_way_into_gold(spark):
    from pyspark.sql import functions as F

    from marketlake import schemas
    from marketlake.operators.gold import dim_crypto

    silver = spark.createDataFrame([], schemas.SILVER)
    mapping = F.broadcast(spark.createDataFrame([], "coin_id string, category_key bigint, platform_key bigint"))
    moves = [line for line in plan_text(dim_crypto(silver, mapping, whole_days=True)).splitlines() if "hashpartitioning" in line]
    assert len(moves) == 1 and "run_date" in moves[0]


def test_assets_are_numbered_alike_in_whole_days_and_in_buckets(spark):
    """The Silver rows and the mapping are made up; one asset comes twice and one is not mapped."""
    from marketlake.operators.gold import dim_crypto

    rows = [("d1", 7, "b", "B", "Bee"), ("d1", 2, "a", "A", "Ay"), ("d1", 1, "b", "B2", "Bee 2"), ("d2", 0, "a", "A", "Ay"), ("d2", 4, "c", "C", "Sea")]
    silver = spark.createDataFrame(rows, "run_date string, pos bigint, coin_id string, symbol string, name string")
    mapping = spark.createDataFrame([("a", 3, 2), ("b", 4, 1)], "coin_id string, category_key bigint, platform_key bigint")
    whole, buckets = (sorted(map(tuple, dim_crypto(silver, mapping, whole_days=w).collect())) for w in (True, False))
    assert whole == buckets
    assert [r[:4] for r in whole] == [("d1", 1, "b", "Bee 2"), ("d1", 2, "a", "Ay"), ("d2", 1, "a", "Ay"), ("d2", 2, "c", "Sea")]
