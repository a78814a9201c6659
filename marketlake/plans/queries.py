"""Every job as a function of (spark, tables_dir), reading the feed and warehouse tables.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``: the landing zone
(market_pages, market_records), the asset mapping, and the warehouse as it stands
(loaded_assets, loaded_prices, loaded_calendar, loaded_categories, loaded_platforms).
Jobs that write put their output in a fresh folder below the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas, seeds
from ..operators import dashboard as dash
from ..operators import gold as gold_ops
from ..operators import history
from ..operators import profile as prof
from ..operators import silver as silver_ops
from ..operators import warehouse as wh_ops
from ..session import new_run_folder, prepare
from ..sources import feed as feed_src
from . import pipeline

# The feed's published run-date range.
RANGE_START = dt.date(2025, 1, 1)
RANGE_END = dt.date(2025, 6, 30)
# Names used by the drill-down and the name filter when none are given.
DETAIL_NAMES = ["Wrapped Orvex", "Orvex"]
FILTER_NAMES = ["Wrapped Orvex", "Orvex", "Aethra"]


# ---------------------------------------------------------------- shared inputs


def _raw(spark: SparkSession, tables_dir: str, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return feed_src.bronze_records(feed_src.read_feed(spark, tables_dir), start, end)


def _report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    pages, raw = _raw(spark, tables_dir)
    return pages, raw, silver_ops.batch_report(pages, raw)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of every accepted batch, computed without writing."""
    pages, raw, report = _report(spark, tables_dir)
    accepted, _, _ = pipeline.accepted_list(report)
    return pipeline.silver_frame(raw, accepted)


def _mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_src.read_table(spark, tables_dir, "asset_mapping")


def _gold(spark: SparkSession, tables_dir: str):
    silver = _silver(spark, tables_dir)
    dim_crypto = gold_ops.dim_crypto(silver, _mapping(spark, tables_dir))
    return silver, dim_crypto


def _warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    prepare(spark)

    def t(name: str) -> DataFrame:
        return feed_src.read_table(spark, tables_dir, name)

    return {
        "fact": t("loaded_prices").select(*schemas.FACT_COLUMNS),
        "assets": t("loaded_assets").select(*schemas.columns(schemas.DIM_CRYPTO)),
        "calendar": t("loaded_calendar").select(*schemas.columns(schemas.DIM_DATE)),
        "categories": seeds.dim_category(spark),
        "platforms": seeds.dim_platform(spark),
    }


def _incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold facts of all accepted batches, with run_date and coin_id."""
    silver, dim_crypto = _gold(spark, tables_dir)
    rows = gold_ops.fact_rows(silver, dim_crypto).where(F.col("crypto_key").isNotNull())
    return rows.select("run_date", "coin_id", *schemas.FACT_COLUMNS)


# ---------------------------------------------------------------- Bronze


def bronze_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per counted raw record with its run date and snapshot position."""
    _, raw = _raw(spark, tables_dir)
    return raw


def bronze_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date of the feed's range with its counted pages and records."""
    pages, raw = _raw(spark, tables_dir, RANGE_START, RANGE_END)
    return prof.bronze_date_coverage(pages, raw, RANGE_START, RANGE_END)


def bronze_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages, raw = _raw(spark, tables_dir)
    return prof.bronze_summary(pages, raw)


# ---------------------------------------------------------------- Silver gates and transforms


def snapshot_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.snapshot_top_n(_silver(spark, tables_dir), page=1, size=50)


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.required_columns(_report(spark, tables_dir)[2])


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.coerce_numeric(_raw(spark, tables_dir)[1])


def drop_critical_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.drop_critical_nulls(_report(spark, tables_dir)[2])


def normalize_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.normalize_symbols(_raw(spark, tables_dir)[1])


def parse_utc_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.parse_timestamps(_raw(spark, tables_dir)[1])


def silver_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.silver_validate(_report(spark, tables_dir)[2])


def batch_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.batch_rejections(_report(spark, tables_dir)[2])


def dedup_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.dedup_assets(_raw(spark, tables_dir)[1])


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.silver_preview(_silver(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.null_profile(_silver(spark, tables_dir))


def price_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.price_describe(_silver(spark, tables_dir))


def price_describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.price_describe_approx(_silver(spark, tables_dir))


# ---------------------------------------------------------------- Asset histories


def asset_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.asset_versions(_silver(spark, tables_dir))


def asset_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.asset_performance(_silver(spark, tables_dir))


def price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_panel(_silver(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily index of the market and of each category that listings and missed days don't move."""
    silver = _silver(spark, tables_dir)
    categories = gold_ops.seed_lookup(silver.select("coin_id").distinct(), _mapping(spark, tables_dir))
    return history.market_index(history.price_panel(silver), categories)


# ---------------------------------------------------------------- Gold


def seed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, raw = _raw(spark, tables_dir)
    return gold_ops.seed_lookup(gold_ops.listed_ids(raw), _mapping(spark, tables_dir))


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seeds.dim_category(spark, feed_src.read_table(spark, tables_dir, "loaded_categories"))


def dim_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seeds.dim_platform(spark, feed_src.read_table(spark, tables_dir, "loaded_platforms"))


def dim_crypto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir)[1]


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of every accepted batch, ordered by run date, then date key."""
    return gold_ops.dim_date(_silver(spark, tables_dir)).orderBy("run_date", "date_key")


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_ops.distinct_dates(_silver(spark, tables_dir))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_ops.surrogate_keys(_silver(spark, tables_dir))


def fact_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, dim = _gold(spark, tables_dir)
    return gold_ops.fact_prices(silver, dim, strict=True)


def fact_resolve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, dim = _gold(spark, tables_dir)
    return gold_ops.fact_resolve_keys(silver, dim)


def fact_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = fact_prices(spark, tables_dir)
    return gold_ops.fact_impute(fact).select("run_date", "fact_id", *schemas.FACT_MEASURES, "market_cap_rank")


def gold_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, dim = _gold(spark, tables_dir)
    dim = dim.checkpoint()  # read three times below
    return gold_ops.gold_integrity(
        gold_ops.fact_rows(silver, dim), dim, gold_ops.dim_date(silver), seeds.dim_category(spark), seeds.dim_platform(spark)
    )


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate to Silver, then build, check and write the five Gold tables per accepted day."""
    pages, raw = _raw(spark, tables_dir)
    root = new_run_folder(spark, "gold")
    run = pipeline.run_silver(spark, pages, raw, f"{root}/silver", f"{root}/quarantine")
    if not run.accepted:
        return spark.createDataFrame([], "run_date date, table_name string, row_count bigint")
    g = pipeline.run_gold(spark, f"{root}/silver", f"{root}/gold", run.accepted, _mapping(spark, tables_dir))
    return g.written


# ---------------------------------------------------------------- Warehouse


def _initial(spark: SparkSession, tables_dir: str, with_categories: bool = False) -> dict[str, DataFrame]:
    """The warehouse as it stands before a load, from the loaded_* tables."""

    def t(name: str) -> DataFrame:
        return feed_src.read_table(spark, tables_dir, name)

    initial = {
        "dim_crypto": t("loaded_assets"),
        "dim_date": t("loaded_calendar"),
        "fact_crypto_prices": t("loaded_prices"),
    }
    if with_categories:
        initial["dim_category"] = t("loaded_categories")
        initial["dim_platform"] = t("loaded_platforms")
    return initial


def merge_dim_crypto(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, dim = _gold(spark, tables_dir)
    target = feed_src.read_table(spark, tables_dir, "loaded_assets")
    return wh_ops.merge_dim_crypto(dim, target, stable_keys=True)


def key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset id, whether per-day positional keys would misattach its facts."""
    _, dim = _gold(spark, tables_dir)
    target = feed_src.read_table(spark, tables_dir, "loaded_assets")
    return wh_ops.key_drift(dim, wh_ops.merge_dim_crypto(dim, target, stable_keys=True))


def merge_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = gold_ops.dim_date(_silver(spark, tables_dir))
    target = feed_src.read_table(spark, tables_dir, "loaded_calendar")
    return wh_ops.merge_dim_date(dates, target)


def loaded_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = feed_src.read_table(spark, tables_dir, "loaded_prices")
    return wh_ops.loaded_dates(_incoming(spark, tables_dir), target)


def skip_loaded_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = feed_src.read_table(spark, tables_dir, "loaded_prices")
    return wh_ops.skip_loaded_dates(_incoming(spark, tables_dir), target)


def referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return wh_ops.referential_integrity(t["fact"], t["assets"], t["calendar"], t["categories"], t["platforms"])


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return wh_ops.table_row_counts(
        {
            "dim_category": t["categories"],
            "dim_platform": t["platforms"],
            "dim_crypto": t["assets"],
            "dim_date": t["calendar"],
            "fact_crypto_prices": t["fact"],
        }
    )


# ---------------------------------------------------------------- Dashboards


def star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.star_view(t["fact"], t["assets"], t["calendar"], t["categories"], t["platforms"])


def filter_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.filter_by_name(star_view(spark, tables_dir), FILTER_NAMES)


def kpi_current_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.kpi_total(_warehouse_tables(spark, tables_dir)["fact"], "current_price")


def kpi_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.kpi_total(_warehouse_tables(spark, tables_dir)["fact"], "market_cap")


def top_market_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.top_market_cap(t["fact"], t["assets"])


def top_current_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.top_current_price(t["fact"], t["assets"])


def volatility_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.volatility_by_asset(t["fact"], t["assets"])


def price_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.price_evolution(t["fact"], t["assets"], t["calendar"])


def category_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.category_analysis(t["fact"], t["assets"], t["categories"])


def names_per_category_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.names_per_category_approx(t["fact"], t["assets"], t["categories"])


def platform_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.platform_analysis(t["fact"], t["assets"], t["platforms"])


def category_manual_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.category_manual_order(feed_src.read_table(spark, tables_dir, "loaded_categories"))


def ten_best_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.ten_best_ranks(t["fact"], t["assets"])


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day price change of every asset key over the loaded days."""
    t = _warehouse_tables(spark, tables_dir)
    return dash.daily_returns(t["fact"], t["assets"])


def daily_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market on each loaded date by category."""
    t = _warehouse_tables(spark, tables_dir)
    return dash.daily_market_report(t["fact"], t["assets"], t["calendar"], t["categories"])


def market_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.market_dashboard(t["fact"], t["assets"], t["calendar"], t["categories"], t["platforms"])


def asset_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    return dash.asset_detail(t["fact"], t["assets"], t["calendar"], DETAIL_NAMES)


# ---------------------------------------------------------------- Streaming


def _landing(tables_dir: str, name: str = "market_pages") -> str:
    """The landing zone that a stream reads: a table of one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}::{name}.parquet"
