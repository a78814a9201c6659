"""The batch jobs: Bronze to Silver, Silver to Gold, Gold to the warehouse, and the backfill.

Each job builds one lazy plan per layer; the actions are the gates (small per-day reports
collected to the driver) and the writes. Intermediate results that several writes need are
cut from their lineage with ``checkpoint()`` into the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas, seeds
from ..operators import gold as gold_ops
from ..operators import silver as silver_ops
from ..operators import warehouse as wh_ops
from ..operators.common import DAY_PART, NUMBERING_BUCKET
from ..sources import lake
from ..sources.warehouse import Warehouse

# ---------------------------------------------------------------- Silver


@dataclass
class SilverRun:
    report: DataFrame  # the per-day gate report as written to the quarantine table
    accepted: list[dt.date]
    rejected: dict[dt.date, str]
    rows: dict[dt.date, int] = field(default_factory=dict)


def accepted_list(report: DataFrame) -> tuple[list[dt.date], dict[dt.date, str], dict[dt.date, int]]:
    """Collect the per-day outcome (one row per run date) to the driver."""
    rows = report.select("run_date", "accepted", "failed_rule", "rows_kept").collect()
    accepted = sorted(r["run_date"] for r in rows if r["accepted"])
    rejected = {r["run_date"]: r["failed_rule"] for r in rows if not r["accepted"]}
    kept = {r["run_date"]: int(r["rows_kept"]) for r in rows}
    return accepted, rejected, kept


def silver_frame(raw: DataFrame, accepted: list[dt.date]) -> DataFrame:
    """Silver rows of the accepted run dates (see ``operators.silver.silver_rows``)."""
    return silver_ops.silver_rows(raw, accepted)


def run_silver(
    spark: SparkSession, pages: DataFrame, raw: DataFrame, silver_root: str, quarantine_root: str
) -> SilverRun:
    """Gate every batch, write accepted ones to Silver and record every outcome.

    A run date that is rejected now loses any Silver rows an earlier run wrote for it.
    The quarantine table keeps each run date's latest report row.
    """
    report = silver_ops.batch_report(pages, raw).checkpoint()
    accepted, rejected, kept = accepted_list(report)
    if accepted:
        lake.write_partitions(silver_frame(raw, accepted), silver_root)
    if rejected:
        lake.clear_partitions(spark, silver_root, lake.SILVER_READ_SCHEMA, sorted(rejected))
    lake.write_partitions(report, quarantine_root, bounded=True)
    rows = {d: kept[d] for d in accepted}
    return SilverRun(report, accepted, rejected, rows)


def require_landed(coverage: DataFrame) -> None:
    """Refuse a requested range with days that have nothing landed, naming those days.

    ``coverage`` is ``operators.profile.bronze_date_coverage`` over the requested range:
    one row per calendar day, so this collects at most one row per day.
    """
    missing = [r["run_date"] for r in coverage.where(~F.col("present")).select("run_date").orderBy("run_date").collect()]
    if missing:
        raise FileNotFoundError("no landed pages for run dates " + ", ".join(d.isoformat() for d in missing))


def run_silver_range(
    spark: SparkSession,
    pages: DataFrame,
    records: DataFrame,
    start: dt.date,
    end: dt.date,
    silver_root: str,
    quarantine_root: str,
) -> SilverRun:
    """Silver for every day of [start, end]; fails before any write if a day has nothing landed.

    ``pages`` and ``records`` are the landing-zone tables; the range filter reaches the
    page scan.
    """
    from ..operators.profile import bronze_date_coverage
    from ..sources import feed as feed_src

    counted = feed_src.counted_pages(feed_src.in_range(pages, start, end))
    raw = feed_src.unnest_records(counted, records)
    require_landed(bronze_date_coverage(counted, raw, start, end))
    return run_silver(spark, counted, raw, silver_root, quarantine_root)


def run_silver_from_bronze(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    quarantine_root: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> SilverRun:
    """Silver from stored Bronze envelopes instead of the landing-zone tables.

    A day of a requested range [start, end] without any page raises an error before any write.
    Bronze holds one envelope per page slot already, so its pages are the counted pages;
    unnesting the envelopes gives the same records as the landing zone would.
    """
    from ..operators.profile import bronze_date_coverage
    from ..sources import bronze as bronze_src
    from ..sources import feed as feed_src

    bronze = feed_src.in_range(bronze_src.read_bronze(spark, bronze_root), start, end)
    pages = bronze_src.bronze_pages(bronze)
    raw = bronze_src.unnest_bronze(bronze)
    if start and end:
        require_landed(bronze_date_coverage(pages, raw, start, end))
    return run_silver(spark, pages, raw, silver_root, quarantine_root)


# ---------------------------------------------------------------- Gold


@dataclass
class GoldRun:
    written: DataFrame  # (run_date, table_name, row_count)
    accepted: list[dt.date]
    failed: dict[dt.date, str]


def per_date_copies(df: DataFrame, dates: list[dt.date]) -> DataFrame:
    """A fixed table repeated under each run date (an explode of a literal list, not a join)."""
    return df.withColumn("run_date", F.explode(F.array(*[F.lit(d) for d in dates])))


def build_gold_frames(
    spark: SparkSession, silver: DataFrame, mapping: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """dim_crypto, dim_date, fact and integrity report for the Silver batches given.

    The assets and facts of a day lie in few partitions, so that they are written as they lie.
    """
    largest_day = silver.groupBy("run_date").count().agg(F.max("count")).first()[0] or 0
    if largest_day <= NUMBERING_BUCKET:
        dim_crypto = gold_ops.dim_crypto(silver, mapping, whole_days=True).checkpoint()
    else:
        dim_crypto = lake.cluster_by_date(gold_ops.dim_crypto(silver, mapping)).checkpoint()
    dim_date = gold_ops.dim_date(silver)
    fact = gold_ops.fact_prices(silver, dim_crypto, day_parts=1 + largest_day // DAY_PART)
    integrity = gold_ops.gold_integrity(
        gold_ops.fact_rows(silver, dim_crypto), dim_crypto, dim_date, seeds.dim_category(spark), seeds.dim_platform(spark)
    )
    return dim_crypto, dim_date, fact, integrity


def run_gold(
    spark: SparkSession, silver_root: str, gold_root: str, dates: list[dt.date], mapping: DataFrame
) -> GoldRun:
    """Build the five Gold tables of the given batches; write those that pass integrity."""
    if not dates:
        empty = spark.createDataFrame([], "run_date date, table_name string, row_count bigint")
        return GoldRun(empty, [], {})
    silver = lake.read_silver(spark, silver_root, dates)
    dim_crypto, dim_date, fact, integrity = build_gold_frames(spark, silver, mapping)
    checks = integrity.select("run_date", "ok", "failed_key").collect()
    ok = sorted(r["run_date"] for r in checks if r["ok"])
    failed = {r["run_date"]: r["failed_key"] for r in checks if not r["ok"]}
    tables = {}
    if ok:
        tables = {
            "dim_category": per_date_copies(seeds.dim_category(spark), ok),
            "dim_platform": per_date_copies(seeds.dim_platform(spark), ok),
            "dim_crypto": dim_crypto.where(F.col("run_date").isin(ok)),
            "dim_date": dim_date.where(F.col("run_date").isin(ok)),
            "fact_crypto_prices": fact.where(F.col("run_date").isin(ok)),
        }
        day_bounded = {"dim_category", "dim_platform", "dim_date"}
        for name, df in tables.items():
            cols = ["run_date"] + schemas.columns(schemas.WAREHOUSE_TABLES[name])
            bounded = name in day_bounded
            lake.write_partitions(df.select(*cols), f"{gold_root}/{name}", bounded=bounded, placed=not bounded)
    counts = [
        lake.read_gold(spark, gold_root, name, ok, require=False)
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("run_date", F.lit(name).alias("table_name"), "row_count")
        for name in schemas.WAREHOUSE_TABLES
    ] if ok else []
    written = counts[0] if counts else spark.createDataFrame([], "run_date date, table_name string, row_count bigint")
    for c in counts[1:]:
        written = written.unionByName(c)
    return GoldRun(written, ok, failed)


# ---------------------------------------------------------------- Warehouse


@dataclass
class LoadRun:
    skipped: DataFrame  # (date_key, skipped_rows, run_dates)
    appended: DataFrame  # appended fact rows plus their run_date
    post_load: DataFrame  # (run_date, date_key, fact_rows, ok)


def load_frames(
    warehouse: Warehouse,
    dim_crypto_src: DataFrame,
    dim_date_src: DataFrame,
    fact_src: DataFrame,
    stable_keys: bool,
    replace: bool = False,
) -> LoadRun:
    """Merge dimensions, then append facts; every appended set is materialized first.

    With ``replace``, the incoming facts take the place of whatever their dates hold.

    The rows to insert are computed against the tables as they are before the insert and
    checkpointed, so the insert cannot change what it inserts.
    """
    spark = warehouse.spark
    for table, seed, key in (
        ("dim_category", seeds.dim_category(spark), "category_key"),
        ("dim_platform", seeds.dim_platform(spark), "platform_key"),
    ):
        fresh = wh_ops.new_rows(seed, warehouse.read(table), key).checkpoint()
        warehouse.insert(table, fresh)

    assets_before = warehouse.read("dim_crypto")
    fresh_assets = wh_ops.new_assets(dim_crypto_src, assets_before, stable_keys).checkpoint()
    warehouse.insert("dim_crypto", fresh_assets)

    fresh_dates = wh_ops.new_rows(
        dim_date_src.select(*schemas.columns(schemas.DIM_DATE), "run_date"),
        warehouse.read("dim_date"),
        "date_key",
        ["run_date"],
    ).checkpoint()
    warehouse.insert("dim_date", fresh_dates)

    facts_before = warehouse.read("fact_crypto_prices")
    if replace:
        facts_before = facts_before.where(F.lit(False))
    skipped = wh_ops.skip_loaded_dates(fact_src, facts_before).checkpoint()
    # Dates alone decide what loads, so skipped facts are left out before any join.
    rows = wh_ops.facts_to_load(fact_src, facts_before)
    if stable_keys:
        rows = wh_ops.rekeyed_batches(rows, dim_crypto_src, warehouse.read("dim_crypto"))
    appended = gold_ops.fact_impute(rows.select("run_date", *schemas.FACT_COLUMNS)).checkpoint()
    # Gold keeps days apart and the join leaves them so: each date lies in few partitions.
    warehouse.insert("fact_crypto_prices", appended.select(*schemas.FACT_COLUMNS), replace, placed=True)
    run_dates = dim_crypto_src.select("run_date").union(fact_src.select("run_date")).distinct()
    post = wh_ops.load_validate(warehouse.read("fact_crypto_prices"), run_dates)
    return LoadRun(skipped, appended, post)


def run_load(
    spark: SparkSession,
    warehouse: Warehouse,
    gold_root: str,
    dates: list[dt.date],
    stable_keys: bool = True,
    initial: dict[str, DataFrame] | None = None,
    require_facts: bool = True,
) -> LoadRun:
    """Load the given Gold batches into the warehouse, creating its tables if absent.

    Fails, after the write, when a loaded run date has no fact of its own day. Without
    ``require_facts`` the post-load report only says so, for callers that pass it on.
    """
    warehouse.create(initial)
    if not dates:
        return LoadRun(
            spark.createDataFrame([], "date_key bigint, skipped_rows bigint, run_dates bigint"),
            spark.createDataFrame([], T.StructType([T.StructField("run_date", T.DateType())] + schemas.FACT.fields)),
            spark.createDataFrame([], "run_date date, date_key bigint, fact_rows bigint, ok boolean"),
        )
    # The five Gold tables of a date are written together, so checking the fact for
    # missing dates covers the dimensions too.
    fact_src = lake.read_gold(spark, gold_root, "fact_crypto_prices", dates)
    dim_crypto_src = lake.read_gold(spark, gold_root, "dim_crypto", dates, require=False)
    dim_date_src = lake.read_gold(spark, gold_root, "dim_date", dates, require=False)
    run = load_frames(warehouse, dim_crypto_src, dim_date_src, fact_src, stable_keys)
    failed = run.post_load.where(~F.col("ok")).select("run_date").orderBy("run_date")
    empty = [str(r["run_date"]) for r in failed.collect()] if require_facts else []
    if empty:
        raise ValueError(f"the warehouse holds no facts dated on the loaded run dates {', '.join(empty)}")
    return run


def recover_late_facts(
    spark: SparkSession, warehouse: Warehouse, gold_root: str, dates: list[dt.date], match: Sequence[str] = ("crypto_key", "date_key")
) -> DataFrame:
    """Append the facts that the load's skip by date left out; returns them.

    Late rows of a date that the warehouse held before are lost to the load, whatever asset
    they are of. Here a fact is a duplicate only if the warehouse has all its values of
    ``match``. Existing facts never change, and a second run appends nothing.
    """
    facts = lake.read_gold(spark, gold_root, "fact_crypto_prices", dates)
    batches = lake.read_gold(spark, gold_root, "dim_crypto", dates, require=False)
    incoming = wh_ops.rekeyed_batches(facts, batches, warehouse.read("dim_crypto"))
    late = wh_ops.facts_to_append(incoming, warehouse.read("fact_crypto_prices"), match=match).select(*schemas.FACT_COLUMNS).checkpoint()
    warehouse.insert("fact_crypto_prices", late)
    return late


def reload_dates(spark: SparkSession, warehouse: Warehouse, gold_root: str, date_keys: set[int]) -> None:
    """Replace the warehouse facts of the given dates by those that all Gold batches now give them.

    A date that no batch carries any more loses its facts. Other dates stay untouched.
    """
    fact = "fact_crypto_prices"
    keys = sorted(date_keys)
    # Gold's small calendar tells which run dates carry a date, so only their folders are read.
    days = lake.read_gold(spark, gold_root, "dim_date").where(F.col("date_key").isin(keys)).select("run_date").distinct().collect()
    facts = lake.read_gold(spark, gold_root, fact, [r["run_date"] for r in days], require=False).where(F.col("date_key").isin(keys))
    carried = facts.groupBy("date_key").agg(F.collect_set("run_date").alias("run_dates")).collect()
    if carried:
        run_dates = sorted({d for row in carried for d in row["run_dates"]})
        dims = [lake.read_gold(spark, gold_root, name, run_dates, require=False) for name in ("dim_crypto", "dim_date")]
        load_frames(warehouse, *dims, facts, stable_keys=True, replace=True)
    warehouse.clear(fact, set(keys) - {row["date_key"] for row in carried})


# ---------------------------------------------------------------- Backfill

STEPS = ("silver", "gold", "load")


def backfill(
    spark: SparkSession,
    pages: DataFrame,
    raw: DataFrame,
    coverage: DataFrame,
    root: str,
    warehouse: Warehouse,
    mapping: DataFrame,
    steps: tuple[str, ...] = STEPS,
    stable_keys: bool = True,
    initial: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Run raw pages of a date range through the chosen steps; one outcome row per date.

    ``coverage`` lists the range's dates with ``present``. Each date passes or fails on
    its own: a failed gate stops only that date. Steps run in the order given.
    """
    unknown = [s for s in steps if s not in STEPS]
    if unknown:
        raise ValueError(f"unknown steps {unknown}")
    silver_root, quarantine_root, gold_root = f"{root}/silver", f"{root}/quarantine", f"{root}/gold"
    present = [r["run_date"] for r in coverage.where("present").select("run_date").collect()]
    accepted: list[dt.date] | None = None  # until a step has decided; an empty list means none passed
    rejected: dict[dt.date, str] = {}
    silver_rows: dict[dt.date, int] = {}
    load_run: LoadRun | None = None
    for step in steps:
        if step == "silver":
            run = run_silver(
                spark, pages.where(F.col("run_date").isin(present)), raw.where(F.col("run_date").isin(present)),
                silver_root, quarantine_root,
            )
            accepted, rejected, silver_rows = run.accepted, dict(run.rejected), run.rows
        elif step == "gold":
            if accepted is None:
                accepted = sorted(lake.stored_dates(spark, silver_root, lake.SILVER_READ_SCHEMA) & set(present))
            g = run_gold(spark, silver_root, gold_root, accepted, mapping) if accepted else None
            if g is not None:
                for d, key in g.failed.items():
                    rejected[d] = f"orphan_{key}_key"
                accepted = g.accepted
            for table, schema in lake.GOLD_READ_SCHEMAS.items():
                lake.clear_partitions(spark, f"{gold_root}/{table}", schema, set(present) - set(accepted))
        elif step == "load":
            if accepted is None:
                fact = "fact_crypto_prices"
                accepted = sorted(lake.stored_dates(spark, f"{gold_root}/{fact}", lake.GOLD_READ_SCHEMAS[fact]) & set(present))
            warehouse.create(initial)
            if accepted:
                load_run = run_load(spark, warehouse, gold_root, accepted, stable_keys, initial, require_facts=False)
    facts = warehouse.read("fact_crypto_prices") if warehouse.exists("fact_crypto_prices") else None
    return _backfill_report(spark, coverage, accepted or [], rejected, silver_rows, facts, "load" in steps, load_run)


def _backfill_report(spark, coverage, accepted, rejected, silver_rows, facts, loaded, load_run):
    from ..functions import date_key

    outcome = spark.createDataFrame(
        [(d, True, None, silver_rows.get(d, 0)) for d in accepted]
        + [(d, False, rule, 0) for d, rule in rejected.items()],
        "run_date date, accepted boolean, failed_rule string, silver_rows bigint",
    )
    days = coverage.select("run_date", "present")
    if facts is not None:
        keys = coverage.select(date_key("run_date").alias("date_key"))
        post = facts.join(F.broadcast(keys), "date_key", "left_semi").groupBy("date_key").agg(
            F.count(F.lit(1)).alias("post_load_count")
        )
    else:
        post = spark.createDataFrame([], "date_key bigint, post_load_count bigint")
    if load_run is not None:
        added = load_run.appended.groupBy("run_date").agg(F.count(F.lit(1)).alias("facts_added"))
    else:
        added = spark.createDataFrame([], "run_date date, facts_added bigint")
    out = (
        days.join(outcome, "run_date", "left")
        .withColumn("date_key", date_key("run_date"))
        .join(post, "date_key", "left")
        .join(added, "run_date", "left")
    )
    post_n = F.coalesce("post_load_count", F.lit(0)).cast("long")
    status = (
        F.when(~F.col("present"), "missing")
        .when(~F.coalesce("accepted", F.lit(False)), "rejected")
        .when(F.lit(not loaded), "accepted")
        .when(post_n == 0, "load_check_failed")
        .otherwise("loaded")
    )
    return out.select(
        "run_date",
        status.alias("status"),
        F.when(F.col("present") & ~F.coalesce("accepted", F.lit(False)), F.col("failed_rule")).alias("failed_rule"),
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce("facts_added", F.lit(0)).cast("long").alias("facts_added"),
        post_n.alias("post_load_count"),
    )
