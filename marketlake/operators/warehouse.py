"""Insert-only merges and the incremental fact load, as DataFrame transforms.

The rules: dimension rows are first-seen-wins; a new asset gets the next free key in
order of its first (run_date, pos); a fact whose date_key is already loaded is skipped,
and of the new date_keys only the earliest run_date carrying each one loads. These
functions compute what to write; ``marketlake.plans.warehouse`` does the writing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import date_key, fact_id
from .common import DAY_PART, broadcast_days, dense_number, join_in_days
from .gold import fact_impute


def first_per_key(source: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """One source row per non-null key: the first by ``order``, or by read order without one."""
    cols = [c for c in source.columns if c != key]
    src = source.where(F.col(key).isNotNull())
    if order is None:
        src = src.withColumn("_seq", F.monotonically_increasing_id())
        order_col = F.col("_seq")
    else:
        order_col = F.struct(*order)
    best = src.groupBy(key).agg(F.min_by(F.struct(*cols), order_col).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def new_rows(source: DataFrame, target: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """Source rows whose key the target lacks, one per key: what an insert-only merge adds."""
    firsts = first_per_key(source, key, order)
    return firsts.join(target.select(key).distinct(), key, "left_anti")


def merge_insert_only(source: DataFrame, target: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """The target after an insert-only merge on ``key``: existing rows never change."""
    cols = target.columns
    return target.unionByName(new_rows(source, target, key, order).select(*cols))


def new_assets(source_dim: DataFrame, target: DataFrame, stable_keys: bool = True, max_key: int | None = None) -> DataFrame:
    """Assets the warehouse lacks, keyed for insertion.

    ``source_dim`` is dim_crypto over many batches (run_date, crypto_key as the batch-local
    position, coin_id, ...). Each new coin_id takes name, ticker and keys from its first
    (run_date, position). With stable keys it is numbered after the target's largest key
    in that order; otherwise it keeps its batch-local key, as the positional load does.
    """
    firsts = first_per_key(
        source_dim.withColumnRenamed("crypto_key", "batch_key"), "coin_id", order=["run_date", "batch_key"]
    )
    fresh = firsts.join(target.select("coin_id").distinct(), "coin_id", "left_anti")
    if not stable_keys:
        return fresh.select(F.col("batch_key").alias("crypto_key"), *schemas.columns(schemas.DIM_CRYPTO)[1:], "run_date")
    if max_key is None:
        max_key = target.agg(F.max("crypto_key")).first()[0] or 0
    numbered = dense_number(fresh, "batch_key", prefix_cols=["run_date"], name="_n")
    return numbered.select(
        (F.lit(int(max_key)) + F.col("_n")).cast("long").alias("crypto_key"),
        *schemas.columns(schemas.DIM_CRYPTO)[1:],
        "run_date",
    )


def merge_dim_crypto(source_dim: DataFrame, target: DataFrame, stable_keys: bool = True) -> DataFrame:
    cols = schemas.columns(schemas.DIM_CRYPTO)
    return target.select(*cols).unionByName(new_assets(source_dim, target, stable_keys).select(*cols))


def merge_dim_date(source_dates: DataFrame, target: DataFrame) -> DataFrame:
    cols = schemas.columns(schemas.DIM_DATE)
    return merge_insert_only(source_dates.select(*cols, "run_date"), target.select(*cols), "date_key", ["run_date"])


def loaded_dates(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct date_keys of incoming facts that the target fact table already holds."""
    held = broadcast_days(target.select("date_key").distinct())
    return incoming.select("date_key").distinct().join(held, "date_key", "left_semi")


def _held(target: DataFrame, match: Sequence[str]) -> DataFrame:
    """The target's distinct values of the match columns; dates alone are few."""
    held = target.select(*match).distinct()
    return broadcast_days(held) if list(match) == ["date_key"] else held


def skip_loaded_dates(incoming: DataFrame, target: DataFrame, match: Sequence[str] = ("date_key",)) -> DataFrame:
    """Per date_key: incoming facts that the target already holds, and the run dates they came from.

    A fact is held when the target has its values of ``match``: by default its date, or for
    example ``("crypto_key", "date_key")``.
    """
    skipped = incoming.join(_held(target, match), list(match), "left_semi")
    return skipped.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("skipped_rows"), F.count_distinct("run_date").alias("run_dates")
    )


def rekeyed(incoming: DataFrame, assets: DataFrame) -> DataFrame:
    """Incoming facts with the warehouse's key of their ``coin_id`` instead of their batch's own."""
    return _with_key(incoming.join(assets.select("coin_id", F.col("crypto_key").alias("_wkey")), "coin_id"))


def _with_key(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("crypto_key", F.col("_wkey"))
    return rows.withColumn("fact_id", fact_id("_wkey", "date_key")).drop("_wkey")


def rekeyed_batches(facts: DataFrame, dim_crypto: DataFrame, assets: DataFrame) -> DataFrame:
    """Gold facts with the warehouse's asset keys instead of their batch's own.

    The keys are matched first, without the measures, so that the facts move only once; the
    rows of a day stay together.
    """
    part = F.floor(F.col("crypto_key") / DAY_PART)
    return _with_key(join_in_days(facts, warehouse_keys(dim_crypto, assets), "crypto_key", part))


def warehouse_keys(dim_crypto: DataFrame, assets: DataFrame) -> DataFrame:
    """The warehouse's key of each batch-local asset key, by ``coin_id``."""
    keys = assets.select("coin_id", F.col("crypto_key").alias("_wkey"))
    return dim_crypto.select("run_date", "crypto_key", "coin_id").join(keys, "coin_id").select("run_date", "crypto_key", "_wkey")


def facts_to_load(incoming: DataFrame, target: DataFrame, match: Sequence[str] = ("date_key",)) -> DataFrame:
    """Incoming facts that the target doesn't hold (see :func:`skip_loaded_dates`), of the earliest run only.

    For each combination of the ``match`` values, only facts of the earliest run date that
    carries it are kept. Matching by ``crypto_key`` needs keys of the target: see :func:`rekeyed`.
    """
    match = list(match)
    fresh = incoming.join(_held(target, match), match, "left_anti")
    earliest = fresh.groupBy(*match).agg(F.min("run_date").alias("run_date"))
    return fresh.join(broadcast_days(earliest) if match == ["date_key"] else earliest, [*match, "run_date"], "left_semi")


def facts_to_append(
    incoming: DataFrame, target: DataFrame, assets: DataFrame | None = None, match: Sequence[str] = ("date_key",)
) -> DataFrame:
    """The fact rows a load appends, with their source run_date, imputed.

    ``incoming`` carries run_date and coin_id next to the fact columns. With ``assets``
    (the merged warehouse asset dimension) facts are re-keyed through coin_id first, so that
    ``match`` compares like with like; without it they keep their batch-local keys.
    """
    rows = facts_to_load(rekeyed(incoming, assets) if assets is not None else incoming, target, match)
    return fact_impute(rows.select("run_date", *schemas.FACT_COLUMNS))


def fact_append(incoming: DataFrame, target: DataFrame, assets: DataFrame | None = None) -> DataFrame:
    """The fact rows a load appends, in table column order (see :func:`facts_to_append`)."""
    return facts_to_append(incoming, target, assets).select(*schemas.FACT_COLUMNS)


def load_validate(facts: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Per run date: warehouse facts whose date_key is the run date itself; ok when any."""
    keyed = run_dates.select("run_date").distinct().select("run_date", date_key("run_date").alias("date_key"))
    keys = broadcast_days(keyed.select("date_key"))
    counts = facts.select("date_key").join(keys, "date_key", "left_semi").groupBy("date_key").agg(
        F.count(F.lit(1)).alias("fact_rows")
    )
    out = keyed.join(counts, "date_key", "left").select(
        "run_date", "date_key", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")
    )
    return out.withColumn("ok", F.col("fact_rows") > 0)


def referential_integrity(
    fact: DataFrame, assets: DataFrame, calendar: DataFrame, categories: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Four rows, in check order: orphan fact rows per foreign key, and the first failure."""
    checks = [
        ("crypto_key", assets),
        ("date_key", calendar),
        ("category_key", categories),
        ("platform_key", platforms),
    ]
    f = fact.select(*[k for k, _ in checks])
    for i, (k, dim) in enumerate(checks):
        keys = dim.select(k).distinct().withColumn(f"_hit{i}", F.lit(True))
        if k == "date_key":
            keys = broadcast_days(keys)
        elif k in ("category_key", "platform_key"):
            keys = F.broadcast(keys)  # fixed lists of 8 and 9 keys
        f = f.join(keys, k, "left")
    counts = f.agg(*[F.count_if(F.col(f"_hit{i}").isNull()).alias(k) for i, (k, _) in enumerate(checks)])
    stack = ", ".join(f"{i + 1}, '{k}', `{k}`" for i, (k, _) in enumerate(checks))
    rows = counts.selectExpr(f"stack({len(checks)}, {stack}) as (check_order, key_column, orphan_rows)")
    rows = rows.select(
        F.col("check_order").cast("int").alias("check_order"),
        "key_column",
        F.col("orphan_rows").cast("long").alias("orphan_rows"),
        (F.col("orphan_rows") == 0).alias("ok"),
    )
    # A window over the four report rows, not over data.
    first_bad = F.min(F.when(~F.col("ok"), F.col("check_order"))).over(Window.partitionBy())
    return rows.withColumn("first_failure", F.coalesce(F.col("check_order") == first_bad, F.lit(False)))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_drift(source_dim: DataFrame, merged_assets: DataFrame) -> DataFrame:
    """Per asset id: how its batch-local keys moved across run dates, next to its warehouse key.

    A positional load attaches each day's facts to that day's batch key; when the batch
    keys of an asset differ between days, or its first batch key is not the key the
    warehouse keeps for it, its positional facts land on other assets. One aggregation per
    coin_id, then a join to the merged asset dimension on coin_id.
    """
    per_id = source_dim.groupBy("coin_id").agg(
        F.count_distinct("run_date").alias("days"),
        F.count_distinct("crypto_key").alias("batch_keys"),
        F.min_by("crypto_key", F.col("run_date")).alias("first_batch_key"),
    )
    keys = merged_assets.select("coin_id", F.col("crypto_key").alias("warehouse_key"))
    out = per_id.join(keys, "coin_id", "left")
    drifted = (F.col("batch_keys") > 1) | (F.col("first_batch_key") != F.col("warehouse_key"))
    return out.select(
        "coin_id",
        F.col("days").cast("long").alias("days"),
        F.col("batch_keys").cast("long").alias("batch_keys"),
        "first_batch_key",
        "warehouse_key",
        F.coalesce(drifted, F.lit(True)).alias("drifted"),
    )
