"""Silver to the Gold star schema, per accepted batch (run_date).

The fact and the asset and date dimensions are all keyed by ``run_date`` so one job can
build any number of days at once; joins between them also match on ``run_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas, seeds
from ..functions import calendar_columns, date_key, fact_id, finite_or, is_finite
from .common import broadcast_days, dense_number, join_in_days


def seed_lookup(ids: DataFrame, mapping: DataFrame) -> DataFrame:
    """Category and platform for each asset id; Other (8) and Native (9) when unmapped.

    Exact, case-sensitive match. The mapping grows with the number of assets, so
    the planner chooses the join.
    """
    m = mapping.select("coin_id", "category_key", "platform_key").withColumn("_mapped", F.lit(True))
    joined = ids.join(m, "coin_id", "left")
    return joined.select(
        *[c for c in ids.columns],
        F.coalesce("category_key", F.lit(seeds.DEFAULT_CATEGORY_KEY)).cast("long").alias("category_key"),
        F.coalesce("platform_key", F.lit(seeds.DEFAULT_PLATFORM_KEY)).cast("long").alias("platform_key"),
        F.coalesce("_mapped", F.lit(False)).alias("mapped"),
    )


def listed_ids(raw: DataFrame) -> DataFrame:
    """Distinct non-null raw ids among counted records of all run dates."""
    return raw.where(F.col("id").isNotNull()).select(F.col("id").alias("coin_id")).distinct()


def surrogate_keys(silver: DataFrame) -> DataFrame:
    """Per run_date, number the assets 1..n by their lowest position (arrival order).

    Uses the bucketed numbering, not a window over a whole day.
    """
    firsts = silver.groupBy("run_date", "coin_id").agg(F.min("pos").alias("first_pos"))
    numbered = dense_number(firsts, "first_pos", group_cols=["run_date"], name="crypto_key")
    return numbered.select("run_date", "coin_id", "first_pos", "crypto_key")


def dim_crypto(silver: DataFrame, mapping: DataFrame, whole_days: bool = False) -> DataFrame:
    """Per run_date, one row per asset: batch-local key, first name and ticker, category, platform.

    With ``whole_days`` each day is brought together first and its assets are reduced and numbered
    there, so that they move once and lie ready to be written. For days of at most
    ``common.NUMBERING_BUCKET`` rows.
    """
    if whole_days:
        silver = silver.repartition("run_date")
    firsts = silver.groupBy("run_date", "coin_id").agg(
        F.min_by(F.struct("pos", "name", "symbol"), F.col("pos")).alias("first")
    )
    firsts = firsts.select(
        "run_date",
        "coin_id",
        F.col("first.pos").alias("first_pos"),
        F.col("first.name").alias("name"),
        F.col("first.symbol").alias("symbol"),
    )
    if whole_days:
        arrival = Window.partitionBy("run_date").orderBy("first_pos", "coin_id")
        mapped = seed_lookup(firsts, mapping).withColumn("crypto_key", F.dense_rank().over(arrival).cast("long"))
    else:
        mapped = seed_lookup(dense_number(firsts, "first_pos", group_cols=["run_date"], name="crypto_key"), mapping)
    return mapped.select(
        "run_date", "crypto_key", "coin_id", "name", "symbol", "category_key", "platform_key"
    )


def distinct_dates(silver: DataFrame) -> DataFrame:
    """Per run_date, the UTC dates its rows carry and how many rows fall on each."""
    return silver.groupBy("run_date", F.to_date("collected_at").alias("full_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """Per run_date, the calendar of the UTC dates its rows carry; gaps are not filled."""
    days = silver.select("run_date", F.to_date("collected_at").alias("d")).distinct()
    return days.select("run_date", *calendar_columns(F.col("d")))


def fact_rows(silver: DataFrame, dim_crypto_df: DataFrame, day_parts: int | None = None) -> DataFrame:
    """Silver rows matched to their batch's asset row, keeping coin_id for re-keying.

    Left join on (run_date, coin_id): a row without an asset row keeps NULL keys so that it
    can be counted before it is dropped. With ``day_parts`` the rows of a day stay together in
    that many parts, ready to be written (see ``common.join_in_days``).
    """
    d = dim_crypto_df.select("run_date", "coin_id", "crypto_key", "category_key", "platform_key")
    if day_parts:
        joined = join_in_days(silver, d, "coin_id", F.pmod(F.hash("coin_id"), F.lit(day_parts)), "left")
    else:
        joined = silver.join(d, ["run_date", "coin_id"], "left")
    dk = date_key("collected_at")
    return joined.select(
        "run_date",
        "coin_id",
        "pos",
        fact_id("crypto_key", dk).alias("fact_id"),
        "crypto_key",
        dk.alias("date_key"),
        "category_key",
        "platform_key",
        *schemas.FACT_MEASURES,
        F.col("market_cap_rank").try_cast("long").alias("market_cap_rank"),
    )


def fact_prices(silver: DataFrame, dim_crypto_df: DataFrame, strict: bool = False, day_parts: int | None = None) -> DataFrame:
    """The Gold fact per run_date: rows with an asset key, measures as in Silver.

    With ``strict``, a row that lacks its asset or date key fails the job and names its batch,
    inside the scan itself; ``fact_resolve_keys`` and ``gold_integrity`` count such rows.
    """
    rows = fact_rows(silver, dim_crypto_df, day_parts)
    if strict:
        lost = F.concat(F.lit("a fact has no asset or date key in the batch of "), F.col("run_date").cast("string"))
        keys = {key: F.coalesce(F.col(key), F.raise_error(lost).cast("bigint")) for key in ("crypto_key", "date_key")}
        rows = rows.withColumns(keys)
    rows = rows.where(F.col("crypto_key").isNotNull())
    return rows.select("run_date", *schemas.FACT_COLUMNS)


def fact_resolve_keys(silver: DataFrame, dim_crypto_df: DataFrame) -> DataFrame:
    """Per run_date: Silver rows, rows matched to an asset key, and rows dropped unmatched."""
    rows = fact_rows(silver, dim_crypto_df)
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count("crypto_key").alias("matched"),
        F.count_if(F.col("crypto_key").isNull()).alias("unmatched"),
    )


def gold_integrity(
    fact: DataFrame, dim_crypto_df: DataFrame, dim_date_df: DataFrame, categories: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Per run_date, orphan fact keys against the batch's own dimensions; a null key is an orphan.

    Pass the rows of ``fact_rows``: ``fact_prices`` has already dropped those without an asset.
    Each dimension is reduced to its distinct keys and left-joined, so the four checks
    finish in one aggregation over the fact. Categories and platforms are fixed lists and
    broadcast; the calendar of a batch is bounded by days.
    """
    ck = dim_crypto_df.select("run_date", "crypto_key", F.lit(True).alias("_a")).distinct()
    dk = broadcast_days(dim_date_df.select("run_date", "date_key", F.lit(True).alias("_d")).distinct())
    cat = F.broadcast(categories.select("category_key", F.lit(True).alias("_c")).distinct())
    plat = F.broadcast(platforms.select("platform_key", F.lit(True).alias("_p")).distinct())
    f = (
        fact.select("run_date", "crypto_key", "date_key", "category_key", "platform_key")
        .join(ck, ["run_date", "crypto_key"], "left")
        .join(dk, ["run_date", "date_key"], "left")
        .join(cat, "category_key", "left")
        .join(plat, "platform_key", "left")
    )
    counts = f.groupBy("run_date").agg(
        F.count_if(F.col("_a").isNull()).alias("asset_orphans"),
        F.count_if(F.col("_d").isNull()).alias("date_orphans"),
        F.count_if(F.col("_c").isNull()).alias("category_orphans"),
        F.count_if(F.col("_p").isNull()).alias("platform_orphans"),
    )
    batches = dim_crypto_df.select("run_date").distinct()
    full = batches.join(counts, "run_date", "full").select(
        "run_date",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["asset_orphans", "date_orphans", "category_orphans", "platform_orphans"]
        ],
    )
    failed = F.coalesce(
        *[
            F.when(F.col(f"{k}_orphans") > 0, F.lit(k))
            for k in ["asset", "date", "category", "platform"]
        ]
    )
    return full.select("*", failed.isNull().alias("ok"), failed.alias("failed_key"))


def fact_impute(fact: DataFrame) -> DataFrame:
    """Replace missing, NaN and infinite measures with the load's fallbacks.

    High and low fall back to the original current price when that is finite, else 0;
    every other measure and the rank fall back to 0. Keys are never imputed.
    """
    price = F.col("current_price")
    price_or_zero = finite_or(price, F.lit(0.0))
    out = []
    for c in fact.columns:
        if c == "current_price":
            out.append(price_or_zero.alias(c))
        elif c in ("high_24h", "low_24h"):
            out.append(F.when(is_finite(c), F.col(c)).otherwise(price_or_zero).alias(c))
        elif c in schemas.FACT_MEASURES:
            out.append(finite_or(c, F.lit(0.0)).alias(c))
        elif c == "market_cap_rank":
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c))
        else:
            out.append(F.col(c))
    return fact.select(*out)
