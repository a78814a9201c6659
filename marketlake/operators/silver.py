"""Bronze records to Silver: parse, drop, normalize, and gate whole batches.

A batch is one run_date's counted records. All gates come from one report that is built
with a two-level aggregation (per run_date and asset id, then per run_date), so a day of
any size is reduced map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import iso_utc_timestamp, json_number, normalize_symbol

# Silver batch rules in the order they are checked; the first failure rejects the batch.
SILVER_RULES = ["empty", "duplicate_coin_id", "price_not_positive", "market_cap_negative", "rank_missing"]
# The full acceptance order used for quarantine: keys, timestamps, the Silver rules, then text.
BATCH_RULES = ["missing_columns", "bad_timestamp", *SILVER_RULES, "null_text"]


def _present(key: str) -> Column:
    """A key is present in a record unless absent_keys names it (a JSON null is present)."""
    return ~F.coalesce(F.array_contains(F.col("absent_keys"), F.lit(key)), F.lit(False))


def parse_measures(raw: DataFrame) -> DataFrame:
    """Add the eight measures as doubles, each NULL when its text is not a number."""
    return raw.select(
        "*", *[json_number(F.col(src)).alias(f"_{dst}") for src, dst in schemas.RAW_MEASURES]
    )


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Every counted record with its eight raw measures parsed to doubles."""
    parsed = parse_measures(raw)
    return parsed.select(
        "run_date",
        "pos",
        F.col("id").alias("coin_id"),
        *[F.col(f"_{dst}").alias(dst) for _, dst in schemas.RAW_MEASURES],
    )


def _kept(parsed: DataFrame) -> Column:
    return F.col("id").isNotNull() & F.col("_current_price").isNotNull() & F.col("_market_cap").isNotNull()


def kept_records(raw: DataFrame) -> DataFrame:
    """Records that keep an id, a parsed price and a parsed market cap."""
    parsed = parse_measures(raw)
    return parsed.where(_kept(parsed))


def normalize_symbols(raw: DataFrame) -> DataFrame:
    """Kept records with their ticker normalized next to the raw text."""
    return kept_records(raw).select(
        "run_date",
        "pos",
        F.col("id").alias("coin_id"),
        F.col("symbol").alias("raw_symbol"),
        normalize_symbol("symbol").alias("symbol"),
    )


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Kept records with their update time parsed to a UTC instant and date key."""
    from ..functions import date_key

    ts = iso_utc_timestamp("last_updated")
    return kept_records(raw).select(
        "run_date",
        "pos",
        F.col("id").alias("coin_id"),
        F.col("last_updated").alias("raw"),
        ts.alias("collected_at"),
        F.when(ts.isNotNull(), date_key(ts)).alias("date_key"),
        (F.col("last_updated").isNull() | ts.isNotNull()).alias("valid"),
    )


def batch_report(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per run_date with a counted page: every gate's inputs and outcome.

    Columns: run_date, missing (required keys no record has), rows_in, rows_dropped,
    rows_kept, not_empty, unique_ok, price_ok, cap_ok, rank_ok, timestamps_ok, text_ok,
    silver_failed_rule (first of the five Silver rules) and failed_rule (first of all
    rules), accepted.
    """
    parsed = parse_measures(raw)
    kept = _kept(parsed)
    ts = iso_utc_timestamp("last_updated")
    flags = parsed.select(
        "run_date",
        "id",
        kept.alias("kept"),
        *[_present(k).alias(f"has_{k}") for k in schemas.REQUIRED_KEYS],
        (kept & F.col("last_updated").isNotNull() & ts.isNull()).alias("bad_ts"),
        (kept & ~(F.col("_current_price") > 0)).alias("bad_price"),
        (kept & (F.col("_market_cap") < 0)).alias("bad_cap"),
        (kept & F.col("_market_cap_rank").isNull()).alias("no_rank"),
        (kept & (F.col("name").isNull() | F.col("symbol").isNull() | F.col("last_updated").isNull())).alias(
            "null_text"
        ),
    )
    per_flags = ["bad_ts", "bad_price", "bad_cap", "no_rank", "null_text"]
    # Level 1: per (run_date, id), so duplicates of an id are counted without a distinct.
    per_id = flags.groupBy("run_date", "id").agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if("kept").alias("n_kept"),
        *[F.bool_or(f"has_{k}").alias(f"has_{k}") for k in schemas.REQUIRED_KEYS],
        *[F.bool_or(f).alias(f) for f in per_flags],
    )
    # Level 2: per run_date.
    per_day = per_id.groupBy("run_date").agg(
        F.sum("n_in").alias("rows_in"),
        F.sum("n_kept").alias("rows_kept"),
        F.max("n_kept").alias("max_copies"),
        *[F.bool_or(f"has_{k}").alias(f"has_{k}") for k in schemas.REQUIRED_KEYS],
        *[F.bool_or(f).alias(f) for f in per_flags],
    )
    days = pages.select("run_date").distinct()
    joined = days.join(per_day, "run_date", "left")

    def flag(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(False))

    missing = F.filter(
        F.array(*[F.when(~flag(f"has_{k}"), F.lit(k)) for k in schemas.REQUIRED_KEYS]),
        lambda x: x.isNotNull(),
    )
    rows_in = F.coalesce(F.col("rows_in"), F.lit(0)).cast("long")
    rows_kept = F.coalesce(F.col("rows_kept"), F.lit(0)).cast("long")
    report = joined.select(
        "run_date",
        missing.alias("missing"),
        rows_in.alias("rows_in"),
        (rows_in - rows_kept).alias("rows_dropped"),
        rows_kept.alias("rows_kept"),
        (rows_kept > 0).alias("not_empty"),
        (F.coalesce(F.col("max_copies"), F.lit(0)) <= 1).alias("unique_ok"),
        (~flag("bad_price")).alias("price_ok"),
        (~flag("bad_cap")).alias("cap_ok"),
        (~flag("no_rank")).alias("rank_ok"),
        (~flag("bad_ts")).alias("timestamps_ok"),
        (~flag("null_text")).alias("text_ok"),
    )
    silver_checks = [
        ("empty", "not_empty"),
        ("duplicate_coin_id", "unique_ok"),
        ("price_not_positive", "price_ok"),
        ("market_cap_negative", "cap_ok"),
        ("rank_missing", "rank_ok"),
    ]
    silver_failed = F.coalesce(*[F.when(~F.col(ok), F.lit(rule)) for rule, ok in silver_checks])
    all_checks = (
        [("missing_columns", F.size("missing") == 0), ("bad_timestamp", F.col("timestamps_ok"))]
        + [(rule, F.col(ok)) for rule, ok in silver_checks]
        + [("null_text", F.col("text_ok"))]
    )
    failed = F.coalesce(*[F.when(~ok, F.lit(rule)) for rule, ok in all_checks])
    return report.select(
        "*",
        silver_failed.alias("silver_failed_rule"),
        failed.alias("failed_rule"),
        failed.isNull().alias("accepted"),
    )


def required_columns(report: DataFrame) -> DataFrame:
    return report.select("run_date", "missing", (F.size("missing") == 0).alias("ok"))


def drop_critical_nulls(report: DataFrame) -> DataFrame:
    return report.select("run_date", "rows_in", "rows_dropped", "rows_kept")


def silver_validate(report: DataFrame) -> DataFrame:
    return report.select(
        "run_date",
        F.col("rows_kept").alias("rows"),
        "not_empty",
        "unique_ok",
        "price_ok",
        "cap_ok",
        "rank_ok",
        F.col("silver_failed_rule").alias("failed_rule"),
    )


def batch_rejections(report: DataFrame) -> DataFrame:
    return report.select("run_date", "accepted", "failed_rule", "rows_kept")


def silver_rows(raw: DataFrame, accepted: list) -> DataFrame:
    """The Silver table: kept records of the accepted run dates, typed and normalized.

    ``accepted`` is the list of accepted run dates (one per day, from the report); as a
    literal list it reaches the page scan as a pushed filter.
    """
    kept = kept_records(raw.where(F.col("run_date").isin(list(accepted))))
    return kept.select(
        "run_date",
        "pos",
        F.col("id").alias("coin_id"),
        normalize_symbol("symbol").alias("symbol"),
        "name",
        *[F.col(f"_{dst}").alias(dst) for _, dst in schemas.RAW_MEASURES],
        iso_utc_timestamp("last_updated").alias("collected_at"),
    )


def dedup_assets(raw: DataFrame) -> DataFrame:
    """Per run_date and asset id: first position, its name and ticker, and how many copies."""
    kept = kept_records(raw)
    first = F.struct("pos", "name", normalize_symbol("symbol").alias("symbol"))
    agg = kept.groupBy("run_date", F.col("id").alias("coin_id")).agg(
        F.min_by(first, F.col("pos")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "run_date",
        "coin_id",
        F.col("first.pos").alias("first_pos"),
        F.col("first.name").alias("name"),
        F.col("first.symbol").alias("symbol"),
        "copies",
    )
