"""Declared schemas for every layer. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 provider keys every batch must carry, in the order the gate reports them.
REQUIRED_KEYS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "last_updated",
]

# Raw measures parsed to doubles, with their Silver names.
RAW_MEASURES = [
    ("current_price", "current_price"),
    ("market_cap", "market_cap"),
    ("market_cap_rank", "market_cap_rank"),
    ("total_volume", "total_volume"),
    ("high_24h", "high_24h"),
    ("low_24h", "low_24h"),
    ("price_change_24h", "price_change_24h"),
    ("price_change_percentage_24h", "price_change_pct_24h"),
]

FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("collected_at", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("record_count", T.LongType()),
    ]
)

FEED_RECORDS = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("idx", T.IntegerType())]
    + [T.StructField(k, T.StringType()) for k in REQUIRED_KEYS]
    + [T.StructField("absent_keys", T.ArrayType(T.StringType())), T.StructField("extra", T.StringType())]
)

# One raw record per row, positioned in its day's snapshot.
RAW_RECORD = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("pos", T.LongType()),
        T.StructField("page_id", T.LongType()),
    ]
    + [T.StructField(k, T.StringType()) for k in REQUIRED_KEYS]
    + [T.StructField("absent_keys", T.ArrayType(T.StringType()))]
)

# Bronze envelope as written to JSON: one per landed page.
BRONZE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("collected_at", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType(), True))),
    ]
)
BRONZE_COLUMNS = ["run_date", "page_offset", "collected_at", "source", "vs_currency", "count", "data"]

SILVER = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("pos", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("market_cap_rank", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("high_24h", T.DoubleType()),
        T.StructField("low_24h", T.DoubleType()),
        T.StructField("price_change_24h", T.DoubleType()),
        T.StructField("price_change_pct_24h", T.DoubleType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

DIM_CATEGORY = T.StructType(
    [
        T.StructField("category_key", T.LongType(), False),
        T.StructField("category_name", T.StringType(), False),
        T.StructField("category_desc", T.StringType(), True),
    ]
)
DIM_PLATFORM = T.StructType(
    [
        T.StructField("platform_key", T.LongType(), False),
        T.StructField("platform_name", T.StringType(), False),
        T.StructField("blockchain", T.StringType(), False),
    ]
)
DIM_CRYPTO = T.StructType(
    [
        T.StructField("crypto_key", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("category_key", T.LongType(), False),
        T.StructField("platform_key", T.LongType(), False),
    ]
)
DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.LongType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("quarter", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("month_name", T.StringType(), False),
        T.StructField("week", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
        T.StructField("day_name", T.StringType(), False),
        T.StructField("is_weekend", T.BooleanType(), False),
    ]
)
FACT_MEASURES = [
    "current_price",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_pct_24h",
    "total_volume",
    "market_cap",
]
FACT = T.StructType(
    [
        T.StructField("fact_id", T.LongType(), False),
        T.StructField("crypto_key", T.LongType(), False),
        T.StructField("date_key", T.LongType(), False),
        T.StructField("category_key", T.LongType(), False),
        T.StructField("platform_key", T.LongType(), False),
    ]
    + [T.StructField(m, T.DoubleType(), False) for m in FACT_MEASURES]
    + [T.StructField("market_cap_rank", T.LongType(), False)]
)
FACT_COLUMNS = [f.name for f in FACT.fields]

# Warehouse tables in creation order, with their declared columns.
WAREHOUSE_TABLES = {
    "dim_category": DIM_CATEGORY,
    "dim_platform": DIM_PLATFORM,
    "dim_crypto": DIM_CRYPTO,
    "dim_date": DIM_DATE,
    "fact_crypto_prices": FACT,
}

# Gold tables are the warehouse shapes plus the batch's run_date partition column.
GOLD_TABLES = list(WAREHOUSE_TABLES)


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
