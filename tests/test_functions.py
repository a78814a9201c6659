import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions import calendar_columns, date_key, fact_id, iso_utc_timestamp, json_number, normalize_symbol


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_json_number_accepts_json_notation_and_infinity(spark):
    vals = ["1", "-2.5", "+3", ".5", "1.2e-08", "1E5", "Infinity", "-Infinity", "0"]
    out = _one_col(spark, vals, json_number)
    assert out == [1.0, -2.5, 3.0, 0.5, 1.2e-08, 1e5, float("inf"), float("-inf"), 0.0]


def test_json_number_rejects_everything_else(spark):
    vals = ["NaN", "n/a", "-", "", "1,234.5", " 5", "5 ", "1 2", "1d", "0x1p3", "5\n", None, "null"]
    assert _one_col(spark, vals, json_number) == [None] * len(vals)


def test_normalize_symbol_strips_unicode_white_space_and_upper_cases(spark):
    vals = [" btc ", "\tbtc\n", "a b", " eth ", "x", None, "   "]
    assert _one_col(spark, vals, normalize_symbol) == ["BTC", "BTC", "A B", "ETH", "X", None, ""]


def test_normalize_symbol_is_idempotent(spark):
    vals = [" bTc ", "\tEth\n", "do ge"]
    once = _one_col(spark, vals, normalize_symbol)
    assert _one_col(spark, once, normalize_symbol) == once


def test_iso_timestamp_parses_zones_and_rejects_impossible_times(spark):
    vals = [
        "2025-01-15T23:30:00-02:00",
        "2025-01-15T10:59:00.123Z",
        "2025-01-15T10:59:00+00:00",
        "2025-02-30T10:00:00Z",
        "2025-01-15T24:00:00Z",
        "2025-01-15 10:59:00Z",
        "2025-01-15T10:59:00",
        "2025",
        None,
    ]
    out = _one_col(spark, vals, iso_utc_timestamp)
    assert out[0] == dt.datetime(2025, 1, 16, 1, 30)
    assert out[1] == dt.datetime(2025, 1, 15, 10, 59, 0, 123000)
    assert out[2] == dt.datetime(2025, 1, 15, 10, 59)
    assert out[3:] == [None] * 6


def test_date_key_uses_the_utc_date(spark):
    df = spark.createDataFrame([("2025-01-15T23:30:00-02:00",)], "v string")
    assert df.select(date_key(iso_utc_timestamp("v"))).first()[0] == 20250116


def test_calendar_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),)], "d date")
    rows = df.select(*calendar_columns(F.col("d"))).collect()
    assert (rows[0].year, rows[0].week, rows[0].day_name, rows[0].is_weekend) == (2024, 1, "Monday", False)
    assert (rows[1].year, rows[1].week, rows[1].day_name, rows[1].is_weekend) == (2021, 53, "Sunday", True)
    assert rows[0].month_name == "December" and rows[0].quarter == 4 and rows[0].date_key == 20241230


def test_fact_id_exceeds_32_bits(spark):
    df = spark.createDataFrame([(22, 20250115)], "c bigint, d bigint")
    assert df.select(fact_id("c", "d")).first()[0] == 2220250115
