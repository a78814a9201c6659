"""The landing zone: provider pages and the records inside them.

``market_pages`` holds one row per landed page envelope and ``market_records`` one row per
record in a page's ``data`` array. A retried run lands the same page slot again; only the
latest landing of each slot counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import iso_utc_timestamp


@dataclass(frozen=True)
class Feed:
    """The two landing-zone tables."""

    pages: DataFrame
    records: DataFrame


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table from a folder of tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, tables_dir: str) -> Feed:
    pages = read_table(spark, tables_dir, "market_pages").select(*schemas.columns(schemas.FEED_PAGES))
    records = read_table(spark, tables_dir, "market_records").select(*schemas.columns(schemas.FEED_RECORDS))
    return Feed(pages, records)


def in_range(df: DataFrame, start: dt.date | str | None, end: dt.date | str | None, col: str = "run_date") -> DataFrame:
    """Keep rows whose date column lies in [start, end]; an open end keeps everything on that side.

    A plain column comparison, so it reaches the Parquet scan as a pushed filter.
    """
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("date"))
    return df


def counted_pages(pages: DataFrame) -> DataFrame:
    """The landing that counts for each (run_date, page_offset) slot.

    A null offset reads as 0. The latest ``collected_at`` instant wins and ties go to the
    larger page_id. One aggregation with partial (map-side) reduction; the winning page is
    carried whole with ``max_by``, so the table is scanned once.
    """
    p = pages.withColumn("page_offset", F.coalesce(F.col("page_offset"), F.lit(0)).cast("long"))
    cols = [c for c in p.columns if c not in ("run_date", "page_offset")]
    best = p.groupBy("run_date", "page_offset").agg(
        F.max_by(
            F.struct(*cols), F.struct(iso_utc_timestamp("collected_at").alias("ts"), F.col("page_id"))
        ).alias("page")
    )
    return best.select("run_date", "page_offset", *[F.col(f"page.{c}").alias(c) for c in cols])


def unnest_records(pages: DataFrame, records: DataFrame) -> DataFrame:
    """One row per record of a counted page, positioned in its day's snapshot.

    ``pos = page_offset + idx``. The values stay raw text. The join is on page_id: both
    sides are partitioned by it, and AQE turns it into a broadcast when the counted
    pages turn out small.
    """
    keep = pages.select("page_id", "run_date", "page_offset")
    joined = records.join(keep, "page_id")
    return joined.select(
        "run_date",
        (F.col("page_offset") + F.col("idx")).cast("long").alias("pos"),
        "page_id",
        *schemas.REQUIRED_KEYS,
        "absent_keys",
    )


def bronze_records(feed: Feed, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """Counted pages and their records for a run-date range (default all)."""
    pages = counted_pages(in_range(feed.pages, start, end))
    return pages, unnest_records(pages, feed.records)
