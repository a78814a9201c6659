"""Small hand-made feed tables for tests: pages and records as the landing zone holds them.

All asset ids, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from marketlake import schemas

KEYS = schemas.REQUIRED_KEYS

# Two days of five records each: (run_date, id, symbol, name, price, cap, rank, volume, high, low, change, pct, last_updated)
GOLDEN = [
    ("2025-01-15", "bitcoin", " btc ", "Bitcoin", "100", "2000", "1", "50", "110", "90", "5", "5.25", "2025-01-15T10:59:00.000Z"),
    ("2025-01-15", "ethereum", "eth", "Ethereum", "10.5", "1000", "2", "30", "11", "10", "-0.5", "-4.5", "2025-01-15T10:58:00.000Z"),
    ("2025-01-15", "broken", "brk", "Broken", "n/a", "900", "3", "1", "1", "1", "0", "0", "2025-01-15T10:58:00.000Z"),
    ("2025-01-15", "tether", "usdt", "Tether", "1", "800", "4", None, None, None, None, None, "2025-01-15T10:57:00.000Z"),
    ("2025-01-15", "stalecoin", "stl", "Stale", "2", "100", "5", "1", "3", "1.5", "0", "0", "2025-01-12T09:00:00.000Z"),
    ("2025-01-16", "bitcoin", "btc", "Bitcoin", "104", "2080", "1", "60", "106", "98", "4", "4", "2025-01-16T10:59:00.000Z"),
    ("2025-01-16", "tether", "usdt", "Tether", "1", "900", "2", "20", "1", "1", "0", "0", "2025-01-16T10:59:00.000Z"),
    ("2025-01-16", "ethereum", "eth", "Ethereum", "8", "760", "3", "35", "11", "7.5", "-2.5", "-23.75", "2025-01-16T10:59:00.000Z"),
    ("2025-01-16", "dogecoin", "doge", "Dogecoin", "0.25", "200", "4", "5", "0.5", "0.25", "0", "0", "2025-01-16T10:59:00.000Z"),
    ("2025-01-16", "stalecoin", "stl", "Stale", "2.5", "125", "5", "1", "3", "2", "0.5", "25", "2025-01-15T23:59:00.000Z"),
]

MAPPING = [("bitcoin", 1, 1), ("ethereum", 1, 2), ("tether", 4, 2), ("dogecoin", 7, 9)]


def feed_frames(spark, rows, absent=None, page_size=100):
    """Pages and records for rows of (run_date, *12 values); one page per day unless page_size is smaller."""
    absent = absent or {}
    pages, records = [], []
    by_day: dict[str, list] = {}
    for row in rows:
        by_day.setdefault(row[0], []).append(row[1:])
    page_id = 1
    for day, recs in sorted(by_day.items()):
        d = dt.date.fromisoformat(day)
        for start in range(0, len(recs), page_size):
            chunk = recs[start : start + page_size]
            pages.append(
                (page_id, d, f"{day}T11:00:00.000000Z", dt.datetime.fromisoformat(f"{day}T11:00:05"), "test/markets", "usd",
                 start // page_size + 1, start, len(chunk))
            )
            for i, rec in enumerate(chunk):
                gone = absent.get((day, start + i), [])
                values = [None if k in gone else v for k, v in zip(KEYS, rec)]
                records.append((page_id, i, *values, gone, "{}"))
            page_id += 1
    return (
        spark.createDataFrame(pages, schemas.FEED_PAGES),
        spark.createDataFrame(records, schemas.FEED_RECORDS),
    )
