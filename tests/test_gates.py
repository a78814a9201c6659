import pytest
from pyspark.sql import functions as F

from feed_fixture import GOLDEN, feed_frames
from marketlake.operators import silver as silver_ops
from marketlake.sources import feed as feed_src

DAY = [r for r in GOLDEN if r[0] == "2025-01-16"]


def _outcome(spark, rows, absent=None):
    pages, records = feed_frames(spark, rows, absent)
    counted = feed_src.counted_pages(pages)
    report = silver_ops.batch_report(counted, feed_src.unnest_records(counted, records))
    r = report.first()
    return r.failed_rule, r


def _with(row, **changes):
    idx = {"id": 1, "symbol": 2, "name": 3, "price": 4, "cap": 5, "rank": 6, "high": 8, "ts": 12}
    out = list(row)
    for k, v in changes.items():
        out[idx[k]] = v
    return tuple(out)


def test_clean_day_is_accepted(spark):
    assert _outcome(spark, DAY)[0] is None


@pytest.mark.parametrize(
    "change, rule",
    [
        ({"price": "0"}, "price_not_positive"),
        ({"price": "-Infinity"}, "price_not_positive"),
        ({"cap": "-1"}, "market_cap_negative"),
        ({"rank": None}, "rank_missing"),
        ({"ts": "2025-01-16T10:59:00"}, "bad_timestamp"),
        ({"ts": "2025-02-30T10:59:00Z"}, "bad_timestamp"),
        ({"ts": None}, "null_text"),
        ({"name": None}, "null_text"),
        ({"symbol": None}, "null_text"),
    ],
)
def test_each_rule_rejects(spark, change, rule):
    rows = [_with(DAY[0], **change)] + DAY[1:]
    assert _outcome(spark, rows)[0] == rule


def test_duplicate_id_rejects_rather_than_dedupes(spark):
    rows = DAY + [DAY[0]]
    assert _outcome(spark, rows)[0] == "duplicate_coin_id"


def test_every_price_unparsable_is_empty(spark):
    rows = [_with(r, price="n/a") for r in DAY]
    failed, r = _outcome(spark, rows)
    assert failed == "empty" and r.rows_dropped == len(DAY)


def test_key_absent_everywhere_is_missing_columns(spark):
    absent = {("2025-01-16", i): ["total_volume"] for i in range(len(DAY))}
    failed, r = _outcome(spark, DAY, absent)
    assert failed == "missing_columns" and r.missing == ["total_volume"]


def test_key_absent_in_some_records_is_fine(spark):
    failed, r = _outcome(spark, DAY, {("2025-01-16", 0): ["total_volume"]})
    assert failed is None and r.missing == []


def test_zero_cap_and_infinite_price_are_accepted(spark):
    rows = [_with(DAY[0], cap="0", price="Infinity", high=None)] + DAY[1:]
    assert _outcome(spark, rows)[0] is None


def test_latest_landing_of_a_slot_counts(spark):
    pages, records = feed_frames(spark, DAY)
    late = pages.withColumn("page_id", pages.page_id + 100).withColumn(
        "collected_at", F.concat(pages.collected_at.substr(1, 10), F.lit("T12:00:00Z"))
    )
    counted = feed_src.counted_pages(pages.unionByName(late))
    assert [r.page_id for r in counted.collect()] == [101]


def test_fault_in_a_superseded_landing_does_not_count(spark):
    # The first landing of the day carries a zero price; a later landing of the same slot is clean.
    faulty = [_with(DAY[0], price="0")] + DAY[1:]
    pages, records = feed_frames(spark, faulty)
    clean_pages, clean_records = feed_frames(spark, DAY)
    later = clean_pages.withColumn("page_id", clean_pages.page_id + 50).withColumn(
        "collected_at", F.concat(clean_pages.collected_at.substr(1, 10), F.lit("T15:00:00.000000+00:00"))
    )
    later_records = clean_records.withColumn("page_id", clean_records.page_id + 50)
    counted = feed_src.counted_pages(pages.unionByName(later))
    report = silver_ops.batch_report(counted, feed_src.unnest_records(counted, records.unionByName(later_records)))
    r = report.first()
    assert r.accepted and r.failed_rule is None and r.rows_kept == len(DAY)
