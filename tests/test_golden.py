import datetime as dt
import uuid

import pytest

from feed_fixture import GOLDEN, MAPPING, feed_frames
from marketlake.plans import pipeline
from marketlake.sources import feed as feed_src


def test_requested_range_with_a_missing_day_is_refused_before_writing(spark, scratch):
    import os

    pages, records = feed_frames(spark, GOLDEN)
    root = f"{scratch}/range-{uuid.uuid4().hex[:8]}"
    with pytest.raises(FileNotFoundError, match="2025-01-17"):
        pipeline.run_silver_range(
            spark, pages, records, dt.date(2025, 1, 15), dt.date(2025, 1, 17), f"{root}/silver", f"{root}/q"
        )
    assert not os.path.exists(f"{root}/silver")
    run = pipeline.run_silver_range(
        spark, pages, records, dt.date(2025, 1, 15), dt.date(2025, 1, 16), f"{root}/silver", f"{root}/q"
    )
    assert run.accepted == [dt.date(2025, 1, 15), dt.date(2025, 1, 16)]


def test_key_drift_flags_assets_whose_positional_keys_move(spark):
    from marketlake.operators import gold as gold_ops
    from marketlake.operators import silver as silver_ops
    from marketlake.operators import warehouse as wh_ops

    pages, records = feed_frames(spark, GOLDEN)
    counted = feed_src.counted_pages(pages)
    raw = feed_src.unnest_records(counted, records)
    report = silver_ops.batch_report(counted, raw)
    accepted = [r.run_date for r in report.where("accepted").collect()]
    silver = silver_ops.silver_rows(raw, accepted)
    mapping = spark.createDataFrame(MAPPING, "coin_id string, category_key bigint, platform_key bigint")
    dim = gold_ops.dim_crypto(silver, mapping)
    empty = spark.createDataFrame([], "crypto_key bigint, coin_id string, name string, symbol string, category_key bigint, platform_key bigint")
    merged = wh_ops.merge_dim_crypto(dim, empty)
    got = {r.coin_id: (r.days, r.batch_keys, r.first_batch_key, r.warehouse_key, r.drifted) for r in wh_ops.key_drift(dim, merged).collect()}
    assert got == {
        "bitcoin": (2, 1, 1, 1, False),
        "ethereum": (2, 2, 2, 2, True),
        "tether": (2, 2, 3, 3, True),
        "stalecoin": (2, 2, 4, 4, True),
        "dogecoin": (1, 1, 4, 5, True),
    }
