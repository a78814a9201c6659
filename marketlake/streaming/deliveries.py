"""A stream of page deliveries whose transport keeps no order: which of them took their slot?

A slot is one page of a run date's snapshot. Which landing holds it is kept as state per slot, so
the outcome of a delivery doesn't depend on the micro-batch it came in. Each micro-batch writes
its counts under its own number; a replayed one replaces them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions import iso_utc_timestamp

OUTCOMES = ["landed", "replaced", "repeated", "ignored"]
COUNTS = ", ".join(f"{name} bigint" for name in ["deliveries", *OUTCOMES])
DELIVERIES = "delivery_id bigint, page_id bigint, file_name string, delivered_at timestamp"


def slot_outcomes(slot: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count one slot's new deliveries by outcome, in their order, and remember the landing that holds it.

    Of two landings the later has the later `collected_at`, ties going to the larger page id.
    """
    holder = tuple(state.get) if state.exists else None
    counts = dict.fromkeys(OUTCOMES, 0)
    new = pd.concat(batches).sort_values(["delivered_at", "delivery_id"])
    for landing in zip(new["collected"].tolist(), new["page_id"].tolist()):
        if holder is None:
            outcome = "landed"
        elif landing[1] == holder[1]:
            outcome = "repeated"
        else:
            outcome = "replaced" if landing > holder else "ignored"
        counts[outcome] += 1
        if outcome in ("landed", "replaced"):
            holder = landing
    state.update(holder)
    yield pd.DataFrame([{"run_date": slot[0], "deliveries": len(new), **counts}])


def run_delivery_counts(spark: SparkSession, deliveries: DataFrame, pages: DataFrame, root: str) -> None:
    """Consume every delivery not yet consumed, then stop; counts and checkpoint live below ``root``.

    ``deliveries`` is a stream. Deliveries of a page that ``pages`` lacks are left out.
    """
    collected = F.coalesce(F.unix_micros(iso_utc_timestamp("collected_at")), F.lit(-(1 << 62)))
    slots = pages.select("page_id", "run_date", F.coalesce("page_offset", F.lit(0)).cast("bigint").alias("page_offset"), collected.alias("collected"))
    counted = (
        deliveries.join(slots, "page_id")
        .groupBy("run_date", "page_offset")
        .applyInPandasWithState(slot_outcomes, f"run_date date, {COUNTS}", "collected bigint, page_id bigint", "update", GroupStateTimeout.NoTimeout)
    )

    def add(batch: DataFrame, number: int) -> None:
        sums = batch.groupBy("run_date").agg(*(F.sum(name).alias(name) for name in ["deliveries", *OUTCOMES]))
        sums.write.mode("overwrite").parquet(f"{root}/counts/batch={number}")

    query = (
        counted.writeStream.outputMode("update")
        .foreachBatch(add)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, all deliveries consumed so far by outcome."""
    counts = spark.read.schema(f"run_date date, {COUNTS}").parquet(f"{root}/counts")
    return counts.groupBy("run_date").agg(*(F.sum(name).alias(name) for name in ["deliveries", *OUTCOMES]))
