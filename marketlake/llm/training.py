"""Bounded, reproducible samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of `folds` parts, dealt by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def agreed_labels(labels: DataFrame, column: str) -> DataFrame:
    """One label per document id; ids without a label, or with two that differ, are left out."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(column).alias("label"), F.max(column).alias("_other"))
        .where("label = _other")
        .select("doc_id", "label")
    )


def sampled(rows: DataFrame, max_rows: int, by: str | None = None, key: str = "doc_id") -> DataFrame:
    """About `max_rows` rows (of each value of `by`), chosen by a hash of `key`.

    The share is computed from counts, so every task filters its own rows and no row is
    ranked or moved. The same rows are chosen on every run. More than 10,000 values of `by`
    are an error.
    """
    place = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 40)) / float(1 << 40)
    counts = rows.groupBy(*([by] if by else [])).count().limit(10_001).collect()
    if len(counts) > 10_000:
        raise ValueError(f"{by} has more than 10,000 values to sample by")
    shares = {row[0] if by else None: min(1.0, max_rows / max(row["count"], 1)) for row in counts}
    if not by:
        return rows.where(place < shares.get(None, 1.0))
    kept = F.lit(False)
    for value, share in shares.items():
        if value is not None:
            kept = kept | ((F.col(by) == F.lit(value)) & (place < share))
    return rows.where(kept)
