"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings it to its share of the corpus. A document's
number of copies is the Poisson distribution with that mean, inverted at a number that a hash of
the document gives. So each document is decided on its own, the same way on every run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import written

LARGEST_MEAN = 8.0  # of one draw; a higher rate is the sum of several draws
LONGEST_TABLE = 40  # P(count >= 40) at that mean is below 1e-14


def rates(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5) -> DataFrame:
    """Per source: its characters, its target share and its mean repetition `rate`.

    Without `weights`, the shares are the natural ones raised to the power 1 - `evenness` and
    scaled to one: 0 keeps the corpus as it is, 1 makes all sources equal. The corpus keeps
    its size. Sources missing from `weights` get no share. A null source counts as the empty one.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow(F.col("chars").cast("double"), F.lit(1 - evenness)))
    else:
        given = docs.sparkSession.createDataFrame([(k or "", float(v)) for k, v in weights.items()], "source string, weight double")
        wanted = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    wanted = written(wanted, "source-sizes")
    chars, weight = wanted.agg(F.coalesce(F.sum("chars"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    share = F.col("weight") / F.lit(max(weight, 1e-300))
    return wanted.select("source", "chars", share.alias("share"), (share * F.lit(chars) / F.col("chars")).alias("rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, evenness: float = 0.5, seed: int = 11) -> DataFrame:
    """The documents, each as often as drawn for it, in a random order over all files.

    The columns stay as they are. Rows that repeat an id and a text draw the same number.
    An empty table gives an empty table.
    """
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1))
    mean = F.col("_mean")
    chances = F.array(*(F.exp(-mean) * F.pow(mean, F.lit(k)) / float(math.factorial(k)) for k in range(LONGEST_TABLE)))
    table = rates(docs, weights, evenness).select(F.col("source").alias("_source"), draws.cast("int").alias("_draws"), (F.col("rate") / draws).alias("_mean"))
    table = table.withColumn("_chances", chances)
    below = F.expr(f"transform(sequence(1, {LONGEST_TABLE}), k -> aggregate(slice(_chances, 1, k), 0D, (a, x) -> a + x))")
    table = written(table.select("_source", "_draws", below.alias("_below")), "repetition")
    identity = F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed))
    copies = F.expr("aggregate(sequence(1, _draws), 0, (n, d) -> n + size(filter(_below, p -> (xxhash64(_identity, d) & 9007199254740991) / 9007199254740992D >= p)))")
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce("source", F.lit("")).alias("_source"), identity.alias("_identity"))  # whole, so that no name can clash
    drawn = rows.join(table, "_source").withColumn("_copies", copies)
    copied = drawn.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    placed = copied.withColumn("_place", F.xxhash64("_identity", "_copy", F.lit(seed + 1)))
    return placed.repartition("_place").sortWithinPartitions("_place").select("_row.*")
