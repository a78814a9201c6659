"""Connected components of large graphs, by alternating star contractions.

Each half-round links a node's neighbours straight to the smallest of them. The graph becomes
a set of stars after a number of rounds that grows with the logarithm of its size. Nothing is
gathered in one place: both steps are a grouped minimum and a join. The centre of a large star has
very many edges, so the minimum of each node is written before edges are joined to it: the
planner then broadcasts a small table, and splits the edges of such a centre over several tasks
otherwise, which it can't do for a side that it still has to group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import written


def _starred(both: DataFrame, least: DataFrame) -> DataFrame:
    """One round over edges in both directions, given the smallest of each node and its neighbours."""
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
    return smaller.select("e.*").where("a > b").distinct()


def components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """`node` and `component`, its smallest connected node, for every node in `edges`.

    `edges` has two columns of comparable ids. Self-links, repeated and reversed edges and
    nulls are harmless; a node that only links to itself is left out.
    """
    a, b = (F.col(name) for name in edges.columns)
    now = written(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    for _ in range(max_rounds):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n")), "least")
        # Only stars are left once each edge is the only one to a smaller node and leads to a centre.
        ends, outer, central = least.agg(F.sum("n"), F.expr("count_if(m < a)"), F.expr("sum(if(m = a, n, 0))")).first()
        if not ends or ends == 2 * outer == 2 * central:
            return least.select(F.col("a").alias("node"), F.col("m").alias("component"))
        now = written(_starred(both, least.select("a", "m")), "stars")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
