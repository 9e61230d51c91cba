"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import saved


FEW = 10_000  # edges that one task settles sooner than a chain of shuffles


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the nodes of ``edges``.

    ``edges`` has ``a`` and ``b``. In each pass every node moves to its neighbour of lowest
    rank, if that is lower than its own, and the edges between moved nodes go on. Nodes with
    more neighbours rank lower, so a star shrinks to its centre in one pass; ties are drawn
    anew in every pass, which halves chains. Once at most ``FEW`` edges are left, passes need no shuffle.
    """
    left = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    count = first = left.count()
    held = lambda df, n: df.coalesce(1) if n <= FEW else df
    passes: list[DataFrame] = []
    while count or not passes:
        both = held(left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b"))), count)
        rank = F.struct((-F.count("*")).alias("degree"), F.xxhash64("a", F.lit(len(passes))).alias("draw"), F.col("a").alias("n"))
        ranks = both.groupBy("a").agg(rank.alias("rank"))
        lowest = held(both.join(ranks.select(F.col("a").alias("b"), "rank"), "b").select("a", "rank").unionByName(ranks), count)
        moves = saved(lowest.groupBy(F.col("a").alias("node")).agg(F.min("rank")["n"].alias("home")), "moves")
        to = lambda c: held(moves, count).select(F.col("node").alias(c), F.col("home").alias(f"{c}2"))
        left = saved(held(left, count).join(to("a"), "a").join(to("b"), "b").where("a2 <> b2")
                     .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "edges")
        passes.append(moves)
        count = left.count()
    homes = held(passes[0], first)
    for moves in passes[1:]:
        homes = (homes.join(held(moves, first).select(F.col("node").alias("home"), F.col("home").alias("next")), "home", "left")
                 .select("node", F.coalesce("next", "home").alias("home")))
    names = homes.groupBy("home").agg(F.min("node").alias("component"))
    return homes.join(names, "home").select("node", "component")
