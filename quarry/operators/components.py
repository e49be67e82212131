"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import pin


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every linked node; the label is the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; rows with a
    null on either side are ignored.  Each round points the larger neighbours
    of every node at its smallest neighbour, then does the same for the
    smaller ones, until no link changes.  The number of rounds grows with the
    logarithm of the longest chain.  Every round is written to the checkpoint
    folder, so a lost executor never replays earlier rounds.
    """
    pairs = pin(links.where(F.col("a") != F.col("b"))
                .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        raised = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        parents = raised.groupBy("u").agg(F.min("v").alias("m"))
        moved = (raised.join(parents, "u").where(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs = pin(moved.unionByName(parents.select("u", F.col("m").alias("v"))).distinct())
        after = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if after == before:
            break
        before = after
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()))
