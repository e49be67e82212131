"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import pin


def word_count(text: str = "text") -> Column:
    """The number of maximal runs of characters other than ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def water_fill(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    The targets share the sum of all sizes in proportion to the weights, but
    none exceeds ``max_epochs`` times its source's size; what is cut off goes
    to the others by weight, until none is above.  That is one water level for
    all sources below their limit.  In order of limit per weight, each source
    has the level that it and the later ones would get if all earlier ones were
    full.  It rises while sources get full and falls afterwards: the highest counts.
    """
    limit = F.col("source_size") * F.lit(max_epochs)
    rising = Window.orderBy(limit / F.col("weight"), "source_order")  # one row for each source
    earlier, rest = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum("weight").over(rest)
    return (sources.withColumn("_limit", limit.cast("double")).withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least("_limit", F.col("_level") * F.col("weight")))
            .drop("_limit", "_level"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 7, size: Column | None = None) -> DataFrame:
    """How often each document enters a mix in which sources have target weights.

    ``docs`` needs ``doc_id, text, source``.  Sources in code-point order, null
    last, take the ``weights`` in turn.  A source repeats each document as
    often as its target holds it whole; the fraction that remains comes from
    documents in a seeded random order, up to the one at which the sum is
    nearest to the target.  A text without words (or null) has size 0.

    Returns ``doc_id, size, source_size, target, repeats, taken`` for each row;
    ``taken`` is ``size * repeats``.  The same rows and seed give the same mix.
    Documents in random order are summed in buckets first, so that only the
    bucket at the border is ordered one by one, however large a source is.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    source = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    rows = pin(docs.select("doc_id", source.alias("_source"), (word_count() if size is None else size).alias("size"), order.alias("_order"))
               .withColumn("_bucket", F.shiftrightunsigned("_order", 52)))
    buckets = rows.groupBy("_source", "_bucket").agg(F.sum("size").alias("_sum"))
    turn = F.row_number().over(Window.orderBy("_source"))
    choice = F.array(*[F.lit(float(x)) for x in weights])
    sources = (buckets.groupBy("_source").agg(F.sum("_sum").alias("source_size")).withColumn("source_order", turn)
               .withColumn("weight", F.get(choice, F.pmod(F.col("source_order") - 1, F.lit(len(weights))))))
    filled = water_fill(sources, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    filled = filled.withColumn("_whole", whole.cast("long")).withColumn("_part", F.col("target") - F.col("_whole") * F.col("source_size"))

    in_source = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    border = (F.col("_before") < F.col("_part")) & (F.col("_before") + F.col("_sum") > F.col("_part"))
    starts = (buckets.withColumn("_before", F.coalesce(F.sum("_sum").over(in_source), F.lit(0)))
              .join(filled, "_source").withColumn("_border", border))
    placed = rows.join(starts, ["_source", "_bucket"])
    one_by_one = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.where("_border").withColumn("_at", F.col("_before") + F.coalesce(F.sum("size").over(one_by_one), F.lit(0)))
    # Half a document beyond the border is nearer to the target than none of it.
    inside = inside.withColumn("_extra", F.col("_at") + F.col("size") / 2 <= F.col("_part")).drop("_at")
    outside = placed.where(~F.col("_border")).withColumn("_extra", F.col("_before") + F.col("_sum") <= F.col("_part"))
    repeats = F.least(F.col("_whole") + F.col("_extra").cast("long"), F.lit(max_epochs).cast("long"))
    return (inside.unionByName(outside).withColumn("repeats", repeats)
            .select("doc_id", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")))
