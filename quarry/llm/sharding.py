"""Shards of nearly equal size, cut out of the records' order by a key.

A sample in which large records are likelier gives splitters that cut the order
into ranges of about equal work.  A key with more records than a range should
hold is split further, by a hash of its rows.  The ranges' exact sizes tell in
which of them a shard has to end; only these are sorted to find the place.  The
records themselves move once, when they are numbered in their shards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import pin

_FIRST, _LAST = -(1 << 63), (1 << 63) - 1

#: A place in the order of records: key, and hash of the row among equal keys.
Place = tuple[object, int]


@dataclass(frozen=True)
class Shards:
    """``bounds[i]`` is the first place of shard ``i + 1``; ``splitters`` cut the order into ranges for the tasks."""

    bounds: list[Place]
    splitters: list[Place]
    key_type: str


def _place(records: DataFrame, key: Column) -> list[Column]:
    hashed = [F.col(f"`{c}`") for c, kind in records.dtypes if not re.search("map<|variant", kind)]
    return [key.alias("key"), F.xxhash64(*hashed).alias("tie")]


def _passed(places: Sequence[Place], key_type: str) -> Column:
    """How many of the sorted ``places`` a row has reached, by binary search."""
    if not places:
        return F.lit(0)
    listed = F.from_json(F.lit(json.dumps([{"key": k, "tie": t} for k, t in places], default=str)), f"array<struct<key:{key_type},tie:bigint>>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(places).bit_length()))])
    own = F.struct("key", "tie")
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(listed, n + step - 1) <= own, n + step).otherwise(n))


def _splitters(light: DataFrame, total: int, count: int, ranges: int, sample: int) -> list[Place]:
    """Quantiles of about ``sample`` records, drawn by their size and number; few bytes in many records are work too."""
    weight = F.col("size") / F.lit(float(max(total, 1))) + F.lit(1.0 / max(count, 1))
    drawn = (light.withColumn("weight", weight).where(F.rand(7) * 2 < F.col("weight") * sample)
             .orderBy("key", "tie").select("key", "tie", "weight").collect())
    sums = list(accumulate(max(r.weight, 2 / sample) for r in drawn))  # a record drawn by chance stands for its like
    found, next_cut = [], 1
    for row, until in zip(drawn, sums):
        if until * ranges >= next_cut * sums[-1] and next_cut < ranges:
            found.append((row.key, row.tie))
            next_cut = int(until * ranges / sums[-1]) + 1
    return found


def plan_shards(records: DataFrame, shards: int, key: Column, size: Column, slack: float = 0.02,
                ranges_per_shard: int = 8, sample_per_range: int = 100) -> Shards:
    """Choose where each of ``shards`` shards ends in the order of ``key``.

    Records with equal keys stay together if that changes a shard by no more
    than the share ``slack`` of its size; else their group is divided.  A null
    key comes first, a null size counts as 0, and an empty table has no bounds.
    The driver gets about ``shards * ranges_per_shard * sample_per_range``
    sampled keys, whatever the number of records.
    """
    light = pin(records.select(*_place(records, key), F.coalesce(size, F.lit(0)).cast("long").alias("size")))
    key_type = dict(light.dtypes)["key"]
    count, total = light.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = shards * ranges_per_shard
    splitters = _splitters(light, total, count, ranges, ranges * sample_per_range)
    if not total:
        return Shards([], splitters, key_type)
    light = light.withColumn("range", _passed(splitters, key_type))
    sizes = dict(light.groupBy("range").agg(F.sum("size")).collect())  # one row for each range
    starts = dict(zip(sorted(sizes), accumulate((sizes[r] for r in sorted(sizes)), initial=0)))
    full = lambda place: place * shards // total  # shards that end at or before this byte
    cut = [(r, at) for r, at in starts.items() if full(at) < full(at + sizes[r])]
    base = F.create_map(*[F.lit(x) for pair in cut for x in pair])
    until = F.sum("size").over(Window.partitionBy("range").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0)) + base[F.col("range")]
    # At most one row for each shard holds a byte where one has to end.
    rows = (light.where(F.col("range").isin([r for r, _ in cut])).withColumn("until", until)
            .where(f"until * {shards} div {total} > (until - size) * {shards} div {total}").orderBy("key", "tie").collect())
    below = lambda a, b: F.struct(a.alias("key")) < F.struct(b.alias("key"))
    keys = list(dict.fromkeys(r.key for r in rows))
    of = lambda k: F.lit(k).cast(key_type)
    groups = light.agg(*[F.struct(F.sum(F.when(below(F.col("key"), of(k)), F.col("size")).otherwise(0)),
                                  F.sum(F.when(F.col("key").eqNullSafe(of(k)), F.col("size")).otherwise(0))) for k in keys]).first()
    extent = {k: (g[0], g[0] + g[1]) for k, g in zip(keys, groups)}
    bounds = []
    for row in rows:
        start, end = extent[row.key]
        for number in range(full(row.until - row.size) + 1, min(full(row.until), shards - 1) + 1):
            ideal = number * total / shards
            near = min((abs(ideal - start), _FIRST), (abs(end - ideal), _LAST))
            if near[0] > slack * total / shards:  # divide the group, before or after this record
                near = (0, row.tie if ideal - (row.until - row.size) < row.until - ideal else min(row.tie + 1, _LAST))
            bounds.append((row.key, near[1]))
    return Shards(bounds, splitters, key_type)


def shard_records(records: DataFrame, shards: int, key: Column, size: Column, **options) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the record's number in its shard (from 0, without gaps).

    ``records`` must read the same rows each time (a stored table).  Columns of
    these two names are replaced.  Rows equal in every column stay together.
    See :func:`plan_shards` for ``key``, ``size`` and the options.
    """
    plan = plan_shards(records, shards, key, size, **options)
    columns = [c for c in records.columns if c not in ("shard", "slot")]
    places = [_passed(plan.bounds, plan.key_type).alias("shard"), _passed(plan.splitters, plan.key_type).alias("range")]
    counts = records.select(*_place(records, key)).select(*places).groupBy("shard", "range").count()
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, and one more for each shard.
    bases = counts.select("shard", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    own = F.row_number().over(Window.partitionBy("shard", "range").orderBy("key", "tie")) - 1
    return (records.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("record"), *_place(records, key))
            .select("record", "key", "tie", *places).withColumn("own", own).join(F.broadcast(bases), ["shard", "range"])
            .select(*[F.col(f"record.`{c}`") for c in columns], "shard", (F.col("base") + F.col("own")).alias("slot")))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to a folder of its own, its records in order of their slots over files of similar size."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
