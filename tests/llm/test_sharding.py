"""Sharding against the laws it states, on made-up records with a hot text, ties, nulls and repeated rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.sharding import plan_shards, shard_records, write_shards


@pytest.fixture(scope="module")
def size(spark):
    return F.octet_length(F.coalesce("text", F.lit(""))) + 8


def _records(spark, copies: int):
    draw = random.Random(5)
    texts = [None, "", "a", *("word " * draw.randint(1, 60) + str(i) for i in range(1500)), *["one text with many copies"] * copies]
    draw.shuffle(texts)
    return spark.createDataFrame([(i, t, "x", i % 3) for i, t in enumerate(texts)], "doc_id long, text string, shard string, key int").repartition(5)


@pytest.mark.parametrize("copies", [0, 40, 6000])
def test_shards_are_even_gapless_and_keep_copies_together(spark, size, copies):
    records = _records(spark, copies)
    rows = shard_records(records, 7, F.xxhash64("text"), size).withColumn("size", size).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(rows)))
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(7)}
    share = sum(r["size"] for r in rows) / 7
    for found in by_shard.values():
        assert abs(sum(r["size"] for r in found) - share) <= 0.04 * share + 400  # both ends, and a longest text
        assert sorted(r.slot for r in found) == list(range(len(found)))
    divided = {t for t in {r.text for r in rows} if len({r.shard for r in rows if r.text == t}) > 1}
    assert divided == ({"one text with many copies"} if copies == 6000 else set())


def test_order_of_the_key_runs_through_the_shards(spark):
    records = spark.createDataFrame([(None if i % 50 == 0 else f"k{i % 97:02}", i) for i in range(3000)], "name string, n int")
    rows = shard_records(records, 5, F.col("name"), F.lit(1)).collect()
    order = [r.name or "" for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert order == sorted(order) and len({r.shard for r in rows}) == 5


def test_empty_tables_and_rows_without_size(spark, size):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shard_records(empty, 3, F.col("doc_id"), size).collect() == []
    rows = shard_records(spark.range(10), 3, F.col("id"), F.lit(None).cast("long")).collect()
    assert {r.shard for r in rows} == {0} and sorted(r.slot for r in rows) == list(range(10))


def test_one_huge_record_leaves_shards_empty_and_repeated_rows_stay(spark):
    records = spark.createDataFrame([(1, 10), (2, 100_000), (3, 10), (3, 10)], "id int, n int")
    plan = plan_shards(records, 4, F.col("id"), F.col("n"))
    assert len(plan.bounds) == 3
    rows = shard_records(records, 4, F.col("id"), F.col("n")).collect()
    assert sorted(r.id for r in rows) == [1, 2, 3, 3]


def test_written_shards_hold_their_records(spark, tmp_path):
    sharded = shard_records(spark.range(1000), 4, F.col("id"), F.lit(3))
    write_shards(sharded, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards/shard=2").orderBy("slot").select("id").collect() == sharded.where("shard = 2").orderBy("slot").select("id").collect()
