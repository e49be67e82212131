"""Hard negatives against scoring every pair, on made-up vectors with ties, nulls, repeated rows and uneven lengths."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.hard_negatives import best_in_windows, hard_negatives


def _brute(rows, is_anchor, positives=5, negatives=10, low=30, high=90, scale=256):
    sound = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor in sorted({r[0] for r in sound if is_anchor(r[0])}):
        _, label, vector = min((r for r in sound if r[0] == anchor), key=lambda r: r[1:])
        ranked = sorted((-score(vector, v), i, other) for i, other, v in sound if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in ranked if other != label and low * -p <= 100 * -s <= high * -p][:negatives]
            found += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fits, 1)]
    return sorted(found)


def _rows(seed: int, count: int, wide: int):
    draw = random.Random(seed)
    near = lambda c: [math.sin(c * 7 + d) / 4 + draw.gauss(0, 0.08) for d in range(wide)]
    rows = [(i, i % 4, near(i % 5)) for i in range(count)]
    rows += [(count + i, i % 4, rows[7][2]) for i in range(60)]  # one vector many times
    rows += [(None, 1, near(1)), (5001, None, near(1)), (5002, 1, None), (5003, 1, [None] * wide), (5004, 1, [float("nan")] * wide),
             (5005, 1, [float("inf")] * wide), (5006, 2, near(2)[:3]), (5007, 2, []), (5010, 2, near(2)[:5])]
    return rows


@pytest.mark.parametrize("seed, wide", [(1, 24), (2, 9), (3, 1)])
def test_equals_scoring_every_pair(spark, seed, wide):
    rows = _rows(seed, 400, wide)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, window string").repartition(3)
    stored = [(r.vec_id, r.label, r.embedding) for r in table.collect()]  # as rounded to float
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == _brute(stored, lambda i: i % 10 == 0)
    assert len(found) > 100


def test_several_blocks_of_anchors_give_the_same(spark):
    rows = spark.createDataFrame([(i, l, [float(math.floor(256 * x)) for x in v]) for i, l, v in _rows(4, 200, 8)[:200]], "id long, label long, vector array<double>")
    anchors = rows.where("id % 5 = 0").withColumn("windows", F.array(F.lit(-1e9), F.lit(0.0), F.lit(50.0), F.lit(1e9)))
    one, many = (sorted(map(tuple, best_in_windows(rows, anchors, 3, False, size).collect())) for size in (4096, 7))
    assert one == many and len(one) > 200


def test_repeated_rows_and_empty_tables(spark):
    kind = "vec_id long, label int, embedding array<double>"
    twice = [(0, 0, [1.0]), (0, 0, [1.0]), (1, 0, [1.0]), (1, 0, [1.0]), (2, 1, [0.5])]
    found = hard_negatives(spark.createDataFrame(twice, kind), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in found] == [(1, 1, 2), (1, 1, 2)]  # a repeated positive has its negatives each time
    assert hard_negatives(spark.createDataFrame([], kind), F.col("vec_id") == 0).collect() == []
