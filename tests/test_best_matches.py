"""Searches for the best few on a stored index equal full rankings, and read less."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.index import TextIndex, grade_limits, posting_grade
from quarry.operators.results import sort_order, top_k
from quarry.operators.scoring import best_matches, relevance
from quarry.plans import search as srch
from quarry.session import work_dir
from quarry.sources.tables import COLLECTION_COLUMNS, COLLECTION_SCHEMA


@pytest.fixture(scope="module")
def stored(spark):
    """Made-up documents: two common words, one less common, one rare, and texts that many documents share."""
    draw = random.Random(8)
    texts = [" ".join(["pump"] * draw.choice([0, 1, 1, 2, 9]) + ["valve"] * draw.choice([0, 0, 1, 3]) + ["seal"] * (i % 40 == 0) + ["gasket"] * (i % 900 == 5)
                      + ["other"] * draw.choice([1, 5, 30, 200])) for i in range(3000)] + ["pump valve other"] * 500
    rows = [{c: None for c in COLLECTION_COLUMNS} | {"id": f"d{i:05}", "core": "shop", "subject": t} for i, t in enumerate(texts)]
    docs = spark.createDataFrame([tuple(r[c] for c in COLLECTION_COLUMNS) for r in rows], COLLECTION_SCHEMA)
    root = work_dir(spark, "index")
    TextIndex.from_documents(docs).write(root, derive_statistics=True, common=50)
    return docs, TextIndex.load(spark, root)


@pytest.mark.parametrize("text", ["pump", "pump valve", "pump seal", "gasket pump", "valve seal gasket pump other", "none pump", "none"])
@pytest.mark.parametrize("k", [1, 20, 700])
def test_the_best_are_the_same(stored, text, k):
    _, index = stored
    rows = lambda m: [(r["rank"], r.id, round(r.score, 9)) for r in top_k(m, sort_order(None), k).orderBy("rank").collect()]
    assert rows(best_matches(index, "shop", "subject", text, k)) == rows(relevance(index, "shop", "subject", text))


def test_few_postings_of_common_words_are_read(stored):
    _, index = stored
    for text in ("pump", "valve", "pump gasket"):
        every, some = relevance(index, "shop", "subject", text).count(), best_matches(index, "shop", "subject", text, 3).count()
        assert some < every / 2, text


def test_search_on_a_stored_index_equals_a_fresh_one(spark, stored):
    docs, index = stored
    fresh, kept = (srch.search(srch.Collection(docs, i), "shop", "pump seal", max_items=25).collect() for i in (TextIndex.from_documents(docs), index))
    assert [(r.id, round(r.score, 9)) for r in fresh] == [(r.id, round(r.score, 9)) for r in kept]


def test_grades_hold_their_postings(spark):
    rows = spark.range(1, 5000).select(F.col("id").alias("tf"), (F.col("id") * 7 % 4999 + 1).alias("dl")).withColumn("grade", posting_grade()).collect()
    for r in rows:
        (low_tf, high_tf), (low_dl, high_dl) = grade_limits(r.grade)
        assert low_tf <= r.tf <= high_tf and low_dl <= r.dl <= high_dl
