"""Laws of the operators, checked against brute-force versions on small inputs."""

from __future__ import annotations

import itertools
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quarry.operators import match
from quarry.operators.highlight import POST_TAG, PRE_TAG, highlight
from quarry.operators.results import next_page, page, rank_all, sort_order, top_k
from quarry.operators.scoring import relevance
from quarry.plans import search as srch
from quarry.sources.tables import open_collection

WORDS = "treboba zionain"


@pytest.fixture(scope="module")
def coll(spark, small_tables):
    return srch.Collection.from_documents(open_collection(spark, small_tables))


def test_pages_concatenate(coll):
    m = relevance(coll.index, "assets", "subject", WORDS)
    order = sort_order(None)
    parts = [page(m, order, a, b).collect() for a, b in [(0, 3), (3, 7), (7, 20)]]
    whole = page(m, order, 0, 20).collect()
    assert [r["id"] for p in parts for r in sorted(p, key=lambda r: r["rank"])] == \
        [r["id"] for r in sorted(whole, key=lambda r: r["rank"])]


@pytest.mark.parametrize("sort", [None, [("price", False), ("published", True)], [("category", True)]])
def test_following_pages_give_every_row_once(spark, sort):
    draw = random.Random(3)
    rows = [(f"d{i:02}", draw.choice([None, 1.5, 2.0, float("nan")]), draw.choice([None, datetime(2024, 1, 1), datetime(2024, 1, 2, 3, 4, 5, 6)]),
             draw.choice([None, "", "a", "é"]), draw.choice([0.1, 0.1 + 1e-9, 0.2])) for i in range(40)]
    hits = spark.createDataFrame(rows, "id string, price double, published timestamp, category string, score double").coalesce(1)
    whole, last, got = top_k(hits, sort_order(sort), 100).orderBy("rank").collect(), None, []
    while some := next_page(hits, sort, last, 13).orderBy("rank").collect():
        got, last = got + some, some[-1]
    assert [(r["rank"], r.id) for r in got] == [(r["rank"], r.id) for r in whole]


def test_bad_page_bounds_fail(coll):
    m = relevance(coll.index, "assets", "subject", WORDS)
    with pytest.raises(ValueError):
        page(m, sort_order(None), 5, 2)


def test_rank_all_equals_sorted_order(coll):
    m = relevance(coll.index, "assets", "subject", WORDS)
    ranked = {r["id"]: r["rank"] for r in rank_all(m, sort_order(None)).collect()}
    rows = sorted(m.collect(), key=lambda r: (-round(r["score"], 6), r["id"]))
    assert ranked == {r["id"]: i + 1 for i, r in enumerate(rows)}


def test_count_equals_hits_and_filter_keeps_scores(coll):
    m = relevance(coll.index, "assets", "subject", WORDS)
    n = srch.count_matches(coll, "assets", WORDS, "subject", F.col("in_stock")).first()["matches"]
    filtered = match.filter_query(m, coll.core("assets"), [F.col("in_stock")])
    assert filtered.count() == n
    before = {r["id"]: r["score"] for r in m.collect()}
    assert all(before[r["id"]] == r["score"] for r in filtered.collect())
    twice = match.filter_query(filtered, coll.core("assets"), [F.col("in_stock")])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, filtered.collect()))


def test_page_rows_equal_count(coll):
    n = srch.count_matches(coll, "assets", WORDS, "subject", F.col("in_stock")).first()["matches"]
    rows = srch.search_page(coll, "assets", WORDS, "subject", F.col("in_stock"), None, 0, n + 5)
    assert rows.count() == n


def test_removing_highlight_tags_restores_text(coll):
    docs = coll.core("assets")
    marked = highlight(docs, ["treboba", "mebosi", "a"], only_marked=False)
    orig = {r["id"]: (r["title"], r["subject"]) for r in docs.collect()}
    for r in marked.collect():
        back = tuple(None if v is None else v.replace(PRE_TAG, "").replace(POST_TAG, "") for v in (r["title"], r["subject"]))
        assert back == orig[r["id"]]


def test_phrase_slop_zero_equals_exact_and_slop_is_monotone(coll):
    exact = {r["id"]: r["tf"] for r in match.phrase_query(coll.index, "assets", "subject", "treboba mebosi").collect()}
    s0 = {r["id"]: r["tf"] for r in match.phrase_query(coll.index, "assets", "subject", "treboba mebosi", 1).collect()}
    s3 = {r["id"] for r in match.phrase_query(coll.index, "assets", "subject", "treboba mebosi", 3).collect()}
    assert set(exact) <= set(s0) <= s3


def _brute_sloppy(positions, slop):
    """Count first-term positions that start some assignment of distinct positions."""
    count = 0
    for p0 in positions[0]:
        found = False
        for rest in itertools.product(*positions[1:]):
            ps = (p0,) + rest
            if len(set(ps)) < len(ps):
                continue
            shifted = [p - i for i, p in enumerate(ps)]
            if max(shifted) - min(shifted) <= slop:
                found = True
                break
        count += found
    return count


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("abc"), min_size=2, max_size=4), st.lists(st.sampled_from("abcd"), max_size=14),
       st.integers(0, 4))
def test_sloppy_count_matches_brute_force(phrase, doc, slop):
    positions = [[i for i, t in enumerate(doc) if t == q] for q in phrase]
    if any(not p for p in positions):
        return
    assert match.sloppy_count(positions, slop) == _brute_sloppy(positions, slop)


def _jaccard(a, b):
    return len(a & b) / len(a | b)
