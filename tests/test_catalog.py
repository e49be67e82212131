"""Hand-checked answers on the five-document catalog."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from catalog import catalog
from quarry.operators import facets, match, schema
from quarry.operators.highlight import PRE_TAG, POST_TAG, highlight
from quarry.operators.results import page, sort_order, top_k
from quarry.operators.scoring import add_scores, relevance, scale
from quarry.plans import search as srch


@pytest.fixture(scope="module")
def coll(spark):
    return srch.Collection.from_documents(catalog(spark))


def ids(df, order=None):
    rows = df.collect()
    if order:
        rows = sorted(rows, key=lambda r: r[order])
        return [r["id"] for r in rows]
    return sorted(r["id"] for r in rows)


def test_term_in_title(coll):
    assert ids(match.term_query(coll.index, coll.docs, "shop", "title", "superman")) == ["a"]


def test_weighted_fields_union(coll):
    m = add_scores([scale(relevance(coll.index, "shop", "title", "superman"), 2.0),
                    relevance(coll.index, "shop", "subject", "superman")])
    assert ids(m) == ["a", "b"]


def test_count_of_city_in_subject(coll):
    assert srch.count_matches(coll, "shop", "city", "subject").first()["matches"] == 3


def test_relevance_order_with_tie(coll):
    ranked = top_k(relevance(coll.index, "shop", "subject", "city"), sort_order(None), 10)
    assert ids(ranked, "rank") == ["d", "a", "b"]


def test_sort_and_page(coll):
    hits = coll.docs.select("id", "price", F.lit(1.0).alias("score"))
    order = sort_order([("price", False)])
    assert ids(top_k(hits, order, 10), "rank") == ["b", "a", "d", "e", "c"]
    assert ids(page(hits, order, 1, 3), "rank") == ["a", "d"]


def test_pre_filter_versus_post_filter(coll):
    hits = coll.docs.select("id", "price", "category", F.lit(1.0).alias("score"))
    order = sort_order([("price", False)])
    pre = top_k(hits.where(F.col("category") == "film"), order, 2)
    post = top_k(hits, order, 2).where(F.col("category") == "film")
    assert ids(pre) == ["a", "d"]
    assert ids(post) == ["a"]


def test_phrases(coll):
    assert ids(match.phrase_query(coll.index, "shop", "subject", "dark city")) == ["d"]
    assert ids(match.phrase_query(coll.index, "shop", "subject", "hero city", slop=2)) == []
    assert ids(match.phrase_query(coll.index, "shop", "subject", "hero city", slop=3)) == ["a"]


def test_fuzzy_options(coll, spark):
    def run(**kw):
        return ids(srch.search_fuzzy(coll, None, "shop", "title", "superman", **kw))
    assert run(max_edits=1) == ["a", "e"]
    assert run(max_edits=1, transpositions=True) == ["a", "c", "e"]
    assert run(max_edits=1, transpositions=True, prefix_len=4) == ["a", "e"]


def test_facets(coll):
    got = {(r["field"], r["value"]): r["count"] for r in facets.facet_field(coll.docs).collect()}
    assert got == {("category", "book"): 2, ("category", "film"): 2, ("category", "print"): 1,
                   ("tags", "dvd"): 2, ("tags", "hero"): 2}


def test_highlight_title(coll):
    row = highlight(coll.docs.where("id = 'a'"), ["superman"]).first()
    assert row["title"] == f"{PRE_TAG}Superman{POST_TAG} returns"


def test_compat_number_conversion(coll):
    out = schema.conform_types(coll.docs.where("id = 'd'"), [("id", "string"), ("views", "plong")], compat=True)
    assert out.first()["views"] == 9007199254740992.0


def test_bool_query(coll):
    must = [match.term_query(coll.index, coll.docs, "shop", "subject", "city")]
    must_not = [match.term_query(coll.index, coll.docs, "shop", "category", "book")]
    got = match.bool_query(coll.docs, "shop", must, [], must_not)
    assert ids(got) == ["a", "d"]
    everyone = match.bool_query(coll.docs, "shop", [], [], must_not)
    assert ids(everyone) == ["a", "c", "d"]
    assert {r["score"] for r in everyone.collect()} == {0.0}


def test_min_should_match_rules():
    assert match.required_count(4, "75%") == 3
    assert match.required_count(4, "-25%") == 3
    assert match.required_count(4, 2) == 2
    assert match.required_count(4, -1) == 3
    assert match.required_count(3, [(2, "-1"), (5, "100%")]) == 2
    assert match.required_count(2, [(2, "-1")]) == 2
    assert match.required_count(5, 9) == 5


def test_highlighted_page(coll):
    rows = srch.search_highlight(coll, "shop", "city", "subject", start=1, stop=3).collect()
    mark = f"{PRE_TAG}city{POST_TAG}"
    assert sorted((r["rank"], r["id"], r["title"], r["subject"]) for r in rows) == [
        (2, "a", "Superman returns", f"a hero returns to the {mark}"),
        (3, "b", f"{PRE_TAG}City{POST_TAG} guide", f"superman and batman tour the {mark}")]


def test_boosted_search_scores(coll):
    def bm25(n, df, length, mean):
        return math.log(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * length / mean))
    fields = [("title", 2.0), ("subject", 1.0)]
    rows = srch.search_boosted(coll, "shop", "superman", fields).rows.collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["rank"])] == ["a", "b"]
    scores = {r["id"]: r["score"] for r in rows}
    assert scores == pytest.approx({"a": 2 * bm25(5, 1, 2, 7 / 5), "b": bm25(4, 1, 6, 17 / 4)})
    assert ids(srch.search_boosted(coll, "shop", "superman", fields, filter_pred=F.col("price") > 10).rows) == ["b"]


def test_page_bundle_sections_share_the_matches(coll):
    rows = srch.results_page_bundle(coll, "shop", "city", "subject", start=0, stop=1).collect()
    assert [(r["rank"], r["id"], r["subject"]) for r in rows if r["section"] == "page"] == [
        (1, "d", f"the dark {PRE_TAG}city{POST_TAG}")]
    assert [r["count"] for r in rows if r["section"] == "count"] == [3]
    assert {(r["field"], r["value"]): r["count"] for r in rows if r["section"] == "facet"} == {
        ("category", "film"): 2, ("category", "book"): 1, ("tags", "hero"): 2, ("tags", "dvd"): 2}
