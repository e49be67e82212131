"""Query strings: how they are read, and what they find in the catalog."""

from __future__ import annotations

import pytest

from catalog import catalog
from quarry.operators import match
from quarry.operators.results import sort_order, top_k
from quarry.plans import search as srch
from quarry.plans.query_strings import QuerySyntaxError, parse_query, search_query_string


@pytest.fixture(scope="module")
def coll(spark):
    return srch.Collection(catalog(spark), srch.Collection.from_documents(catalog(spark)).index.pinned())


def _shape(clause):
    if clause.kind != "group":
        return clause.text or clause.kind
    return tuple([_shape(c) for c in x] for x in (clause.must, clause.should, clause.must_not))


@pytest.mark.parametrize("query, shape", [
    ("a b", ([], ["a", "b"], [])),
    ("a AND b c", (["a", "b"], ["c"], [])),
    ("a OR b AND NOT c", (["b"], ["a"], ["c"])),
    ("+a -b +title:c -title:d", (["a", "c"], [], ["b", "d"])),
    ("a and NOT (b -c)", ([], ["a", "and"], [([], ["b"], ["c"])])),
    ("-\"x y\" +(z)", ([([], ["z"], [])], [], ["x y"])),
    (r"a\ b \-c \(d", ([], [r"a\ b", r"\-c", r"\(d"], [])),
    ("*:*", ([], ["all"], [])),
])
def test_clauses_must_should_or_must_not(query, shape):
    assert _shape(parse_query(query)) == shape


def test_fields_boosts_slops_and_bounds():
    group = parse_query('title:(a subject:b)^2 "c d"~3^0.5 price:[1 TO 5} published:{2018-01-01T00:00:00Z TO *]')
    title, phrase, price, published = group.should
    assert (title.boost, [c.field for c in title.should]) == (2.0, ["title", "subject"])
    assert (phrase.field, phrase.slop, phrase.boost) == ("subject", 3, 0.5)
    assert price.bounds == ("1", "5", True, False) and published.bounds == ("2018-01-01T00:00:00Z", None, False, True)


@pytest.mark.parametrize("query", ["a AND", "AND a", "(a", "a)", "()", "title:", "price:[1 TO", 'a "b', "colour:red", "a~2", "^2", "a AND OR b", "a OR"])
def test_broken_strings_fail(query):
    with pytest.raises(QuerySyntaxError):
        parse_query(query)


@pytest.mark.parametrize("query, want", [
    ("city", "abd"), ("title:superman", "a"), ("title:super*", "ae"), ("title:sup?rm?n", "ae"), ("SUPERMAN", "b"), (r"title:super\*", ""),
    ("price:[5 TO 10]", "ade"), ("price:{5 TO 10]", "ad"), ("price:[* TO 25}", "ade"), ("price:[* TO *]", "abde"), ("price:10", "ad"),
    ("city -superman", "ad"), ("city AND superman", "b"), ("city AND NOT category:film", "b"), ("-city", "ce"),
    ('"the city"', "ab"), ('"returns city"~2', "a"), ("id:c in_stock:false", "bc"), ("tags:dvd", "ad"), ("tags:he*", "ab"), ("category:*", "abcde"),
    ("views:9007199254740993", "d"), ('published:"2018-01-01T00:00:00Z"', "a"), ("published:[2018-02-01T00:00:00Z TO *]", "bd"),
    ("title:(batman city)", "bd"), ("+city +(title:batman category:book)", "bd"), ("*:* -category:film", "bce"), ("weight:0.5", "ad"),
])
def test_matches_in_the_catalog(coll, query, want):
    assert sorted(r.id for r in search_query_string(coll, "shop", query).collect()) == list(want)


def test_an_index_made_for_the_query_finds_the_same(coll, spark):
    fresh = srch.Collection.from_documents(catalog(spark))
    for query in ('city title:sup*^2 "the city"', "-city", 'title:(batman OR "city guide") subject:hero'):
        assert search_query_string(fresh, "shop", query, "-tags:none").collect() == search_query_string(coll, "shop", query, "-tags:none").collect()


def test_scores_filters_and_limits(coll):
    clauses = [match.term_query(coll.index, coll.docs, "shop", "subject", "city"), match.term_query(coll.index, coll.docs, "shop", "title", "batman")]
    scores = {}
    for weight, rows in zip((1, 3), clauses):
        for r in rows.collect():
            scores[r.id] = scores.get(r.id, 0) + weight * r.score
    found = search_query_string(coll, "shop", "city title:batman^3", "price:[10 TO *]", 2).orderBy("rank").collect()
    best = sorted(((-round(s, 6), i) for i, s in scores.items()))[:2]
    assert [(-round(r.score, 6), r.id) for r in found] == best and [r["rank"] for r in found] == [1, 2]
    only = search_query_string(coll, "shop", "city", "category:book OR in_stock:false").collect()
    assert [r.id for r in only] == ["b"] and only[0].score == dict((r.id, r.score) for r in clauses[0].collect())["b"]
    assert search_query_string(coll, "shop", "  ").collect() == [] and search_query_string(coll, "shop", "*:*", "").count() == 5


@pytest.mark.parametrize("query", ["title:[a TO b]", "price:cheap", "in_stock:maybe", "price:1*", "published:yesterday"])
def test_values_that_do_not_fit_their_field(coll, query):
    with pytest.raises(QuerySyntaxError):
        search_query_string(coll, "shop", query)
