"""Stored indexes, concurrent commits, odd JSON and long words."""

from __future__ import annotations

import pytest

from quarry.operators import ingest
from quarry.operators.analysis import stop_set
from quarry.operators.facets import approx_top_facets
from quarry.operators.index import TextIndex
from quarry.operators.scoring import relevance
from quarry.session import work_dir
from quarry.sources import snapshots
from quarry.sources.tables import FEED_SCHEMA, open_collection


def test_stored_index_answers_like_a_fresh_one(spark, small_tables):
    docs = open_collection(spark, small_tables)
    docs = docs.replace("manuals", "007", "core")  # looks like a number
    fresh, root = TextIndex.from_documents(docs), work_dir(spark, "index")
    fresh.write(root, derive_statistics=True)
    stored = TextIndex.load(spark, root)
    word = stored.vocabulary.where("core = '007' AND field = 'subject'").orderBy("df", ascending=False).first().term
    want = {(r.id, round(r.score, 6)) for r in relevance(fresh, "007", "subject", word).collect()}
    found = relevance(stored, "007", "subject", word)
    assert want and {(r.id, round(r.score, 6)) for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract_all" not in plan


def test_second_of_two_writers_fails(spark, monkeypatch):
    root = work_dir(spark, "commits")
    snapshots.commit(spark, root, f"{root}/v-first")
    seen = snapshots._numbers(spark, root)
    snapshots.commit(spark, root, f"{root}/v-second")
    monkeypatch.setattr(snapshots, "_numbers", lambda *_: seen)  # a writer that looked before the other was done
    with pytest.raises(RuntimeError):
        snapshots.commit(spark, root, f"{root}/v-third")
    monkeypatch.undo()
    assert snapshots.current(spark, root).endswith("v-second")


def test_next_writer_succeeds_after_one_died(spark, monkeypatch):
    root = work_dir(spark, "commits")
    snapshots.commit(spark, root, f"{root}/v-first")

    def die(*_):
        raise KeyboardInterrupt

    for step in ("write_text", "_fs"):  # before the draft of its commit is written, and before it gets its name
        with monkeypatch.context() as m:
            m.setattr(snapshots, step, die if step == "write_text" else _dies_at(snapshots._fs, 3))
            with pytest.raises(KeyboardInterrupt):
                snapshots.commit(spark, root, f"{root}/v-dead")
        assert snapshots.current(spark, root).endswith("v-first")
    assert snapshots.commit(spark, root, f"{root}/v-second", after=1) == 2
    assert snapshots.current(spark, root).endswith("v-second")


def _dies_at(work, call: int):
    calls = iter(range(1, 100))

    def step(*args):
        if next(calls) == call:
            raise KeyboardInterrupt
        return work(*args)

    return step


def test_feed_takes_repeated_keys_and_only_full_dates(spark):
    docs = ['{"id":"x","id":"a","title":"one","title":"two"}', '{"id":"b","published":"12:30"}', '{"id":"c","published":"2024"}',
            '{"id":"d","published":"2024-05-06T07:08:09Z"}', '{"id":']
    feed = spark.createDataFrame([(i, "assets", None, d) for i, d in enumerate(docs)], "seq long, core string, received_at timestamp, doc string")
    rows = {r.seq: r for r in ingest.parse_feed(feed).collect()}
    assert (rows[0].id, rows[0].title, rows[0].accepted) == ("a", "two", True)
    assert [(rows[i].published is None, rows[i].wrong_type) for i in (1, 2, 3)] == [(True, True), (True, True), (False, False)]
    assert not rows[4].is_object


def test_stop_words_lose_white_space_of_any_kind(spark):
    terms = spark.createDataFrame([("The\t", "en"), (" of ", "en"), ("\n", "en")], "term string, lang string")
    assert {r.term for r in stop_set(terms).collect()} == {"the", "of"}


def test_feed_takes_keys_repeated_at_any_depth(spark):
    # A made-up feed row whose nested object and list repeat keys.
    docs = ['{"id":"a","price":1,"specs":{"rpm":1,"rpm":2},"price":2.5}', '{"id":"b","tags":["x"],"ports":[{"n":1,"n":2}]}', '{"id":"c"']
    feed = spark.createDataFrame([(i, "assets", None, d) for i, d in enumerate(docs)], FEED_SCHEMA)
    rows = {r.id: r for r in ingest.parse_feed(feed).where("accepted").collect()}
    assert sorted(rows) == ["a", "b"] and rows["a"].price == 2.5 and rows["b"].tags == ["x"]
    drift = {r.key: (r.rows, r.types) for r in ingest.feed_schema_drift(feed, spark.createDataFrame([], "core string, name string")).collect()}
    assert drift["price"] == (1, ["number"]) and drift["specs"] == (1, ["object"])


def test_frequent_facets_read_the_collection_once(spark, small_tables):
    plan = approx_top_facets(open_collection(spark, small_tables))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
