"""Feed parsing, upserts, snapshots and the restartable stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from catalog import catalog
from quarry.operators import ingest
from quarry.sources import snapshots
from quarry.sources.tables import COLLECTION_COLUMNS, COLLECTION_SCHEMA, FEED_SCHEMA, open_collection, read_table

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _row(seq, core, doc, minutes=0):
    text = doc if isinstance(doc, str) else json.dumps(doc)
    return (seq, core, T0 + dt.timedelta(minutes=minutes), text)


# Feed rows made up for the tests, including broken and wrongly typed documents.
FEED = [
    _row(1, "shop", {"id": "a", "title": "Superman again", "price": 12.5, "views": 7, "tags": ["x", "y"],
                     "published": "2020-01-02T03:04:05Z", "in_stock": True}),
    _row(2, "shop", {"id": "n", "title": "new one", "price": "12", "views": "n/a", "tags": "solo",
                     "location": "here"}),
    _row(3, "shop", ""),
    _row(4, "shop", '{"id": "z", "title": "cut'),
    _row(5, "shop", {"title": "no id"}),
    _row(6, "shop", {"id": "", "title": "empty id"}),
    _row(7, "shop", {"id": None, "title": "null id"}),
    _row(8, "shop", [1, 2]),
    _row(9, "shop", {"id": "n", "title": "newer one", "views": 3, "weight": 2}, minutes=-300),
    _row(9, "shop", {"id": "n", "title": "newer one", "views": 3, "weight": 2}, minutes=-300),
    _row(10, "shop", {"id": "a", "title": 5, "in_stock": "yes"}, minutes=-1),
    _row(11, "other", {"id": "mé", "subject": "café über"}),
]


@pytest.fixture(scope="module")
def feed_df(spark):
    return spark.createDataFrame(FEED, FEED_SCHEMA)


def test_parse_flags_and_types(feed_df):
    p = {r["seq"]: r for r in ingest.parse_feed(feed_df).collect()}
    assert p[1]["accepted"] and p[1]["price"] == 12.5 and p[1]["tags"] == ["x", "y"] and not p[1]["wrong_type"]
    assert p[1]["published"] is not None
    assert p[2]["accepted"] and p[2]["price"] is None and p[2]["views"] is None and p[2]["tags"] is None
    assert p[2]["wrong_type"] and p[2]["unknown_keys"]
    assert [p[s]["is_object"] for s in (3, 4, 8)] == [False, False, False]
    assert [p[s]["accepted"] for s in (5, 6, 7)] == [False, False, False]
    assert p[10]["title"] is None and p[10]["in_stock"] is None and p[10]["wrong_type"]
    assert p[9]["weight"] == 2.0 and p[9]["views"] == 3


def test_ingest_json_takes_highest_seq(spark, feed_df):
    out = {r["id"]: r for r in ingest.ingest_json(catalog(spark), feed_df).collect()}
    assert set(out) == {"a", "b", "c", "d", "e", "n", "mé"}
    # seq 10 is the newest version of 'a' even though it arrived earlier; it replaces the document whole.
    assert out["a"]["title"] is None and out["a"]["price"] is None and out["a"]["subject"] is None
    assert out["n"]["title"] == "newer one"
    assert out["mé"]["core"] == "other"
    assert out["b"]["title"] == "City guide"


def test_rejections_and_report(feed_df):
    rej = {r["seq"]: r["reason"] for r in ingest.feed_rejections(ingest.parse_feed(feed_df)).collect()}
    assert rej == {3: "malformed", 4: "malformed", 8: "malformed", 5: "missing_id", 6: "missing_id", 7: "missing_id"}
    rep = {r["core"]: r for r in ingest.feed_validation_report(feed_df).collect()}
    shop = rep["shop"]
    assert (shop["rows"], shop["distinct_seq"], shop["malformed"], shop["missing_id"]) == (11, 10, 3, 3)
    assert shop["wrong_type"] == 2 and shop["unknown_keys"] == 1
    # seq 1..8 each have a later seq (9) received more than an hour earlier.
    assert shop["late"] == 8


def test_latest_versions(feed_df):
    lv = {r["id"]: r for r in ingest.latest_versions(ingest.parse_feed(feed_df)).collect()}
    assert (lv["n"]["seq"], lv["n"]["versions"]) == (9, 2)
    assert (lv["a"]["seq"], lv["a"]["versions"]) == (10, 2)


def test_ingest_table_conflicts_and_idempotence(spark):
    docs = catalog(spark)
    bschema = "batch_id bigint, seq bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in COLLECTION_SCHEMA.fields)
    t = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, "a", "shop", "A1", None, "film", 1.0, None, None, None, None, None, t),
        (1, 1, "a", "shop", "A1", None, "film", 1.0, None, None, None, None, None, t),   # exact repeat
        (1, 2, "f", "shop", "F", "new doc", "book", 3.0, None, None, None, None, ["t"], t),
        (2, 5, "b", "shop", "B-left", None, None, None, None, None, None, None, None, t),
        (2, 5, "b", "shop", "B-right", None, None, None, None, None, None, None, None, t),  # conflict
        (2, 3, None, "shop", "null id", None, None, None, None, None, None, None, None, t),
    ]
    batches = spark.createDataFrame(rows, bschema)
    out, rejected = ingest.ingest_table(docs, batches)
    got = {r["id"]: r for r in out.collect()}
    assert got["a"]["title"] == "A1" and got["a"]["subject"] is None
    assert got["f"]["subject"] == "new doc"
    assert got["b"]["title"] == "City guide"
    reasons = sorted(((r["id"], r["reason"]) for r in rejected.collect()), key=repr)
    assert reasons == sorted([(None, "null_id"), ("b", "conflict"), ("b", "conflict")], key=repr)
    again, _ = ingest.ingest_table(out, batches)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)
    diff = {r["id"]: (r["status"], r["changed"]) for r in ingest.snapshot_diff(docs, batches).collect()}
    assert diff["f"] == ("added", [])
    assert diff["a"][0] == "replaced" and "title" in diff["a"][1] and "id" not in diff["a"][1]


def test_snapshot_commit_is_atomic_per_version(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    assert snapshots.current(spark, root) is None
    v1 = ingest.write_snapshot(spark.range(3).toDF("x"), root)
    v2 = ingest.write_snapshot(spark.range(5).toDF("x"), root)
    assert snapshots.current(spark, root) == v2
    assert ingest.read_snapshot(spark, root).count() == 5
    assert snapshots.committed(spark, root) == [v1, v2]


def _key(r):
    return repr(tuple(r))


def test_incremental_index_update_equals_rebuild(spark, small_tables):
    from quarry.operators.index import POSTING_COLUMNS, TextIndex, update_index
    docs = open_collection(spark, small_tables)
    batches = read_table(spark, small_tables, "doc_batches")
    root = tempfile.mkdtemp(prefix="index-")
    TextIndex.from_documents(docs).write(root, derive_statistics=True)
    changed = ingest.snapshot_diff(docs, batches).where(F.col("status") != "unchanged").select("id")
    new_docs, _ = ingest.ingest_table(docs, batches)
    idx = update_index(root, docs.join(changed, "id", "left_semi"), new_docs.join(changed, "id", "left_semi"))
    rebuilt = TextIndex.from_documents(new_docs)

    def rows(df, cols):
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)
    assert rows(idx.postings, POSTING_COLUMNS) == rows(rebuilt.postings, POSTING_COLUMNS)
    vcols = ["core", "field", "term", "df", "total_tf"]
    assert rows(idx.vocabulary, vcols) == rows(rebuilt.vocabulary, vcols)
    fcols = ["core", "field", "n_docs", "total_dl"]
    assert rows(idx.field_stats, fcols) == rows(rebuilt.field_stats, fcols)
    # The update version holds only the changed documents' postings.
    versions = snapshots.committed(spark, root)
    assert len(versions) == 2
    written = spark.read.parquet(f"{versions[1]}/postings").select("id").distinct().count()
    assert written <= changed.count()


def test_stored_index_equals_derived(spark, small_tables):
    from quarry.operators.index import POSTING_COLUMNS, TextIndex
    docs = open_collection(spark, small_tables)
    root = tempfile.mkdtemp(prefix="index-")
    derived = TextIndex.from_documents(docs)
    derived.write(root, derive_statistics=True)
    stored = TextIndex.load(spark, root)

    def rows(df, cols):
        return sorted(map(tuple, df.select(*cols).collect()), key=repr)
    assert rows(stored.postings, POSTING_COLUMNS) == rows(derived.postings, POSTING_COLUMNS)
    assert rows(stored.vocabulary, ["core", "field", "term", "df", "total_tf"]) == \
        rows(derived.vocabulary, ["core", "field", "term", "df", "total_tf"])
    assert rows(stored.field_stats, ["core", "field", "n_docs", "total_dl"]) == \
        rows(derived.field_stats, ["core", "field", "n_docs", "total_dl"])


def _made_up_feed(spark, *docs):
    """Feed rows of one core, numbered from 1; the documents are made up."""
    rows = [(i, "shop", dt.datetime(2024, 1, 1), doc) for i, doc in enumerate(docs, 1)]
    return spark.createDataFrame(rows, FEED_SCHEMA)
