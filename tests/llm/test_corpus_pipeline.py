"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"


def test_near_copies_from_80_percent_on_are_removed(spark):
    words = [f"word{i}" for i in range(100)]
    texts = [words, words[:50] + ["other", "words"] + words[52:-5], words[:50] + ["one"] * 12 + words[62:]]  # 100, 83 and 66 percent like the first
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    alike = [len(sets[0] & s) / len(sets[0] | s) for s in sets]
    assert 0.8 <= alike[1] < 0.85 and alike[2] < 0.8
    docs = spark.createDataFrame([(i, " ".join(t), "en", "web") for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {0, 2}


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    # Made-up texts; id 3 stands for two different ones, id 1 is repeated with its row.
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    rows = [(1, text("a"), "en", "web")] * 4 + [(2, text("a"), "en", "web"), (3, text("b"), "en", "web"), (3, text("c"), "en", "web"),
            (None, text("d"), "en", "web"), (None, text("d"), "en", "web"), (None, text("e"), None, None), (None, text("a"), "en", "web")]
    docs = spark.createDataFrame(rows, DOCS)
    want = sorted([(1, text("a")), (3, text("b")), (3, text("c")), (None, text("d")), (None, text("e"))], key=str)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        assert sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str) == want

    # One source keeps its size: each row enters once, whether its id is unique or not.
    web = docs.where("source = 'web'")
    mixed = corpus_pipeline.mixed_sources(spark, web, "").collect()
    assert sorted(mixed, key=str) == sorted(web.collect(), key=str)

    good = [(i, text("g"), "en", "web") for i in range(10, 60)]
    bad = [(i, "$$$ " * 60, "en", "web") for i in range(60, 110)]
    spark.createDataFrame([(r[0], int(r[0] < 60)) for r in good + bad], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, text("g"), "en", "web"), (None, "$$$ " * 60, "en", "web"), (200, text("g"), "en", "web"), (200, "$$$ " * 60, "en", "web")]
    kept = corpus_pipeline.good_quality(spark, spark.createDataFrame(good + bad + odd, DOCS), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([*good, odd[0], odd[2]], key=str)
