"""Approximate summaries within their stated error, and similar documents against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from quarry.operators import analysis, facets
from quarry.operators.index import TextIndex
from quarry.sources.tables import open_collection

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


@pytest.fixture(scope="module")
def docs(spark, small_tables):
    return open_collection(spark, small_tables)


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


def test_vocabulary_size_estimate(docs, rows):
    got = {(r["core"], r["field"]): r["distinct_terms"]
           for r in facets.approx_vocabulary_size(analysis.analyze(docs)).collect()}
    exact = defaultdict(set)
    for r in rows:
        for f in ("title", "subject"):
            if r[f]:
                exact[(r["core"], f)].update(TOKEN.findall(r[f].lower()))
    exact = {k: len(v) for k, v in exact.items() if v}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_value_quantiles_rank_error(docs, rows):
    got = facets.approx_value_quantiles(docs).collect()
    for r in got:
        vals = sorted(float(x[r["column"]]) for x in rows if x["core"] == r["core"] and x[r["column"]] is not None)
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks, r
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks), r


def test_top_facets_thresholds(docs, rows):
    got = {(r["core"], r["field"], r["value"]): r["count_est"] for r in facets.approx_top_facets(docs).collect()}
    n = Counter(r["core"] for r in rows)
    true = Counter()
    for r in rows:
        if r["category"] is not None:
            true[(r["core"], "category", r["category"])] += 1
        for t in set(r["tags"] or []):
            if t is not None:
                true[(r["core"], "tags", t)] += 1
    for k, c in true.items():
        if c >= 0.01 * n[k[0]]:
            assert k in got
    for k, est in got.items():
        assert true[k] >= 0.005 * n[k[0]]
        assert abs(est - true[k]) <= 0.001 * n[k[0]] + 1e-9


def _brute_similar(rows, seeds, count=5, max_terms=25, min_tf=2, min_df=5, k1=1.2, b=0.75):
    post = defaultdict(dict)            # (core, field, term) -> {id: tf}
    dl = {}
    for r in rows:
        for f in ("title", "subject"):
            toks = TOKEN.findall((r[f] or "").lower())
            if toks:
                dl[(r["core"], f, r["id"])] = len(toks)
                for t, c in Counter(toks).items():
                    post[(r["core"], f, t)][r["id"]] = c
    n_docs = Counter((c, f) for (c, f, _) in dl)
    avgdl = {k: sum(v for (c, f, _), v in dl.items() if (c, f) == k) / n for k, n in n_docs.items()}

    def idf(core, f, t):
        df = len(post[(core, f, t)])
        return math.log(1 + (n_docs[(core, f)] - df + 0.5) / (df + 0.5))

    def bm25(core, f, t, d):
        tf = post[(core, f, t)][d]
        return idf(core, f, t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl[(core, f, d)] / avgdl[(core, f)]))

    out = {}
    for core, seed in seeds:
        cands = []
        for (c, f, t), ids in post.items():
            if c == core and ids.get(seed, 0) >= min_tf and len(ids) >= min_df:
                cands.append((-(ids[seed] * idf(c, f, t)), f, t))
        kept = sorted(cands)[:max_terms]
        scores = defaultdict(float)
        for _, f, t in kept:
            for d in post[(core, f, t)]:
                if d != seed:
                    scores[d] += bm25(core, f, t, d)
        best = sorted(scores.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:count]
        for rank, (d, s) in enumerate(best, start=1):
            out[(seed, d)] = (round(s, 6), rank)
    return out
