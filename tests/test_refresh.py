"""Named collections, their index, rankings before and after a load, and document histories."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from compare import diff
from quarry import jobs
from quarry.operators import ingest
from quarry.operators.index import TextIndex, build_postings
from quarry.operators.scoring import relevance


def _loads_one_by_one(start: set, rows: list):
    """Plain account of each batch; rows are (batch_id, seq, id, rest)."""
    held, out = {i: None for i in start}, []
    for number in sorted({r[0] for r in rows}):
        mine = {r for r in rows if r[0] == number}
        named = {r for r in mine if r[2] is not None}
        best = {}
        for r in named:
            best[r[2]] = max(best.get(r[2], r), r)
        fits = {i: r for i, r in best.items() if held.get(i) is None or r[1] >= held[i]}
        added = len(set(fits) - set(held))
        held |= {i: r[1] for i, r in fits.items()}
        out.append((number, len(mine) - len(named), len(named) - len(fits), added, len(fits) - added, len(held)))
    return out


def _history(rows):
    """What was visible, by trying every moment; rows are (seq, time, id, title)."""
    out = []
    for name in {r[2] for r in rows}:
        mine, last = [r for r in rows if r[2] == name], None
        for now in sorted({r[1] for r in mine}):
            top = max(r for r in mine if r[1] <= now)
            if last is None or top[0] != last[0]:
                if last:
                    out[-1][3] = now
                out.append([name, top[0], now, None, None if last is None else ["title"] * (top[3] != last[3])])
            last = top
    return sorted(map(tuple, out), key=repr)


def test_history_equals_trying_every_moment(spark):
    start = dt.datetime(2026, 1, 1)
    # Made up: one document has most of the versions, and some arrive late or together.
    rows = [(i, (i * 37) % 50 + i // 3, "hot" if i % 4 else f"d{i % 3}", f"t{i % 2}") for i in range(300)]
    feed = spark.createDataFrame([(s, "assets", start + dt.timedelta(minutes=m), json.dumps({"id": d, "title": t})) for s, m, d, t in rows] * 2,
                                 "seq long, core string, received_at timestamp, doc string")
    got = ingest.document_history(feed.repartition(5)).collect()
    minute = lambda x: None if x is None else int((x - start).total_seconds() // 60)
    assert sorted(((r.id, r.seq, minute(r.visible_from), minute(r.visible_to), r.changed) for r in got), key=repr) == _history(rows)


def test_similar_lists_belong_to_the_rows(spark, small_tables):
    rows = jobs.search_with_similar_job(spark, small_tables).collect()
    plain = jobs.search_boosted_job(spark, small_tables).collect()
    assert sorted((r.rank, r.id) for r in rows) == sorted((r.rank, r.id) for r in plain)
    assert all(r.similar is not None and r.id not in r.similar and len(r.similar) <= 5 for r in rows)
    assert any(r.similar for r in rows)
