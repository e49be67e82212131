"""Exact copies and source mixing against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from quarry.llm.exact_copies import exact_copies, repeated_fingerprints
from quarry.llm.mixing import mix_sources


def test_copies_equal_a_dictionary_of_texts(spark):
    rng = random.Random(2)
    # Made-up texts whose copies differ in white space only; \x1c and a no-break space are not white space here.
    base = ["", "a b", "ab", "a\x1cb", "a b", "long text " * 2000, "é漢"] + [f"text {i}" for i in range(40)]
    rows = [(i, None if i % 50 == 0 else "".join(c + rng.choice(["", "", " ", "\t\n"]) for c in rng.choice(base)), "x", 1) for i in range(300)]
    got = {r.doc_id: r for r in exact_copies(spark.createDataFrame(rows, "doc_id long, text string, keep_id string, chars int"), slot_size=3).collect()}
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    assert len(got) == len(rows)
    for bare, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            want = (i, keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest())
            assert tuple(got[i]) == want


def test_copies_without_an_id_share_a_verdict(spark):
    rows = [(None, "a longer copy  "), (4, "a longer copy"), (6, "alongercopy"), (None, "two"), (None, "tw o"), (None, "alone")]
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(None, None, 3, True), (4, None, 3, False), (6, None, 3, False), *[(None, None, 2, True)] * 2, (None, None, 1, True)], key=str)


def test_the_mix_is_the_same_where_ids_are_missing(spark):
    rows = [(None, "word " * (i % 17), "ab"[i % 5 == 0]) for i in range(400)]
    mixes = [sorted(map(tuple, mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(n)).collect()), key=str) for n in (1, 7)]
    assert mixes[0] == mixes[1]


def test_fingerprints_that_share_a_slot_are_counted_apart(spark):
    values = [5, 5, 6, -1, -1, -1, -2, 2**62, 2**62 + 1]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(4)
    assert sorted(map(tuple, repeated_fingerprints(rows, 6).collect())) == [(-1, 3), (5, 2)]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert exact_copies(none).count() == 0
    assert mix_sources(none).count() == 0


def _targets(sizes, weights, epochs):
    """Water-filling as told: clamp, share the excess by weight, again."""
    total, capped = sum(sizes.values()), {}
    while True:
        left = {s for s in sizes if s not in capped}
        level = (total - sum(capped.values())) / (sum(weights[s] for s in left) or 1)
        above = {s: epochs * sizes[s] for s in left if level * weights[s] >= epochs * sizes[s]}
        if not above:
            return capped | {s: level * weights[s] for s in left}
        capped |= above


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_targets(spark, seed):
    rng = random.Random(seed)
    rows = [(i, "w \n" * rng.randrange(40) if i % 90 else None, rng.choice(["a", "b", "b", "B", "é", None] + ["hot"] * 9), 1, 2.0)
            for i in range(1500)] + [(5000, "", "empty source", 1, 2.0), (5001, "one", "tiny", 1, 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target double")
    first = {r.doc_id: r for r in mix_sources(docs, seed=seed).collect()}
    assert first == {r.doc_id: r for r in mix_sources(docs.repartition(7), seed=seed).collect()}
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, text, source, *_ in rows:
        n = len((text or "").split())
        r = first[i]
        assert r.size == n and r.taken == n * r.repeats and 0 <= r.repeats <= 3
        sizes[source] += n
        taken[source] += r.taken
        longest[source] = max(longest[source], n)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = _targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for i, _, source, *_ in rows:
        assert first[i].target == pytest.approx(want[source]) and first[i].source_size == sizes[source]
        assert abs(taken[source] - want[source]) <= longest[source] / 2 + 1e-6
    repeats = {first[i].repeats for i, _, source, *_ in rows if source == "hot" and first[i].size}
    assert max(repeats) - min(repeats) <= 1
