"""Near copies against all pairs of full shingle sets, and the accuracy of the sketches."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from quarry.llm.near_copies import near_copies, similarity, sketch
from quarry.llm.words import mix


def _set(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(texts, percent):
    sets = {i: _set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), find(i), find(i) == i) for i in texts}


@pytest.mark.parametrize("seed,block,percent", [(1, 500, 85), (2, 7, 85), (3, 500, 80), (4, 7, 80)])
def test_groups_equal_all_pairs(spark, seed, block, percent):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = ["", None, " \n", "one", "One", "a b c d", "A b\tc d", "a b c d e", "a b c d f", "s t u v w x y z", "s t u v w x y z and"]
    for size in (6, 9, 15, 40, 200, 900):  # made-up texts and copies with more and more words replaced
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(rng.choice([2, 12, 25])):
                copy = list(base)
                for _ in range(rng.randrange(0, max(2, size // 18))):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy) + rng.choice(["", " ", " tail"]))
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, label string")
    assert {tuple(r) for r in near_copies(docs, percent, block).collect()} == _brute(texts, percent)


def test_rows_without_an_id(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(60))
    rows = [(None, text("a")), (7, text("a")), (8, text("a") + " tail"), (None, text("b")), (None, text("b")), (None, text("b") + " tail"), (None, None)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got if r.component_id == 7) == [(0, False), (7, True), (8, False)]
    others = [r for r in got if r.component_id != 7]
    assert len(others) == 4 and len({r.component_id for r in others}) == 2
    assert sorted((r.n_shingles > 0, r.kept) for r in others) == [(False, True), (True, False), (True, False), (True, True)]


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.5, 0.9])
def test_sketches_estimate_similarity(share):
    found = []
    for k in range(60):
        numbers = mix(np.arange(k * 10_000, k * 10_000 + 4000, dtype=np.uint64))
        cut = int(2000 * (1 - share) / (1 + share))  # as many only in one set as only in the other
        x, y = np.sort(numbers[:2000]), np.sort(numbers[cut:2000 + cut])
        found.append(similarity(sketch(x), sketch(y))[0])
    assert abs(np.mean(found) - share) < 0.02
