"""Edit-aware counts, license notices, fertility rules and the quality model on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from quarry.llm.fertility import fertility_rules
from quarry.llm.licenses import NOTICES, license_notices
from quarry.llm.quality_model import quality_scores
from quarry.llm.token_counts import counts_after_edits

DOCS = "doc_id long, text string"


def test_counts_follow_edits(spark, vocabulary_file, plain_ids):
    rng = random.Random(6)
    bits = ["word", " ", " ", " ", "\n", "  ", ".", "don't", " 12", "é漢", "\t", "\x1c", "longer words here "]
    some = lambda n: "".join(rng.choices(bits, k=n))
    texts = {i: some(rng.choice([0, 3, 60, 900])) for i in range(60)} | {60: None, 61: "x" * 3000}
    edits, want = [], {i: t or "" for i, t in texts.items()}
    for seq in range(500):
        i, insert, remove = rng.randrange(62), some(rng.randrange(4)), rng.choice([0, 1, 5, 400])
        at = rng.randrange(len(want[i]) + 3)
        edits.append((i, seq, at, remove, insert or None))
        want[i] = want[i][:at] + insert + want[i][at + remove:]
    edits.append((999, 1, 0, 1, "no such document"))
    rng.shuffle(edits)
    docs = spark.createDataFrame(list(texts.items()), DOCS).repartition(3)
    rows = counts_after_edits(docs, spark.createDataFrame(edits, "doc_id long, seq long, position long, remove long, insert string"), vocabulary_file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.tokens_before == len(plain_ids(texts[r.doc_id])) and r.n_chars == len(want[r.doc_id])
        assert r.tokens == len(plain_ids(want[r.doc_id])), r.doc_id


def test_license_notices_and_their_spans(spark):
    fill = "some words that have nothing to do with it " * 30
    changed = NOTICES["BSD-3-Clause"].replace("source and binary", "source or in binary").upper()
    texts = {1: fill + NOTICES["Apache-2.0"] + ".\n" + fill, 2: fill, 3: None, 4: "", 5: f"{NOTICES['MIT']}\n{fill}\n{NOTICES['MIT']}.", 6: fill + changed,
             7: "Licensed under a tree", 8: NOTICES["GPL-3.0-only"] + " " + NOTICES["CC-BY-NC-4.0"]}
    rows = license_notices(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert Counter((r.doc_id, r.license) for r in rows) == {(1, "Apache-2.0"): 1, (5, "MIT"): 2, (6, "BSD-3-Clause"): 1, (8, "GPL-3.0-only"): 1, (8, "CC-BY-NC-4.0"): 1}
    for r in rows:
        found = texts[r.doc_id][r.start:r.end].rstrip(".")
        assert found == (changed if r.doc_id == 6 else NOTICES[r.license])


def test_notices_with_one_word_changed_or_missing(spark):
    words = NOTICES["MIT"].split()
    texts = [" ".join(["so", *words[:i], *new, *words[i + 1:], "and so on"]) for i in (0, 1, 2, 4) for new in ([], ["another"], [words[i], "another"])]
    texts += [" ".join([*words[:i], "another", *words[i:]]) for i in range(1, 5)]
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert all(r.matched_words == 5 for r in rows if r.doc_id >= len(texts) - 4)
    assert sorted((r.doc_id, r.license) for r in rows) == [(i, "MIT") for i in range(len(texts))]


def test_notices_in_a_row_are_all_found(spark):
    names = ["MIT", "CC-BY-NC-4.0", "Apache-2.0"]
    rows = license_notices(spark.createDataFrame([(i, ".\n".join([NOTICES[x]] * 3)) for i, x in enumerate(names)], DOCS)).collect()
    step = [len(NOTICES[x]) + 2 for x in names]
    assert sorted((r.doc_id, r.license, r.start) for r in rows) == [(i, x, k * step[i]) for i, x in enumerate(names) for k in range(3)]


def test_licenses_and_versions_are_told_apart(spark):
    told = {"This work is licensed under the GNU General Public License, version 2": "GPL-2.0-only", "Licensed under the Apache License, Version 1.1": "Apache-1.1",
            "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0", "Released under the GNU Lesser General Public License v2.1": "LGPL-2.1-only",
            "Licensed under the GNU Affero General Public License, version 3 or later": "AGPL-3.0-or-later", "Released under CC0": "CC0-1.0", "Licensed under GPLv3": "GPL-3.0-only",
            "This is free and unencumbered software released into the public domain": "Unlicense", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
            "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
            "Licensed under the Apache License, Version 7.0": None, "Released under the WXY License": None, "Licensed under the GNU Lesser General Public License, version 9": None}
    rows = license_notices(spark.createDataFrame(list(enumerate(told)), DOCS)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(i, x) for i, x in enumerate(told.values()) if x]
    after = "as it is.\n" + NOTICES["Apache-2.0"]
    row, = license_notices(spark.createDataFrame([(1, after)], DOCS)).collect()
    assert row.coverage == 1 and after[row.start:row.end] == NOTICES["Apache-2.0"]


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_fertility_rules(spark):
    rng = random.Random(8)
    common = "the people of this country have been living in their houses for many years and they like to work with other men".split()
    clean = lambda n: " ".join(rng.choice(common) for _ in range(n))
    texts = [clean(rng.randrange(60, 400)) for _ in range(80)]
    odd = {len(texts) + i: t for i, t in enumerate([
        " ".join("".join(rng.choices("xqzjkv", k=9)) for _ in range(300)), " ".join("\U00012000\U00012345" for _ in range(20)) + clean(150), "short text", "", None,
        "a line again\n" * 80, clean(30) + "\n" + "| # x\n" * 3])}
    langs = [None if i % 9 == 0 else "en" for i in range(len(texts))]
    rows = [(i, t, lang, 1) for i, (t, lang) in enumerate(zip(texts, langs))] + [(i, t, "en", 1) for i, t in odd.items()]
    got = {r.doc_id: r for r in fertility_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()}
    for i, text, _, _ in rows:
        r, counts = got[i], _counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (i < len(texts))
    assert got[9].language == "latin"


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 8)))
    good = lambda: " ".join(word() for _ in range(60)) + "."
    bad = lambda: rng.choice([lambda: " ".join(word() + "$$$" for _ in range(60)), lambda: " ".join([word()] * 60)])()
    quality = [int(rng.random() < 0.7) for _ in range(500)]
    docs = spark.createDataFrame([(i, good() if q else bad(), q) for i, q in enumerate(quality)] + [(900, None, 0), (901, "", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality)] + [(900, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(rows) == 502 and 0 <= rows[900].score == rows[901].score <= 1
    tested = [i for i, _ in enumerate(quality) if rows[i].held_out]
    assert 60 < len(tested) < 140
    assert sum(rows[i].predicted == quality[i] for i in tested) >= 0.97 * len(tested)


@pytest.mark.parametrize("labelled", [0, 1])
def test_empty_tables(spark, vocabulary_file, labelled):
    none = spark.createDataFrame([], DOCS + ", lang string")
    some = spark.createDataFrame([(1, "a text", "en")] * labelled, DOCS + ", lang string")
    assert quality_scores(some, spark.createDataFrame([], "doc_id long, quality int")).count() == labelled
    assert license_notices(none).count() == 0
    assert fertility_rules(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
    assert counts_after_edits(none, spark.createDataFrame([], "doc_id long, seq long, position long, remove long, insert string"), vocabulary_file).count() == 0
