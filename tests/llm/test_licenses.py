"""License templates found by fingerprints, against aligning each template with the whole text; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from quarry.llm.licenses import TEMPLATES, LicenseIndex, license_notices, license_texts
from quarry.llm.queries import document_licenses

COMMON = "/usr/share/common-licenses"


def fewest_edits(template: list[str], words: list[str]) -> int:
    """Edits that the best place in ``words`` needs to hold ``template``."""
    last = [0] * (len(words) + 1)
    for i, word in enumerate(template, 1):
        row = [i]
        for j, other in enumerate(words, 1):
            row.append(min(last[j - 1] + (word != other), last[j] + 1, row[-1] + 1))
        last = row
    return min(last)


def edited(words: list[str], edits: int, rng: random.Random, pool: list[str]) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at:at + rng.randrange(2)] = [rng.choice(pool)] * rng.randrange(2)
    return words


@pytest.mark.parametrize("coverage", [0.7, 0.8, 0.95, 1])
def test_equals_aligning_every_template_with_every_text(coverage):
    rng = random.Random(7)
    pool = [f"w{c}" for c in "abcdefghijklmnop"]
    some = lambda n: [rng.choice(pool) for _ in range(n)]
    templates = [some(n) for n in [*range(1, 30), 45, 80, 200]]
    index = LicenseIndex([], [(str(i), " ".join(t)) for i, t in enumerate(templates)], coverage)
    found = 0
    for k in range(120):
        picked = rng.choice(templates)
        words = some(rng.choice([0, 3, 40])) + edited(picked, rng.randrange(len(picked) // 4 + 2), rng, pool) + some(rng.choice([0, 5]))
        got = {m.template: m for m in index.matches(index.seen.of([w.encode() for w in words]))}
        want = {i: fewest_edits(t, words) for i, t in enumerate(templates)}
        assert set(got) == {i for i, edits in want.items() if edits <= index.templates[i].edits}
        for i, m in got.items():
            assert fewest_edits(templates[i], words[m.first:m.end]) <= index.templates[i].edits and m.matched >= coverage * len(templates[i]) - 1e-9
        found += len(got)
    assert found > 100  # the texts do hold templates


def test_full_texts_of_a_folder(spark, tmp_path):
    rng = random.Random(8)
    pool = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    first, second = (rng.choices(pool, k=900) for _ in range(2))
    (tmp_path / "First-1.0").write_text(" ".join(first))
    (tmp_path / "Second-1.0").write_text("\n".join(second))
    (tmp_path / "Newest").symlink_to(tmp_path / "Second-1.0")
    texts = license_texts(str(tmp_path))
    assert [name for name, _ in texts] == ["First-1.0", "Second-1.0"]
    commented = "".join(f" * {' '.join(first[i:i + 9])}\n" for i in range(0, 900, 9))
    docs = [(1, " ".join(edited(first, 120, rng, pool))), (2, "/*\n" + commented + " */\nint x;"), (3, " ".join(second[:400])), (4, " ".join(second + first + second)), (5, None)]
    rows = license_notices(spark.createDataFrame(docs, "doc_id long, text string"), texts=texts).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in rows] == [(1, "First-1.0"), (2, "First-1.0"), (4, "Second-1.0"), (4, "First-1.0"), (4, "Second-1.0")]
    assert rows[1].coverage == 1 and docs[1][1][rows[1].start:rows[1].end].split() == commented.split()[1:]


@pytest.mark.skipif(not os.path.isdir(COMMON), reason="the system keeps no license texts")
def test_common_licenses_are_named_right_and_alone():
    texts = license_texts(COMMON)
    index = LicenseIndex(TEMPLATES, texts, 0.8)
    for name, text in texts:
        (found, matched, size, *_), = index.find("A file.\n\n" + text + "\n\nIts end.")
        assert found == name and matched == size


def test_missing_license_texts_are_an_error(spark, small_tables, tmp_path):
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            document_licenses(spark, small_tables, str(folder))
