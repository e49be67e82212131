"""The word-by-word encoder, the token files and the packing against plain versions."""

from __future__ import annotations

import random
from bisect import bisect_left, insort

import numpy as np
import pytest

from quarry.llm.packing import pack_documents, plan_bins
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.tokens import TextEncoder
from quarry.session import work_dir

# Made-up texts: white space of every kind, other scripts, a special token's string, one long text.
TEXTS = ["", None, " ", "one", "Two words", "two  spaces", "tail ", "\n\n a\n b \n", "don't 12 tab\tand é ß 漢字 😀",
         "a<|endoftext|>b", "word " * 3000, "x" * 5000, "same", "same", "\x1c \x1d a\x1c b", " wide  gap"]


def test_encoder_equals_whole_text_encoding(vocabulary_file, plain_ids):
    rng = random.Random(3)
    marks = [" "] * 12 + [chr(i) for i in range(0x2030) if chr(i).isspace()] + list("ab!1é漢") + ["'s", "  "]
    texts = TEXTS + ["".join(rng.choices(marks, k=rng.randrange(12))) for _ in range(5000)]
    with open(vocabulary_file, encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), limit=500)
    got = [x for i in range(0, len(texts), 700) for x in encoder.encode(texts[i:i + 700])]
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in got] == [plain_ids(x) for x in texts]


def test_special_tokens_are_text_or_tokens(vocabulary_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary_file)
    texts = ["a<|endoftext|>b", "<|endoftext|> <|endoftext|>", "one <|endoftext|>two<|endoftext|> 3", "no special one", "<|endoftext|>\n\n x"]
    with open(vocabulary_file, encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), special_tokens=True)
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == [plain.encode(x, add_special_tokens=False).ids for x in texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 101, text, "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def test_token_files_round_trip(spark, docs, vocabulary_file, plain_ids):
    files = write_token_files(docs, work_dir(spark, "tokens"), vocabulary_file, end_id=2, partitions=4)
    got = sorted(tuple(r) for r in read_token_files(spark, files).collect())
    start, want = 0, []
    for r in sorted(docs.collect()):
        ids = plain_ids(r.text) + [2]
        want.append((r.doc_id, start, len(ids), ids))
        start += len(ids)
    assert got == want


def test_token_files_keep_documents_without_an_id(spark, vocabulary_file, plain_ids):
    docs = spark.createDataFrame([(None, "no id"), (3, "one"), (None, "no id")], "doc_id long, text string")
    rows = read_token_files(spark, write_token_files(docs, work_dir(spark, "tokens"), vocabulary_file, end_id=2)).orderBy("start").collect()
    assert [(r.doc_id, r.ids) for r in rows] == [(None, plain_ids("no id") + [2])] * 2 + [(3, plain_ids("one") + [2])]


def test_token_files_of_no_documents(spark, docs, vocabulary_file):
    files = write_token_files(docs.where("false"), work_dir(spark, "tokens"), vocabulary_file, end_id=2)
    assert read_token_files(spark, files).count() == 0


def _one_by_one(lengths, capacity):
    """Best-fit decreasing, a piece at a time: the rooms left in the sequences."""
    rooms = []
    for x in sorted(lengths, reverse=True):
        at = bisect_left(rooms, x)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - x)
    return rooms


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_packing_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([5, 16, 100])
    lengths = [min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(rng.randrange(1, 400))]
    counts = {x: lengths.count(x) for x in set(lengths)}
    rooms: dict[int, int] = {}
    seen = []
    for length, first, until, sequence, each, offset in plan_bins(counts, capacity):
        for i in range(until - first):
            at = sequence + i // each
            assert capacity - rooms.get(at, capacity) == offset + i % each * length  # no gap
            rooms[at] = rooms.get(at, capacity) - length
            seen.append(length)
    assert sorted(seen) == sorted(lengths)
    assert sorted(rooms.values()) == _one_by_one(lengths, capacity)


def test_packed_sequences_hold_every_token_once(spark, docs, plain_ids, vocabulary_file):
    rows = pack_documents(docs, vocabulary_file, capacity=64).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u2").tolist()
        assert len(ids) == r.length <= 64
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, pieces in by_doc.items():
        pieces.sort()
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert all(len(ids) == 64 for _, _, ids in pieces[1:])
        assert sum((ids for _, _, ids in pieces), []) == plain_ids(texts[doc]) + [2]
    assert set(by_doc) == set(texts)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) == len(_one_by_one([r.length for r in rows], 64))


def test_packing_no_documents(docs, vocabulary_file):
    assert pack_documents(docs.where("false"), vocabulary_file).count() == 0
