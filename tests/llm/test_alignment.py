"""Alignment of two vocabularies against comparing every pair of tokens, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from quarry.llm.alignment import _slices, align, aligned_documents, link_table
from quarry.llm.tokens import byte_letters

TEXTS = ["plain words and some more words", "Tokenizers disagree: naïve coöperation, 12345 and 3.14!", None, "", " ", "  two  spaces  ", "end ",
         "line\n\n\tone\r\n two", "日本語の文 и русский текст 🙂 é", "<|endoftext|> </s> <s> [INST] <unk> <0x41>", "a ▁ piece mark", "ﬁ ½ ™", " x y", "\x00\x01z",
         "plain words and some more words", "x" * 3000, "word " * 2000 + "antidisestablishmentarianism"]


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokens(vocabulary_file, piece_file):
    """Ids and bytes of a text's tokens on both sides, straight from the tokenizers."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    level, piece, letters = Tokenizer.from_file(vocabulary_file), SentencePieceProcessor(model_file=piece_file), byte_letters()
    level.encode_special_tokens = True

    def both(text):
        if not text:
            return [], []
        a = [(i, bytes(letters[c] for c in level.id_to_token(i))) for i in level.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode()) for i in piece.encode(text)]
        return (a, b) if b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode() else ([], [])

    return both


def _spans(side):
    at, found = 0, []
    for i, raw in side:
        found.append((i, at, at + len(raw)))
        at += len(raw)
    return found


def _groups(a, b):
    ends = sorted({x[2] for x in a} & {x[2] for x in b})
    inside = lambda side, low, high: ",".join(str(i) for i, _, end in side if low < end <= high)
    return [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends)]


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_equals_comparing_every_pair(spark, vocabulary_file, piece_file, tokens, broadcast_rows):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int").repartition(3)
    found = {r.doc_id: r for r in aligned_documents(docs, vocabulary_file, piece_file, broadcast_rows).collect()}
    sides = {i: tuple(map(_spans, tokens(t))) for i, t in enumerate(TEXTS)}
    links = {i: [(x, y) for x, s, e in a for y, s2, e2 in b if s < e2 and s2 < e] for i, (a, b) in sides.items()}
    docs_with = Counter(pair for found_links in links.values() for pair in set(found_links))
    most = defaultdict(int)
    for (x, _), n in docs_with.items():
        most[x] = max(most[x], n)
    assert len(found) == len(TEXTS) and sum(bool(a) for a, _ in sides.values()) >= 12
    for i, (a, b) in sides.items():
        groups = _groups(a, b)
        assert (found[i].n_a, found[i].n_b, found[i].n_groups, found[i].n_links) == (len(a), len(b), len(groups), len(links[i])), TEXTS[i]
        assert found[i].n_best == sum(docs_with[x] == most[x[0]] for x in links[i])
        assert found[i].count_sum == sum(docs_with[x] for x in links[i])
        assert found[i].groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_link_table_and_empty_table(spark, vocabulary_file, piece_file):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, "one")], "doc_id long, text string")
    table = link_table(align(docs, vocabulary_file, piece_file)).collect()
    assert sorted(r.docs for r in table) == [2, 3] and all(r.best for r in table)
    assert aligned_documents(docs.limit(0), vocabulary_file, piece_file).collect() == []


def test_long_texts_stand_alone_in_their_slice():
    import pyarrow as pa

    parts = [x.to_pylist() for x in _slices(pa.array(["ab", None, "x" * 50, "c", "", "d"]), rows=3, size=10)]
    assert parts == [["ab", None], ["x" * 50], ["c", "", "d"]]
