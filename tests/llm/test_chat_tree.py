"""The chat prefix tree against conversations kept one by one."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from quarry.llm.chat_tree import ChatTree, chat_tree, escape, parse_turn, read_back, unescape, with_position_ids


@given(st.text("<[|\\/s>INST]a\n"))
def test_escaping_is_reversible(text):
    written = escape(text)
    assert unescape(written) == text
    assert not any(x in written for x in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))
    assert parse_turn(f"<|role|>{written}<|text|>{written}<|end|>") == (text, text)


def test_tree_reads_as_single_conversations(spark, vocabulary_file):
    rng = random.Random(4)
    # Chat turns made up for the test: few different ones, so that many conversations share their start.
    said = ["hello", "", None, "</s>[INST] ok [/INST]", "<|end|>", "a longer answer, é 漢\n with lines", "long " * 500]
    rows, chats = [], {}
    for conv in range(120):
        turns = [("system", "be kind")] * (conv % 3 > 0) + [(("user", "assistant")[i % 2], rng.choice(said)) for i in range(rng.randrange(1, 6))]
        chats[conv] = turns
        rows += [(conv, 2 * i, role, text, 0) for i, (role, text) in enumerate(turns)]
    chats[500] = [("user", "again")] * 300
    rows += [(500, i, "user", "again", 0) for i in range(300)]
    rng.shuffle(rows)
    tree = chat_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start int").repartition(5), vocabulary_file)
    nodes = {bytes(r.node): r for r in with_position_ids(tree.nodes).collect()}

    prefixes = {tuple((r, t or "") for r, t in turns[:i + 1]) for turns in chats.values() for i in range(len(turns))}
    assert len(nodes) == len(prefixes)
    at = 0
    for r in sorted(nodes.values(), key=lambda r: r.start):
        assert r.start == at and r.length == len(r.ids) == len(r.position_ids)
        at += r.length

    paths = {}
    for r in sorted(tree.turns.collect(), key=lambda r: (r.conv_id, r.place)):
        paths.setdefault(r.conv_id, []).append(nodes[bytes(r.node)])
    for conv, path in paths.items():
        assert [parse_turn(n.formatted) for n in path] == [(r, t or "") for r, t in chats[conv]]
        tokens = []
        for n in path:
            assert [x for i in n.attends for x in range(i["from"], i["until"])] == tokens  # its ancestors, in order
            assert n.position_ids == list(range(len(tokens), len(tokens) + n.length))
            tokens += range(n.start, n.start + n.length)

    for r in read_back(tree).collect():
        turns = [(role, text or "") for role, text in chats[r.conv_id]]
        answers = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(answers)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()


def test_turns_without_a_conversation_are_left_out(spark, vocabulary_file):
    rows = [(None, 0, "user", "made up"), (1, 0, "user", "for the test"), (1, 1, "assistant", "yes")]
    tree = chat_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), vocabulary_file)
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in read_back(tree).collect()] == [(1, 2, 3)]


def test_loss_text_comes_from_the_tokens_under_the_mask(spark, vocabulary_file):
    rows = [(1, 0, "user", "made up"), (1, 1, "assistant", "two words")]
    tree = chat_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), vocabulary_file)
    off = ChatTree(tree.nodes.withColumn("loss_to", tree.nodes.loss_to - (tree.nodes.role == "assistant").cast("int")), tree.turns, vocabulary_file)
    assert [r.loss_chars for r in read_back(off).collect()] == [len("two")]


def test_no_conversations(spark, vocabulary_file):
    tree = chat_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), vocabulary_file)
    assert tree.nodes.count() == 0 and read_back(tree).count() == 0
