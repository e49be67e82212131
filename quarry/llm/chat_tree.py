"""Chat formatting as a prefix tree: turns that conversations share at their start are emitted once.

Every distinct run of initial turns is a node.  Nodes are laid out depth-first
in one long sequence of tokens.  A token may attend to the earlier tokens of
its own node and to the node's ancestors, whose places are given as intervals;
its position id counts only these.  So each conversation reads as if it stood
alone.

A turn is written as ``<|role|>ROLE<|text|>TEXT<|end|>``.  Control strings
inside a role or text, of this template and of other common ones, get a
backslash after their first character; where backslashes stand there already,
one more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import Vocabulary, shared_encoder
from quarry.session import pin

_CONTROL = r"(?=\||/?s>|/?INST\])"
_PLAIN = re.compile(r"([<\[]\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


@dataclass(frozen=True)
class ChatTree:
    """``nodes``: ``node, start, length, position, attends, role, formatted, ids, loss_from, loss_to``, one row
    per distinct run of initial turns; ``turns``: ``conv_id, place, node``, one row per turn."""

    nodes: DataFrame
    turns: DataFrame
    vocabulary_file: str


def _chained(conversations: DataFrame) -> DataFrame:
    """Number each conversation's turns and name the run of turns up to each by a chained digest."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, digest = None, 0, b""
        for batch in batches:
            places, nodes = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, place, digest = conv, 0, b""
                turn = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
                digest = hashlib.blake2b(digest + turn, digest_size=16).digest()
                places.append(place)
                nodes.append(digest)
                place += 1
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(places, pa.int64()), pa.array(nodes, pa.binary()), batch.column("role"), batch.column("text")],
                                             ["conv_id", "place", "node", "role", "text"])

    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(chain, "conv_id long, place long, node binary, role string, text string")


def chat_tree(conversations: DataFrame, vocabulary_file: str) -> ChatTree:
    """Lay out all ``conversations`` (``conv_id, turn, role, text``) as one prefix tree.

    A null role or text is empty; turns with equal numbers stand in order of
    role and text; turns without a ``conv_id`` belong to no conversation and are
    left out; other columns are ignored.  ``attends`` lists the intervals
    ``from, until`` of a node's ancestors; ``loss_from`` and ``loss_to`` bound
    the tokens of an assistant's text within the node and are equal elsewhere.
    """
    get = shared_encoder(conversations.sparkSession, vocabulary_file)
    turns = pin(_chained(conversations))
    # Sorted by their paths, conversations with common initial turns are neighbours: this is depth-first order.
    path = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "node"))), lambda x: F.hex(F.substring(x["node"], 1, 8))), "")
    count = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = pin(turns.groupBy("conv_id").agg(path.alias("path")).repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                .select("conv_id", F.monotonically_increasing_id().alias("rank")))
    ranked = turns.join(ranks, "conv_id")
    # A node belongs to the first conversation that has it.
    owners = ranked.groupBy("node").agg(F.min("rank").alias("rank"), F.min("place").alias("place")).select("rank", "place")

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = get(), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            turns = batch.to_pylist()
            texts = [x for row in turns for x in (f"<|role|>{escape(row['role'])}<|text|>", escape(row["text"]), "<|end|>")]
            encoded = [np.frombuffer(x, encoder.dtype) for x in encoder.encode(texts)]
            for i, row in enumerate(turns):
                pieces, ids = texts[3 * i:3 * i + 3], encoded[3 * i:3 * i + 3]
                length, head = sum(map(len, ids)), len(ids[0])
                rows.append({"node": row["node"], "rank": row["rank"], "part": part, "local": at, "length": length, "role": row["role"],
                             "formatted": "".join(pieces), "ids": np.concatenate(ids).astype(np.int32), "loss_from": head,
                             "loss_to": head + (len(ids[1]) if row["role"] == "assistant" else 0)})
                at += length
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("node", pa.binary()), ("rank", pa.int64()), ("part", pa.int32()), ("local", pa.int64()), ("length", pa.int64()), ("role", pa.string()),
                        ("formatted", pa.string()), ("ids", pa.list_(pa.int32())), ("loss_from", pa.int32()), ("loss_to", pa.int32())])
    emitted = (ranked.join(owners, ["rank", "place"], "left_semi").repartitionByRange(count, "rank", "place").sortWithinPartitions("rank", "place")
               .mapInArrow(lay_out, "node binary, rank long, part int, local long, length long, role string, formatted string, ids array<int>, loss_from int, loss_to int"))
    placed = pin(emitted)
    bases = placed.groupBy("part").agg(F.sum("length").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))  # one row per partition
    placed = placed.join(F.broadcast(bases), "part").withColumn("start", F.col("_base") + F.col("local"))

    # The nodes that a conversation shares with an earlier one lie together there: one interval for each such conversation.
    spots = placed.select("node", F.col("rank").alias("owner"), "start", (F.col("start") + F.col("length")).alias("until"))
    own = placed.groupBy("rank").agg(F.min("start").alias("own_start"))
    runs = (ranked.select("rank", "node").join(own.select("rank"), "rank", "left_semi").join(spots, "node").where("owner < rank")
            .groupBy("rank", "owner").agg(F.min("start").alias("from"), F.max("until").alias("until")))
    before = runs.groupBy("rank").agg(F.sort_array(F.collect_list(F.struct("from", "until"))).alias("_before"))
    interval = "array<struct<from:bigint,until:bigint>>"
    mine = F.when(F.col("start") > F.col("own_start"), F.array(F.struct(F.col("own_start").alias("from"), F.col("start").alias("until")))).otherwise(F.array().cast(interval))
    nodes = (placed.join(own, "rank").join(before, "rank", "left")
             .withColumn("attends", F.concat(F.coalesce("_before", F.array().cast(interval)), mine))
             .withColumn("position", F.aggregate("attends", F.lit(0).cast("long"), lambda n, x: n + x["until"] - x["from"]))
             .select("node", "start", "length", "position", "attends", "role", "formatted", "ids", "loss_from", "loss_to"))
    return ChatTree(nodes, turns.select("conv_id", "place", "node"), vocabulary_file)


def with_position_ids(nodes: DataFrame) -> DataFrame:
    """Add the position id of every token of each node."""
    return nodes.withColumn("position_ids", F.sequence("position", F.col("position") + F.col("length") - 1))


def read_back(tree: ChatTree) -> DataFrame:
    """Digests of every conversation as read from the tree.

    ``conv_id, n_turns, turns_sha256`` (of role, newline, text, newline for
    each turn), ``loss_chars, loss_sha256`` (of the text that the token ids
    under the loss mask stand for, one turn after another) and
    ``formatted_chars``.
    """
    get = shared_encoder(tree.nodes.sparkSession, tree.vocabulary_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, vocabulary = None, None, Vocabulary(get())

        def done() -> dict:
            return {"conv_id": [current], "n_turns": [state[0]], "turns_sha256": [state[1].hexdigest()], "loss_chars": [state[2]],
                    "loss_sha256": [state[3].hexdigest()], "formatted_chars": [state[4]]}

        for batch in batches:
            masked = vocabulary.decode([np.array(x, vocabulary.encoder.dtype).tobytes() for x in batch.column("masked").to_numpy(zero_copy_only=False)])
            for conv, formatted, raw in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist(), masked):
                if state is None or conv != current:
                    if state is not None:
                        yield pa.RecordBatch.from_pydict(done())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(formatted)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[4] += len(formatted)
                learned = unescape(str(raw, "utf-8"))
                state[2] += len(learned)
                state[3].update(learned.encode())
        if state is not None:
            yield pa.RecordBatch.from_pydict(done())

    rows = (tree.turns.join(tree.nodes.select("node", "formatted", F.slice("ids", F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from")).alias("masked")), "node")
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "formatted", "masked"))
    return rows.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
