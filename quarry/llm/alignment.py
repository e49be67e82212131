"""Alignment of two vocabularies' tokens over the bytes of a text, and how often ids lie on each other in a corpus.

Both vocabularies cut the same bytes.  For each token of one side, the covering
token of the other side is the last one that starts no later: an as-of merge on
the start.  Both directions together give every pair of tokens that overlap, and
where tokens of both sides start together a new group begins.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import TextEncoder, Vocabulary
from quarry.llm.words import tidy
from quarry.session import pin

_SEPARATORS = ",|;"


class PieceEncoder(TextEncoder):
    """As :class:`TextEncoder` for a sentencepiece vocabulary with byte pieces, for texts that begin with a space."""

    def __init__(self, model: bytes, limit: int = 100_000):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.dtype = np.dtype("<u2" if len(self.pieces) <= 1 << 16 else "<u4")
        self.limit, self.known, self.older = limit, {}, {}

    def _lines(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode([x[1:] for x in texts], num_threads=1)  # the vocabulary puts a space before each text

    def _learn(self, words: list[str], in_line: int = 0) -> None:
        self.known.update((x, np.array(ids, self.dtype).tobytes()) for x, ids in zip(words, self.pieces.encode(words, num_threads=1)))

    def token_bytes(self) -> list[bytes]:
        m = self.pieces
        plain = lambda i: m.id_to_piece(i).replace("▁", " ").encode()
        return [bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else plain(i) for i in range(len(m))]


@dataclass
class Side:
    """One vocabulary's tokens of several texts: ids, text numbers, and starts in bytes from the first text on."""

    ids: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary, encoded: Sequence[bytes]) -> Side:
        ids = np.frombuffer(b"".join(encoded), vocabulary.encoder.dtype)
        counts = np.array([len(x) for x in encoded], np.int64) // ids.itemsize
        width = vocabulary.widths[ids]
        return cls(ids.astype(np.int64), np.repeat(np.arange(len(encoded)), counts), np.cumsum(width) - width, counts)


@dataclass
class Overlaps:
    """``a`` and ``b`` number the tokens of each overlapping pair; ``opens_a`` and ``opens_b`` mark tokens that begin a group."""

    a: np.ndarray
    b: np.ndarray
    opens_a: np.ndarray
    opens_b: np.ndarray


def overlaps(a: Side, b: Side) -> Overlaps:
    """Merge two sides of the same texts by the starts of their tokens."""
    left = pd.DataFrame({"doc": a.doc, "at": a.start, "a": np.arange(len(a.ids))})
    right = pd.DataFrame({"doc": b.doc, "at": b.start, "b": np.arange(len(b.ids))})
    down = pd.merge_asof(left, right, on="at", by="doc")["b"].to_numpy(np.int64)
    up = pd.merge_asof(right, left, on="at", by="doc")["a"].to_numpy(np.int64)
    opens_a, opens_b = b.start[down] == a.start, a.start[up] == b.start
    later = np.flatnonzero(~opens_b)  # pairs with equal starts are in both directions
    return Overlaps(np.concatenate([np.arange(len(down)), up[later]]), np.concatenate([down, later]), opens_a, opens_b)


class GroupWriter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids."""

    def __init__(self, highest: int):
        self.table = pa.array([f"{i}{s}" for i in range(highest + 1) for s in _SEPARATORS], pa.large_binary())

    def digests(self, a: Side, b: Side, found: Overlaps) -> list[str]:
        """SHA-256 of each text's groups; '' for a text without tokens."""
        group_a, group_b = np.cumsum(found.opens_a) - 1, np.cumsum(found.opens_b) - 1
        first_a, first_b = np.append(np.flatnonzero(found.opens_a), len(a.ids)), np.flatnonzero(found.opens_b)
        last = lambda opens: np.append(opens[1:], True)[:len(opens)]
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        codes[np.arange(len(a.ids)) + first_b[group_a]] = 3 * a.ids + last(found.opens_a)
        codes[np.arange(len(b.ids)) + first_a[group_b + 1]] = 3 * b.ids + 2 * last(found.opens_b)
        text = self.table.take(pa.array(codes))
        places, raw = np.frombuffer(text.buffers()[1], np.int64), memoryview(text.buffers()[2] or b"")
        ends = places[np.cumsum(a.counts + b.counts)].tolist()
        return [hashlib.sha256(raw[x:y - 1]).hexdigest() if y > x else "" for x, y in zip([0, *ends], ends)]


_LOADED: dict[tuple[int, int], tuple[Vocabulary, Vocabulary, GroupWriter]] = {}


def _shared(spark: SparkSession, level_file: str, piece_file: str) -> Callable[[], tuple[Vocabulary, Vocabulary, GroupWriter]]:
    """Send both vocabularies (some megabytes) to every task; a task's process keeps its encoders for later tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        texts = f.read(), g.read()
    key, sent = tuple(map(hash, texts)), spark.sparkContext.broadcast(texts)

    def get() -> tuple[Vocabulary, Vocabulary, GroupWriter]:
        if key not in _LOADED:
            level, piece = TextEncoder(sent.value[0], 100_000), PieceEncoder(sent.value[1])
            sides = Vocabulary(level), Vocabulary(piece)
            _LOADED[key] = (*sides, GroupWriter(max(len(x.bytes_of) for x in sides)))
        return _LOADED[key]

    return get


def _slices(texts: pa.Array, rows: int = 500, size: int = 2 << 20) -> Iterator[pa.Array]:
    """Neighbouring texts of up to two megabytes together; a longer text stands alone."""
    start = total = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if i > start and (i - start == rows or total + n > size):
            yield texts.slice(start, i - start)
            start, total = i, 0
        total += n
    if len(texts) > start:
        yield texts.slice(start)


def align(docs: DataFrame, level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a sentencepiece vocabulary (B) over every whole text.

    A space stands before each text.  A text that is null or empty, or whose
    bytes a vocabulary does not give back (it changes some characters), has no
    tokens.  Strings of special tokens are ordinary text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256`` and
    ``links``: each pair of ids that overlaps in the text, with how often it
    does.  Rows stand as often as in ``docs``; other columns are ignored.
    """
    get = _shared(docs.sparkSession, level_file, piece_file)

    @tidy
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, piece, writer = get()
        wide = len(piece.bytes_of)
        product = wide * len(level.bytes_of)
        for batch in batches:
            at = 0
            for some in _slices(batch.column(1)):
                texts = [f" {x}" if x else "" for x in some.to_pylist()]
                encoded = [v.encoder.encode(texts) for v in (level, piece)]
                same = [x == y == text.encode() for x, y, text in zip(level.decode(encoded[0]), piece.decode(encoded[1]), texts)]
                a, b = (Side.of(v, [x if ok else b"" for x, ok in zip(side, same)]) for v, side in zip((level, piece), encoded))
                found = overlaps(a, b)
                pairs, times = np.unique(a.doc[found.a] * product + a.ids[found.a] * wide + b.ids[found.b], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * product)
                groups = np.bincount(a.doc[found.opens_a], minlength=len(texts))
                links = pa.StructArray.from_arrays([pa.array(pairs % product // wide, pa.int32()), pa.array(pairs % wide, pa.int32()), pa.array(times, pa.int32())], ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(x, pa.int64()) for x in (a.counts, b.counts, groups, a.counts + b.counts - groups)),
                     pa.array(writer.digests(a, b, found)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), links)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a:int,b:int,times:int>>")


def link_table(aligned: DataFrame) -> DataFrame:
    """``a, b, docs, best``: how many documents hold each pair of ids, and whether no other ``b`` has more with this ``a``."""
    counts = pin(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))  # one row for each id of the vocabulary
    return counts.join(F.broadcast(most), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def aligned_documents(docs: DataFrame, level_file: str, piece_file: str, broadcast_rows: int = 2_000_000) -> DataFrame:
    """As :func:`align`, with ``n_best`` and ``count_sum`` in place of the links.

    ``n_best`` counts the links that are their A id's most frequent ones in the
    corpus, ``count_sum`` adds up the documents that hold each link's pair.  Up
    to ``broadcast_rows`` different pairs go to every executor; with more of
    them, the links are shuffled.
    """
    aligned = pin(align(docs, level_file, piece_file).withColumn("row", F.monotonically_increasing_id()))
    table = pin(link_table(aligned))
    looked_up = F.broadcast(table) if table.count() <= broadcast_rows else table
    sums = (aligned.select("row", F.inline("links")).join(looked_up, ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return aligned.drop("links").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups_sha256")
