"""Token counts that follow edits without encoding the whole text again.

A document's text is cut into leaves of some hundred characters, only where
the vocabulary's split rule always cuts.  A segment tree keeps the characters
and tokens of every leaf and the sums of every subtree.  An edit walks down the
tree to the leaves it touches, encodes these and one more on either side as
context, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import TextEncoder, shared_encoder
from quarry.llm.words import tidy
from quarry.session import pin

_CUT = re.compile(r"(?<=\S)(?= \S)")


class CountTree:
    """Characters (row 0) and tokens (row 1) by leaf, with their sums in a binary tree; node 1 is the root."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.size = sums.shape[1] // 2
        self.encoded_chars = 0

    @classmethod
    def of(cls, texts: Sequence[str], encoder: TextEncoder, leaf_chars: int) -> list[CountTree]:
        """A tree for each text; the leaves of all of them are encoded together."""
        leaves, trees = [], []
        for text in texts:
            start, first = 0, len(leaves)
            while start < len(text):
                cut = _CUT.search(text, start + leaf_chars)
                end = cut.start() if cut else len(text)
                leaves.append(text[start:end])
                start = end
            size = 1 << max(0, len(leaves) - first - 1).bit_length()
            trees.append((first, len(leaves), size))
        counts = np.array([[len(x) for x in leaves], token_counts(leaves, encoder)], np.int64).reshape(2, -1)
        return [cls(cls._summed(counts[:, first:last], size)) for first, last, size in trees]

    @staticmethod
    def _summed(leaves: np.ndarray, size: int) -> np.ndarray:
        sums = np.zeros((2, 2 * size), np.int64)
        sums[:, size:size + leaves.shape[1]] = leaves
        while size > 1:
            sums[:, size // 2:size] = sums[:, size:2 * size:2] + sums[:, size + 1:2 * size:2]
            size //= 2
        return sums

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before the leaf."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            left = int(self.sums[0, node])
            if position - before >= left:
                before += left
                node += 1
        return node - self.size, before

    def touched(self, text: str, edit: Edit) -> tuple[int, int, str, str]:
        """The first and last leaf that an edit of ``text`` changes, with one more on either side; their new text, and the whole one."""
        position = min(max(edit.position, 0), len(text))
        end = min(position + max(edit.remove, 0), len(text))
        first, start = self.leaf_at(min(position, max(len(text) - 1, 0)))
        if start:
            first, start = self.leaf_at(start - 1)
        last, before = self.leaf_at(min(end, max(len(text) - 1, 0)))
        until = before + int(self.sums[0, self.size + last])
        if until < len(text):
            last, before = self.leaf_at(until)
            until = before + int(self.sums[0, self.size + last])
        return first, last, text[start:position] + edit.insert + text[end:until], text[:position] + edit.insert + text[end:]

    def replace(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Give some leaves new counts and update the sums above them."""
        self.encoded_chars += chars
        self.sums[:, self.size + first:self.size + last + 1] = 0
        self.sums[:, self.size + first] = chars, tokens
        low, high = (self.size + first) // 2, (self.size + last) // 2
        while low:
            self.sums[:, low:high + 1] = self.sums[:, 2 * low:2 * high + 2:2] + self.sums[:, 2 * low + 1:2 * high + 2:2]
            low, high = low // 2, high // 2


@dataclass(frozen=True)
class Edit:
    """Replace ``remove`` characters at ``position`` by ``insert``."""

    position: int
    remove: int
    insert: str


@dataclass
class Edited:
    """A document, its tree, the number of edits it took and those that wait."""

    doc_id: int | None
    tree: CountTree
    before: int
    text: str | None = None
    taken: int = 0
    waiting: list[Edit] = field(default_factory=list)


def token_counts(texts: Sequence[str], encoder: TextEncoder, at_once: int = 10_000) -> list[int]:
    return [len(ids) // encoder.dtype.itemsize for i in range(0, len(texts), at_once) for ids in encoder.encode(texts[i:i + at_once])]


def follow_edits(documents: Sequence[Edited], encoder: TextEncoder) -> None:
    """Apply all waiting edits: the first one of every document, then the second, and so on; each round is encoded together."""
    number = 0
    while due := [d for d in documents if d.text is not None and number < len(d.waiting)]:
        places = [d.tree.touched(d.text, d.waiting[number]) for d in due]
        for d, (first, last, region, text), tokens in zip(due, places, token_counts([p[2] for p in places], encoder)):
            d.tree.replace(first, last, len(region), tokens)
            d.text = text
        number += 1
    for d in documents:
        d.taken, d.waiting = d.taken + len(d.waiting), []


def build_trees(docs: DataFrame, vocabulary_file: str, leaf_chars: int = 512) -> DataFrame:
    """``doc_id, tokens, tree``: the count and the stored segment tree of every whole text. A null text is empty."""
    get = shared_encoder(docs.sparkSession, vocabulary_file)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get()
        for batch in batches:
            trees = CountTree.of([x or "" for x in batch.column(1).to_pylist()], encoder, leaf_chars)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t.tokens for t in trees], pa.int64()), pa.array([t.sums.astype("<i4").tobytes() for t in trees], pa.binary())],
                                             ["doc_id", "tokens", "tree"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, "doc_id long, tokens long, tree binary")


def apply_edits(docs: DataFrame, trees: DataFrame, edits: DataFrame, vocabulary_file: str) -> DataFrame:
    """Update stored trees by ``edits`` (``doc_id, seq, position, remove, insert``), in order of ``seq``.

    Positions count the characters of the text as the earlier edits left it; an
    edit beyond the end of a text works at its end, and nulls count as 0 or
    empty.  Edits of unknown documents are ignored, and so are rows without an
    id.  ``docs`` and ``trees`` must have one row for each document.

    Returns ``doc_id, tokens_before, tokens, edits, encoded_chars, n_chars,
    tree`` for each document; ``encoded_chars`` tells how much was encoded again.
    A document's edits pass through its task batch by batch, so their number is
    not bounded by memory.
    """
    get = shared_encoder(docs.sparkSession, vocabulary_file)
    no = lambda kind, name: F.lit(None).cast(kind).alias(name)
    rows = (trees.select("doc_id", F.lit(0).alias("kind"), no("long", "seq"), "tokens", no("long", "remove"), no("string", "words"), "tree")
            .unionByName(docs.select(F.col("doc_id").cast("long"), F.lit(1).alias("kind"), no("long", "seq"), no("long", "tokens"), no("long", "remove"), F.coalesce("text", F.lit("")).alias("words"), no("binary", "tree")))
            .unionByName(edits.select(F.col("doc_id").cast("long"), F.lit(2).alias("kind"), F.col("seq").cast("long"), F.coalesce("position", F.lit(0)).cast("long").alias("tokens"),
                                      F.coalesce("remove", F.lit(0)).cast("long").alias("remove"), F.coalesce("insert", F.lit("")).alias("words"), no("binary", "tree"))))

    @tidy
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, current = get(), [], None

        def results(documents: list[Edited]) -> pa.RecordBatch:
            rows = [(d.doc_id, d.before, d.tree.tokens, d.taken, d.tree.encoded_chars, len(d.text), d.tree.sums.astype("<i4").tobytes())
                    for d in documents if d.text is not None]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

        for batch in batches:
            for doc, kind, number, remove, words, stored in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "kind", "tokens", "remove", "words", "tree"))):
                if kind == 0:
                    current = Edited(doc, CountTree(np.frombuffer(stored, "<i4").reshape(2, -1).astype(np.int64)), number)
                    seen.append(current)
                elif current is None or doc != current.doc_id:
                    continue
                elif kind == 1:
                    current.text = words
                else:
                    current.waiting.append(Edit(number, remove, words))
            follow_edits(seen, encoder)
            yield results(seen[:-1])
            seen = seen[-1:]  # more of its edits may follow
        yield results(seen)

    schema = pa.schema([*((c, pa.int64()) for c in ("doc_id", "tokens_before", "tokens", "edits", "encoded_chars", "n_chars")), ("tree", pa.binary())])
    order = ["doc_id", "kind", "seq", "tokens", "remove", "words"]
    return (rows.where("doc_id IS NOT NULL").repartition("doc_id").sortWithinPartitions(*order)
            .mapInArrow(work, "doc_id long, tokens_before long, tokens long, edits long, encoded_chars long, n_chars long, tree binary"))


def counts_after_edits(docs: DataFrame, edits: DataFrame, vocabulary_file: str) -> DataFrame:
    """Build the trees of all texts, store them, and follow the edits; see :func:`apply_edits`."""
    return apply_edits(docs, pin(build_trees(docs, vocabulary_file)), edits, vocabulary_file)
