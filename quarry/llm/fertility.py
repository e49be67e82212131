"""Quality rules from how a public vocabulary splits a text: few characters per token, bytes, or few different tokens."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import WordHashes, runs
from quarry.session import pin

_SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\v\f\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHAPE = ("n_tokens long, chars_per_token double, byte_share double, token_entropy double")


@dataclass(frozen=True)
class Bands:
    """How far from the middle of its language a text may lie, in usual deviations (medians of the deviations)."""

    chars_per_token: float = 5.0
    token_entropy: float = 5.5
    byte_share: float = 7.0


class PieceCounter:
    """Splits words with a sentencepiece vocabulary and remembers up to ``limit`` words."""

    def __init__(self, model: bytes, limit: int = 250_000):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.limit = limit
        self.known: dict[bytes, bytes] = {}

    def ids(self, words: list[bytes]) -> np.ndarray:
        new = [x for x in set(words) if x not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, list(set(words))
        found = self.pieces.encode([x.decode() for x in new], num_threads=1)
        self.known.update((x, np.array(y, "<i4").tobytes()) for x, y in zip(new, found))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")

    def shape(self, words: list[bytes], chars: int) -> tuple[int, float | None, float | None, float | None]:
        """Number of tokens, characters per token, share of byte tokens and entropy of the tokens in bits."""
        ids = self.ids(words)
        if not len(ids):
            return 0, None, None, None
        counts = np.bincount(ids)
        share = counts[counts > 0] / len(ids)
        return len(ids), chars / len(ids), float(self.is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


_COUNTERS: dict[int, PieceCounter] = {}


def shared_counter(spark: SparkSession, model_file: str) -> Callable[[], PieceCounter]:
    """Share a vocabulary file of some hundred kilobytes with every task."""
    with open(model_file, "rb") as f:
        model = f.read()
    key, sent = hash(model), spark.sparkContext.broadcast(model)

    def get() -> PieceCounter:
        if key not in _COUNTERS:
            _COUNTERS[key] = PieceCounter(sent.value)
        return _COUNTERS[key]

    return get


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that the text has more than once."""
    if len(hashes) < size:
        return 0
    windows = runs(hashes, size)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    inside = np.zeros(len(hashes) + 1, np.int64)
    again = order[np.r_[same, False] | np.r_[False, same]]
    np.add.at(inside, again, 1)
    np.add.at(inside, again + size, -1) if len(again) else None
    return int(np.count_nonzero(np.cumsum(inside) > 0))


def repeated_lines(raw: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [x for x in raw.split(b"\n") if x.strip(_WHITE)]
    return len(lines) - len(set(lines))


def script(text: str) -> str:
    """The writing system of most letters of a text."""
    names = Counter()
    for letter, n in Counter(text).items():
        if letter.isalpha():
            names[unicodedata.name(letter, "?").split()[0].lower()] += n
    return max(names, key=lambda x: (names[x], x), default="none")


def text_measures(docs: DataFrame, model_file: str) -> DataFrame:
    """Counts and token measures of every whole text, with ``language``: the column ``lang``, or the script where it is null."""
    get = shared_counter(docs.sparkSession, model_file)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counter = WordHashes(), get()
        for batch in batches:
            rows = []
            for doc, text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                raw = text.encode()
                words = raw.split()
                chars = len(text) - (len(raw) - len(raw.translate(None, _WHITE)))
                rows.append((doc, script(text) if lang is None else lang, len(words), chars, len(raw) - len(raw.translate(None, _SYMBOLS)),
                             repeated_lines(raw), repeated_words(seen.of(words)), *counter.shape(words, chars)))
            yield pa.RecordBatch.from_pylist([dict(zip(kind.names, r)) for r in rows], kind)

    kind = pa.schema([("doc_id", pa.int64()), ("language", pa.string()), *((c, pa.int64()) for c in (*_COUNTS, "n_tokens")),
                      *((c, pa.float64()) for c in ("chars_per_token", "byte_share", "token_entropy"))])
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(measure, f"doc_id long, language string, {counts}, {_SHAPE}")


def fertility_rules(docs: DataFrame, model_file: str, bands: Bands = Bands()) -> DataFrame:
    """Which texts to keep by length, repetition and how the vocabulary splits them.

    ``docs`` needs ``doc_id, text, lang``; other columns are ignored and a null
    text has no words.  A text fails the base rules with fewer than 50 words or
    with more than half of its words in three-word windows that it repeats.

    The others are held against the bands of their language: characters per
    token and token entropy below, or the share of byte tokens above, the
    median by more than ``bands`` allow.  Medians and deviations come from all
    texts that pass the base rules.  Characters per token vary with one over the
    square root of the length, and are compared with that in mind.

    Returns ``doc_id``, the counts, ``base_failed, kept``, the token measures
    and ``language`` for each row.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = pin(text_measures(docs, model_file).withColumn("base_failed", failed))
    good = rows.where("NOT base_failed")
    middle = lambda c, name: F.percentile_approx(c, 0.5, 10_000).alias(name)
    names = ("chars_per_token", "token_entropy", "byte_share")
    # One row for each language, here and in the usual deviations.
    medians = good.groupBy("language").agg(*[middle(c, f"_{c}") for c in names])
    below = {"chars_per_token": (F.col("_chars_per_token") - F.col("chars_per_token")) * F.sqrt("n_tokens"),
             "token_entropy": F.col("_token_entropy") - F.col("token_entropy"),
             "byte_share": F.col("byte_share") - F.col("_byte_share")}
    # The least usual deviation counted, so that a language with a handful of like texts has some room too.
    least = {"chars_per_token": 0.5, "token_entropy": 0.1, "byte_share": 0.005}
    usual = good.join(F.broadcast(medians), "language").groupBy("language").agg(*[middle(F.abs(x), f"_usual_{c}") for c, x in below.items()])
    beyond = F.lit(False)
    for c, x in below.items():
        beyond = beyond | (x > getattr(bands, c) * F.greatest(F.col(f"_usual_{c}"), F.lit(least[c])))
    return (rows.join(F.broadcast(medians.join(usual, "language")), "language", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False)))
            .select("doc_id", *_COUNTS, "base_failed", "kept", "n_tokens", *names, "language"))
