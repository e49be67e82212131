"""Exact copies of texts, found with counting quotient filters and confirmed on their bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.joins import texts_of
from quarry.session import pin

_WHITE = b" \t\n\v\f\r"


def _normalised(docs: DataFrame, with_text: bool) -> DataFrame:
    """``doc_id, chars, digest, fingerprint`` of each text without ASCII white space, and the text itself on demand."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, texts = batch.slice(at, 1000).columns
                texts = [x or "" for x in texts.to_pylist()]
                bare = [x.encode().translate(None, _WHITE) for x in texts]
                digests = [hashlib.sha256(x).digest() for x in bare]
                columns = {"doc_id": ids, "chars": pa.array(map(len, texts), pa.int64()), "digest": pa.array(digests, pa.binary()),
                           "fingerprint": pa.array(np.frombuffer(b"".join(x[:8] for x in digests), "<i8"))}
                if with_text:
                    columns["bare"] = pa.array(bare, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    kind = "doc_id long, chars long, digest binary, fingerprint long" + ", bare binary" * with_text
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, kind)


def merge_runs(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort remainders and add up the counts of equal ones."""
    if not len(values):
        return values, counts
    order = np.argsort(values, kind="stable")  # merges runs that are sorted already
    values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """``fingerprint, n`` of the 64-bit fingerprints that occur more than once.

    Every partition builds a counting quotient filter: the high bits of a
    fingerprint (its quotient) name a slot, which holds the sorted low bits
    (remainders) with their counts.  Slots of different partitions merge by
    adding the counts of equal remainders.  Nothing is lost, since quotient and
    remainder give back the fingerprint.  A fingerprint takes one entry per
    partition however often it occurs there.
    """
    low = 64 - quotient_bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            values, counts = merge_runs(np.r_[values, new], np.r_[counts, np.ones(len(new), np.int64)])
        quotients, starts = np.unique(values >> np.uint64(low), return_index=True)
        ends = np.r_[starts[1:], len(values)]
        remainders = values & np.uint64((1 << low) - 1)
        for at in range(0, len(quotients), 500):
            slots = list(zip(starts[at:at + 500], ends[at:at + 500]))
            yield pa.RecordBatch.from_pydict({"quotient": pa.array(quotients[at:at + 500].astype(np.int64)),
                                              "remainders": pa.array([remainders[a:b].tobytes() for a, b in slots], pa.binary()),
                                              "counts": pa.array([counts[a:b].tobytes() for a, b in slots], pa.binary())})

    def merge(key: tuple, slots: pd.DataFrame) -> pd.DataFrame:
        values, counts = merge_runs(np.frombuffer(b"".join(slots.remainders), np.uint64), np.frombuffer(b"".join(slots.counts), np.int64))
        full = (np.uint64(key[0]) << np.uint64(low)) | values[counts > 1]
        return pd.DataFrame({"fingerprint": full.view(np.int64), "n": counts[counts > 1]})

    filters = fingerprints.mapInArrow(build, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long, n long")


def exact_copies(docs: DataFrame, slot_size: int = 20_000) -> DataFrame:
    """Groups of texts that are equal once the characters ``[\\x20\\x09-\\x0D]`` are deleted.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and null
    counts as empty.  Returns a row for each row of ``docs``: ``doc_id,
    keep_id, group_size, kept, text_sha256`` (of the text without white space).
    Of a group, the longest original text stays, of equally long ones that
    with the smallest id.  Rows that repeat an id, or have none, share its
    verdict, and each counts in ``group_size``; an id goes before none.

    ``slot_size`` is the number of fingerprints that a filter slot holds on
    average, whatever the size of the corpus.
    """
    signed = pin(_normalised(docs, with_text=False))
    bits = max(6, (signed.count() // slot_size).bit_length())
    repeated = repeated_fingerprints(signed.select("fingerprint"), bits)
    # Texts whose fingerprint is unique have no copy. The others are compared byte by byte, as grouping keys.
    groups = (texts_of(_normalised(docs, with_text=True), pin(repeated.select("fingerprint")), ["fingerprint"])
              .groupBy("digest", "bare")
              .agg(F.max(F.struct("chars", (-F.col("doc_id")).alias("least"))).alias("best"), F.count(F.lit(1)).alias("group_size"))
              .select("digest", (-F.col("best.least")).alias("keep_id"), "group_size"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (signed.join(groups, "digest", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))
