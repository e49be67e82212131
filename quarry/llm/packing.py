"""Best-fit decreasing packing of documents into token sequences of a fixed length.

Only the number of pieces of each length matters to the packing, and a length
has at most ``capacity`` values.  So the plan is made from this small histogram
on the driver, whatever the number of documents, and it is the plan that
placing all pieces one by one, longest first, each into the fullest sequence
that still has room, would give.  Spark then numbers the pieces of each length
and looks up every piece's place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import shared_encoder
from quarry.llm.words import tidy
from quarry.session import pin


class OpenBins:
    """Sequences with room left, found by a segment tree over the remaining capacities.

    A node of the tree tells whether any open sequence has a remaining capacity
    in its range, so the tightest fit takes logarithmic time.  Sequences with
    equal room are kept as ranges of numbers.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.size)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _add(self, room: int, change: int) -> None:
        at = room + self.size
        while at:
            self.filled[at] += change
            at //= 2

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._add(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._add(room, -1)
        return self.ranges[room].pop()

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity that holds ``length``."""
        at = length + self.size
        if not self.filled[at]:
            while at > 1 and (at % 2 or not self.filled[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.filled[2 * at] else 2 * at + 1
        return at - self.size


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Each row ``(length, first, until, sequence, per_sequence, offset)`` places
    the pieces numbered ``first`` to ``until`` (exclusive, from 0 in each
    length): ``per_sequence`` of them in a row from ``offset`` on in each of the
    sequences from number ``sequence`` on.
    """
    bins, used, plan = OpenBins(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room = bins.tightest(length)
            if room is None:
                room, first = capacity, used
                many = -(-(total - done) // (capacity // length))
                used += many
            else:
                first, many = bins.take(room)
            each = room // length  # the next piece's tightest fit is the sequence just filled, while it has room
            full, rest = min(divmod(total - done, each), (many, 0))
            placed = full * each + rest
            plan.append((length, done, done + placed, first, each, capacity - room))
            bins.put(room - each * length, first, full)
            bins.put(room - rest * length, first + full, 1 if rest else 0)
            bins.put(room, first + full + (1 if rest else 0), many - full - (1 if rest else 0))
            done += placed
    return plan


def encode_pieces(docs: DataFrame, vocabulary_file: str, end_id: int, capacity: int, special_tokens: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids``.

    ``ids`` are packed little-endian unsigned integers: two bytes each if the
    vocabulary fits, else four.  A longer document is cut so that only its
    first piece may be shorter.  A null text counts as empty.
    """
    get = shared_encoder(docs.sparkSession, vocabulary_file, special_tokens)

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get()
        width = encoder.dtype.itemsize
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                rows = []
                for doc, raw in zip(some.column(0).to_pylist(), encoder.encode(some.column(1))):
                    raw += end
                    total = len(raw) // width
                    start, until = 0, total % capacity or capacity
                    piece = 0
                    while start < total:
                        rows.append((doc, piece, start, until - start, raw[start * width:until * width]))
                        piece, start, until = piece + 1, until, until + capacity
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored rows with a ``length`` from 1 to ``capacity``.

    ``pieces`` must read the same rows each time (a table, or a pinned frame).
    Sequences have no gaps: each begins at offset 0 and every piece starts
    where another ends.  Pieces of one length are numbered within buckets of
    their rows' hashes, whose counts are summed first, so a length that most
    pieces share is spread over many tasks.
    """
    spark = pieces.sparkSession
    key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024))
    rows = pieces.withColumn("_bucket", key)
    sizes = rows.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_bucket", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # At most one row for each length.
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_bins(counts, capacity), "length long, _first long, _until long, _sequence long, _each long, _offset long")
    # The places of a length in one row: what they hold is bounded by the capacity, not by the documents.
    places = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("_first", "_until", "_sequence", "_each", "_offset"))).alias("_places"))
    lookup = bases.join(F.broadcast(places), "length").select(
        "length", "_bucket", "_base",
        F.filter("_places", lambda p: (p["_until"] > F.col("_base")) & (p["_first"] < F.col("_base") + F.col("_n"))).alias("_places"))
    number = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")) - 1
    numbered = rows.withColumn("_number", number).join(lookup, ["length", "_bucket"]).withColumn("_number", F.col("_number") + F.col("_base"))
    place = F.filter("_places", lambda p: (p["_first"] <= F.col("_number")) & (F.col("_number") < p["_until"]))[0]
    step = F.col("_number") - F.col("_place._first")
    return (numbered.withColumn("_place", place)
            .withColumn("sequence_id", F.col("_place._sequence") + F.floor(step / F.col("_place._each")))
            .withColumn("offset", F.col("_place._offset") + step % F.col("_place._each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, vocabulary_file: str, end_id: int = 2, capacity: int = 1024,
                   special_tokens: bool = False) -> DataFrame:
    """Pack every whole text of ``docs`` (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset``; the ids
    of a sequence are its pieces' ids in order of offset.  Other columns are
    ignored, a null text counts as empty, and an empty table gives no rows.
    With ``special_tokens``, their strings inside a text become these tokens.
    """
    return pack(pin(encode_pieces(docs, vocabulary_file, end_id, capacity, special_tokens)), capacity)
