"""Near copies of texts by HyperMinHash sketches, each link confirmed on the full shingle sets.

A text's set holds its distinct runs of ``SHINGLE`` words.  Equal sets become one
row first, so copies never meet each other.  The sketch of a set has 128
registers; a register describes the smallest hash in its share of the hash
range by the number of leading zeros and the ten bits after the first one.
Bands of four registers are the keys under which similar sets meet.

Within a key, sets are not compared with each other but with the one of the
smallest id; the links found so join most copies.  What is left under a key in
different components is then compared by sketch in blocks of bounded size, so
that no link between them is lost.  A pair goes on to the full sets only if the
similarity that the sketches suggest, corrected for chance matches, can belong
to linked texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.joins import texts_of
from quarry.llm.words import WordHashes, shingles, tidy
from quarry.operators.components import connected_components
from quarry.session import pin

SHINGLE = 5
REGISTERS = 128
BAND = 4
#: Bits of a register after the leading one, and how often two different minima agree in a whole register.
MANTISSA = 10
CHANCE = 2.0 ** -MANTISSA / 3
#: Least number that stands in for a missing id.
NO_ID = 2**62
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set given by sorted hashes; 0 marks a register without any."""
    at = np.searchsorted(hashes, _EDGES)
    least = hashes[np.minimum(at, len(hashes) - 1)]
    used = (at < len(hashes)) & (least & np.uint64(127 << 57) == _EDGES)
    # As a float, a number is its leading bit's place and the bits that follow it.
    bits = ((least >> np.uint64(5)) % np.uint64(1 << 52) + np.uint64(1)).astype(np.float64).view(np.uint64)
    return np.where(used, (bits >> np.uint64(52 - MANTISSA)) - np.uint64(1022 << MANTISSA), 0).astype("<u2")


def similarity(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of a sketch with each of ``others``, and the number of registers it rests on."""
    filled = np.count_nonzero((one > 0) | (others > 0), axis=-1)
    equal = np.count_nonzero((one == others) & (one > 0), axis=-1)
    return (equal / np.maximum(filled, 1) - CHANCE) / (1 - CHANCE), filled


def _possible(one: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches allow a similarity of ``percent``: six standard deviations below it still count."""
    j = percent / 100
    found, filled = similarity(one, others)
    return found >= j - 6 * np.sqrt(j * (1 - j) / np.maximum(filled, 1))


def _sketches(docs: DataFrame) -> DataFrame:
    @tidy
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                ids, texts, nameless = batch.slice(at, 2000).columns
                sets = [shingles(x, SHINGLE, seen) for x in texts.to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "nameless": nameless, "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    "registers": pa.array([sketch(x).tobytes() if len(x) else None for x in sets], pa.binary())})

    return docs.select("doc_id", "text", "nameless").mapInArrow(sign, "doc_id long, nameless boolean, n_shingles long, digest binary, registers binary")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sketches allow a link."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS) for i in (2, 3))
                yield batch.select(["a", "b"]).filter(pa.array(_possible(x, y, percent)))

    sides = [sets.select(F.col("id").alias(c), F.col("registers").alias(f"_{c}")) for c in "ab"]
    return pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "_a", "_b").mapInArrow(keep, "a long, b long")


def _linked(one: bytes, other: bytes, percent: int) -> bool:
    """Whether two full sets have at least ``percent`` of their union in common."""
    x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, set`` of the documents whose ``id`` is listed."""

    @tidy
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                i, texts = batch.slice(at, 2000).columns
                yield pa.RecordBatch.from_arrays([i, pa.array([shingles(x, SHINGLE, seen).tobytes() for x in texts.to_pylist()], pa.binary())], ["id", "set"])

    texts = texts_of(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), pin(ids.select("id").distinct()), ["id"])
    return pin(texts.mapInArrow(whole, "id long, set binary").dropDuplicates(["id"]))


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are linked by their full sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [_linked(x.as_buffer(), y.as_buffer(), percent) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = pin(pairs)
    sets = _full_sets(docs, pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))))
    sides = [sets.select(F.col("id").alias(c), F.col("set").alias(f"_{c}")) for c in "ab"]
    return pin(pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "_a", "_b").mapInArrow(compare, "a long, b long"))


_TILE = ["key", "i", "j"]
_MEMBER = [*_TILE, "own", "band", "id", "label", "registers"]


def _likely_pairs(tile: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Places of two members of different components whose sketches allow a link, under the first band they share."""
    _, i, j, _, band, *_ = tile[0]
    own, ids, labels = (np.array([r[c] for r in tile]) for c in (3, 5, 6))
    registers = np.frombuffer(b"".join(r[7] for r in tile), "<u2").reshape(-1, REGISTERS)
    bands = registers.view("<u8")
    for k in range(len(tile)):
        other = np.flatnonzero((ids > ids[k]) & (labels != labels[k]) & ((own != own[k]) | (i == j)))
        if len(other):
            shared = (bands[other] == bands[k]) & (bands[k] > 0)
            other = other[(shared.argmax(axis=1) == band) & _possible(registers[k], registers[other], percent)]
            yield from ((k, x) for x in other.tolist())


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each tile, from rows sorted by tile."""
    tile: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if tile and row[:3] != tile[0][:3]:
                yield tile
                tile = []
            tile.append(row)
    if tile:
        yield tile


def _links_left(members: DataFrame, docs: DataFrame, percent: int, block: int) -> DataFrame:
    """Links ``a, b`` that join components whose sets share a key.

    ``members`` has ``key, band, id, label, registers`` and ``n``, the number of
    sets under the key.  Sets under a key are dealt into blocks of about
    ``block``; each two blocks, and each block with itself, are one tile.  The
    sketches first tell which members of a tile may have a link at all.  Only
    these come again with their full sets and are compared within the tile.
    Pairs never leave it, only links do, one for each two components.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for tile in _tiles(batches):
            found += [tile[k] for k in sorted({k for pair in _likely_pairs(tile, percent) for k in pair})]
            if len(found) > 5000:
                yield pa.RecordBatch.from_pylist([dict(zip(_MEMBER, r)) for r in found], schema)
                found = []
        yield pa.RecordBatch.from_pylist([dict(zip(_MEMBER, r)) for r in found], schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            root = {r[6]: r[6] for r in tile}
            links = []
            for k, x in _likely_pairs(tile, percent):
                one, other = tile[k][6], tile[x][6]
                while root[one] != one:
                    one = root[one]
                while root[other] != other:
                    other = root[other]
                if one != other and _linked(tile[k][8], tile[x][8], percent):
                    root[other] = one
                    links.append({"a": tile[k][5], "b": tile[x][5]})
            if links:
                yield pa.RecordBatch.from_pylist(links)

    parts = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.struct(F.least(o, own).alias("i"), F.greatest(o, own).alias("j")))
    dealt = members.withColumn("own", own).withColumn("tile", F.explode(tiles)).select("key", "tile.i", "tile.j", *_MEMBER[3:])
    schema = pa.schema([("key", pa.int64()), *((c, pa.int32()) for c in ("i", "j", "own", "band")), ("id", pa.int64()), ("label", pa.int64()), ("registers", pa.binary())])
    kinds = "key long, i int, j int, own int, band int, id long, label long, registers binary"
    likely = pin(dealt.repartition(*_TILE).sortWithinPartitions(*_TILE).mapInArrow(search, kinds))
    full = likely.join(_full_sets(docs, likely), "id").select(*_MEMBER, "set")
    return pin(full.repartition(*_TILE).sortWithinPartitions(*_TILE).mapInArrow(compare, "a long, b long"))


def near_copies(docs: DataFrame, percent: int = 85, block: int = 500) -> DataFrame:
    """Groups of texts linked by similar word runs.

    Words are runs of characters other than ``[\\x20\\x09-\\x0D]``, with A-Z
    folded.  Two texts are linked if at least ``percent`` (80 or more) in a
    hundred of all their distinct five-word runs are in both.  A text with
    fewer words is one run; a text without words, or a null, has no link.

    ``docs`` needs ``doc_id`` (unique or null) and ``text``; other columns are ignored.
    Returns a row for each row: ``doc_id, n_shingles, component_id, kept``.
    The component is named by the smallest id that links reach; that row stays.
    For a row without an id, a number from its text, 2**62 or more, stands in:
    it stays only if no row with an id is in its component, and of several
    such rows with equal texts one stays.
    """
    if percent < 80:
        raise ValueError("the bands are made for similarities of 80 percent and more")
    stand_in = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(NO_ID)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("doc_id"), "text", F.col("doc_id").isNull().alias("nameless"))
    signed = pin(_sketches(docs).withColumn("row", F.monotonically_increasing_id()))
    best = F.min(F.struct("doc_id", "row", "n_shingles", "registers")).alias("best")
    sets = pin(signed.where("n_shingles > 0").groupBy("digest").agg(best)
               .select("digest", F.col("best.doc_id").alias("id"), "best.row", "best.n_shingles", "best.registers"))
    # Of two different sets with 80 percent in common, the smaller has at least four runs.
    band = lambda i: F.substring("registers", i * 2 * BAND + 1, 2 * BAND)
    empty = F.lit(bytes(2 * BAND))
    keys = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.when(band(i) != empty, F.xxhash64(i, band(i))))
    keys = sets.where("n_shingles > 3").select("id", F.posexplode(keys).alias("band", "key")).where("key IS NOT NULL")
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = pin(keys.join(hubs, "key"))

    stars = shared.where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(_likely(stars, sets, percent), docs, percent)
    labels = connected_components(links)
    label = F.coalesce("label", "id")
    members = shared.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", label)
    mixed = members.groupBy("key").agg(F.min("label").alias("_x"), F.max("label").alias("_y")).where("_x < _y").select("key")
    more = _links_left(members.join(mixed, "key", "left_semi").join(sets.select("id", "registers"), "id"), docs, percent, block)
    final = connected_components(links.unionByName(more)).withColumnRenamed("node", "id")

    classes = sets.join(final, "id", "left").select("digest", F.coalesce("label", "id").alias("component_id"), F.col("row").alias("first_row"))
    component = F.coalesce("component_id", "doc_id")
    return (signed.join(classes, "digest", "left")
            .select(F.when(~F.col("nameless"), F.col("doc_id")).alias("doc_id"), "n_shingles", component.alias("component_id"),
                    ((component == F.col("doc_id")) & (~F.col("nameless") | (F.coalesce("first_row", "row") == F.col("row")))).alias("kept")))
