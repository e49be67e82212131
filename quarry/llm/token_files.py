"""Token ids of a corpus as flat binary files with document offsets, made to be memory-mapped.

``write_token_files`` makes a folder holding, for each partition of the corpus
in ascending order of document id,

* ``NAME.ids``: the token ids of its documents, one after another, as flat
  little-endian unsigned integers (two bytes if the vocabulary fits, else four);
* ``NAME.docs``: little-endian 64-bit integers, the document ids and then the
  offsets of the documents in ``NAME.ids`` (one more than there are documents).

A missing document id is stored as the smallest 64-bit integer.

The returned :class:`TokenFiles` lists them with each file's base, the number
of ids in all files before it.  Document ``i`` of a file so starts at
``base + offsets[i]`` of the whole corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import shared_encoder

_NO_ID = -(1 << 63)


@dataclass(frozen=True)
class TokenFiles:
    folder: str
    dtype: str
    files: list[tuple[str, int, int]]  # name, base, number of documents


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, vocabulary_file: str, end_id: int, partitions: int | None = None,
                      special_tokens: bool = False) -> TokenFiles:
    """Encode every whole text, append ``end_id`` to each document and write the files to ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null
    text counts as empty (its document is the end id alone) and a repeated id
    stays as often as it occurs.  With ``special_tokens``, their strings inside a
    text become these tokens; else they are ordinary text.  ``folder`` is on storage that all executors
    reach.  A task that runs twice writes under another name the second time;
    only files of the run whose rows Spark accepted are listed.
    """
    spark = docs.sparkSession
    get = shared_encoder(spark, vocabulary_file, special_tokens)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, store, name = get(), None, uuid.uuid4().hex
        end = np.array([end_id], encoder.dtype).tobytes()
        ids, lengths = [], []
        for batch in batches:
            if store is None:
                store, path = _place(folder)
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{name}.ids")
            ids.append(pc.fill_null(batch.column(0), _NO_ID).to_numpy())
            texts = batch.column(1)
            for start in range(0, len(texts), 2000):
                found = encoder.encode(texts.slice(start, 2000))
                lengths.append(np.array([len(x) // encoder.dtype.itemsize + 1 for x in found], np.int64))
                out.write(b"".join(x + end for x in found))
        if store is None:
            return
        out.close()
        ids, offsets = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        with store.open_output_stream(f"{path}/{name}.docs") as side:
            side.write(np.concatenate([ids, offsets]).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"first": ids[:1], "name": [name], "docs": [len(ids)], "ids": offsets[-1:], "dtype": [encoder.dtype.str]})

    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id")
    # One row for each partition.
    rows = sorted(ordered.mapInArrow(write, "first long, name string, docs long, ids long, dtype string").collect(), key=lambda r: r.first)
    bases = accumulate((r.ids for r in rows), initial=0)
    return TokenFiles(folder, rows[0].dtype if rows else "<u2", [(r.name, base, r.docs) for r, base in zip(rows, bases)])


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array; mapped into memory where the storage is a mounted folder."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(spark: SparkSession, files: TokenFiles, summary: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """One row per document read from the files: ``doc_id, start, n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it.  With ``summary``,
    column ``summary`` has its value for the document's ids instead of them.
    """
    folder, dtype = files.folder, files.dtype

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids = _mapped(store, f"{path}/{row['name']}.ids", dtype)
                side = _mapped(store, f"{path}/{row['name']}.docs", "<i8")
                docs, offsets = side[:row["docs"]], side[row["docs"]:]
                for at in range(0, len(docs), 2000):
                    cuts = offsets[at:at + 2001]
                    each = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
                    last = pa.array(map(summary, each), pa.int64()) if summary else pa.array([x.astype(np.int64) for x in each], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(docs[at:at + 2000], mask=docs[at:at + 2000] == _NO_ID), pa.array(cuts[:-1] + row["base"]), pa.array(np.diff(cuts)), last],
                                                     ["doc_id", "start", "n_tokens", "summary" if summary else "ids"])

    listed = spark.createDataFrame(files.files, "name string, base long, docs long")
    last = "summary long" if summary else "ids array<long>"
    return (listed.repartition(max(1, len(files.files)), "name")
            .mapInArrow(read, f"doc_id long, start long, n_tokens long, {last}"))
