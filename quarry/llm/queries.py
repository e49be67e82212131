"""Ready-to-run jobs over a folder of tables, ``(spark, tables_folder) -> DataFrame``.

The folder holds ``documents.parquet`` (``doc_id, text, lang, source``) and, for
the quality scores, ``labels.parquet`` (``doc_id, quality``).  Vocabularies are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import aligned_documents
from quarry.llm.exact_copies import exact_copies
from quarry.llm.fertility import fertility_rules
from quarry.llm.licenses import license_notices, license_texts
from quarry.llm.mixing import mix_sources
from quarry.llm.near_copies import near_copies
from quarry.llm.packing import pack_documents
from quarry.llm.quality_model import quality_scores
from quarry.llm.sharding import shard_records
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.session import pin, share_package, work_dir


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids_checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of token ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and list what the files hold: place, length and checksum of each document."""
    files = write_token_files(_documents(spark, tables), work_dir(spark, "tokens"), vocabulary("byte_bpe_50k.json"), end_id=2, special_tokens=True)
    return read_token_files(spark, files, ids_checksum).withColumnRenamed("summary", "ids_crc32")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, by a model of the labelled ones."""
    return quality_scores(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are exact copies, white space aside, and which of them stays."""
    return exact_copies(_documents(spark, tables))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by at least 85 percent common five-word runs."""
    return near_copies(_documents(spark, tables))


def document_licenses(spark: SparkSession, tables: str, license_folder: str | None = "/usr/share/common-licenses") -> DataFrame:
    """Every license notice and full license text in the documents, with its span.

    Debian systems keep the full texts of common licenses in ``license_folder``.
    Without such texts there the query fails, since documents that hold a full
    text would look as if they had none.  With None, only notices are looked for.
    """
    texts = license_texts(license_folder) if license_folder is not None else []
    if license_folder is not None and not texts:
        raise FileNotFoundError(f"no license texts in {license_folder}")
    return license_notices(_documents(spark, tables), texts=texts)


def document_fertility(spark: SparkSession, tables: str) -> DataFrame:
    """Length, repetition and vocabulary measures of every document, and whether they let it stay."""
    return fertility_rules(_documents(spark, tables), vocabulary("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    width = 2  # bytes of an id of this vocabulary

    def checksums(batches):
        import pyarrow as pa

        for batch in batches:
            at = batch.schema.get_field_index("ids")
            sums = pa.array([ids_checksum(np.frombuffer(x.as_buffer(), f"<u{width}")) for x in batch.column(at)], pa.int64())
            yield batch.set_column(at, "ids_crc32", sums)

    packed = pack_documents(_documents(spark, tables), vocabulary("byte_bpe_50k.json"), special_tokens=True)
    kinds = ", ".join("ids_crc32 long" if c == "ids" else f"{c} {kind}" for c, kind in packed.dtypes)
    return packed.mapInArrow(checksums, kinds)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document enters the mix of sources, and the words it brings."""
    return mix_sources(_documents(spark, tables)).select("doc_id", "size", "source_size", "target", "taken", F.col("repeats"))


def vocabulary_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two public vocabularies lie on each other in every document."""
    return aligned_documents(_documents(spark, tables), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; copies of a text lie together.

    A document's size is its text in UTF-8 and eight bytes for its id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = pin(_documents(spark, tables).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                                                F.xxhash64(text).alias("text_key")))
    return (shard_records(rows, 24, F.col("text_key"), F.col("size"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                    F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
