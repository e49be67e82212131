"""Prepare a corpus for training: score, remove copies, mix the sources and pack.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents with the same columns; the last one
returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_copies import exact_copies
from quarry.llm.joins import texts_of
from quarry.llm.mixing import mix_sources
from quarry.llm.near_copies import near_copies
from quarry.llm.packing import pack_documents
from quarry.llm.quality_model import quality_scores
from quarry.llm.queries import vocabulary
from quarry.session import pin, share_package, work_dir


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_id`` that only equal rows share.

    It is the ``doc_id``.  Rows without one, and different rows with the same
    one, get a number made of the whole row, 2**62 or more.
    """
    whole = F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))
    unclear = pin(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(whole).alias("_a"), F.max(whole).alias("_b"))
                  .where("_a <> _b").select("doc_id", F.lit(True).alias("_unclear")))
    count = unclear.count()
    marked = docs.join(F.broadcast(unclear) if count <= 2_000_000 else unclear, "doc_id", "left") if count else docs.withColumn("_unclear", F.lit(None))
    number = F.shiftrightunsigned(whole, 2) + F.lit(2**62)
    return marked.select(*docs.columns, F.when(F.col("doc_id").isNull() | F.col("_unclear").isNotNull(), number).otherwise(F.col("doc_id")).alias("row_id"))


def _by_row(rows: DataFrame) -> DataFrame:
    """The rows under their ``row_id`` in place of the ``doc_id``."""
    return rows.withColumn("doc_id", F.col("row_id")).drop("row_id")


def _one_each(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row for each ``row_id`` of ``chosen``, a stored table that tells how many rows (``n``) share it."""
    single = texts_of(rows, chosen.where("n = 1").select("row_id"), ["row_id"])
    repeated = chosen.where("n > 1").select("row_id")
    return single if repeated.isEmpty() else single.unionByName(texts_of(rows, repeated, ["row_id"]).dropDuplicates(["row_id"]))


def _kept(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    chosen = verdicts.groupBy(F.col("doc_id").alias("row_id")).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("kept")
    return _one_each(rows, pin(chosen.select("row_id", "n"))).drop("row_id")


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model does not reject.

    A label whose id stands for different rows describes none of them for certain and is not learned from.
    """
    rows = _numbered(docs)
    scores = quality_scores(_by_row(rows), spark.read.parquet(f"{tables}/labels.parquet"))
    return texts_of(rows, pin(scores.where("predicted = 1").select(F.col("doc_id").alias("row_id")).distinct()), ["row_id"]).drop("row_id")


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of exact copies."""
    rows = _numbered(docs)
    return _kept(rows, exact_copies(_by_row(rows)))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, linked from 80 percent common word runs on."""
    rows = _numbered(docs)
    return _kept(rows, near_copies(_by_row(rows), percent=80))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as often as the mix takes them; a repeated document has a row for each time."""
    rows = _numbered(docs)
    repeats = pin(mix_sources(_by_row(rows)).groupBy(F.col("doc_id").alias("row_id"))
                  .agg(F.sum("repeats").alias("repeats"), F.count(F.lit(1)).alias("n")).where("repeats > 0"))
    return (_one_each(rows, repeats).join(repeats.drop("n"), "row_id").withColumn("repeats", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
            .select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of at most 1024 ids."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next one starts."""
    share_package(spark)
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
