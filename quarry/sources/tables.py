"""Opening the tables a collection is made of.

A *collection* is a documents table keyed by ``id`` with a ``core`` column
naming the core (index) each document belongs to.  ``title`` and ``subject``
are tokenized text fields; the other columns are matched whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, LongType,
                               StringType, StructField, StructType, TimestampType)

TEXT_FIELDS = ("title", "subject")

COLLECTION_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("core", StringType()),
    StructField("title", StringType()),
    StructField("subject", StringType()),
    StructField("category", StringType()),
    StructField("price", DoubleType()),
    StructField("weight", FloatType()),
    StructField("views", LongType()),
    StructField("in_stock", BooleanType()),
    StructField("published", TimestampType()),
    StructField("tags", ArrayType(StringType())),
    StructField("updated_at", TimestampType()),
])
COLLECTION_COLUMNS = tuple(f.name for f in COLLECTION_SCHEMA.fields)

FEED_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("core", StringType()),
    StructField("received_at", TimestampType()),
    StructField("doc", StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(root, name))


def open_collection(spark: SparkSession, root: str, name: str = "core_docs") -> DataFrame:
    """The committed documents, with the collection's columns in order."""
    return read_table(spark, root, name).select(*COLLECTION_COLUMNS)


def collection_scan(docs: DataFrame, core: str) -> DataFrame:
    """Every document of one core (exact, case-sensitive name) with score 1.0."""
    return docs.where(F.col("core") == F.lit(core)).withColumn("score", F.lit(1.0))


def stream_table(spark: SparkSession, path: str, schema: StructType, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """A streaming reader over a Parquet table given as a folder or a single file.

    A single file is addressed through a one-file glob so the file source can
    track it like any folder of arriving files.  A micro-batch takes as many
    files, in order, as make up ``bytes_per_batch``, and at least one: many
    small files then share the cost of a micro-batch and are read side by side.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if path.endswith(".parquet") and not os.path.isdir(path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)
