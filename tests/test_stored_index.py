"""How a stored index lies on disk: what is built, updated and compacted moves little between tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quarry.operators import match
from quarry.operators.index import POSTING_COLUMNS, TextIndex, build_index, build_postings
from quarry.operators.scoring import relevance
from quarry.session import work_dir
from quarry.sources import snapshots
from quarry.sources.tables import open_collection


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bucket_of_file():
    return F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c\d+\.", 1)


@pytest.fixture(scope="module")
def built(spark, small_tables):
    docs, root = open_collection(spark, small_tables), work_dir(spark, "index")
    build_index(docs, root)
    return docs, root


def test_postings_of_a_document_lie_in_its_bucket(spark, built):
    docs, root = built
    files = spark.read.parquet(f"{snapshots.current(spark, root)}/postings").select("id", bucket_of_file().alias("bucket")).distinct()
    assert files.where("bucket = ''").count() == 0 and files.select("bucket").distinct().count() > 1
    assert files.groupBy("id").count().where("count > 1").count() == 0


def test_searches_of_the_buckets_equal_those_of_the_documents(spark, built):
    docs, root = built
    stored, fresh = TextIndex.load(spark, root), TextIndex.from_documents(docs)
    for search in (lambda i: relevance(i, "assets", "subject", "treboba zionain"), lambda i: match.pattern_query(i, "assets", "subject", "*ebo*", "wildcard")):
        rows = [sorted((r.id, round(r.score, 9)) for r in search(index).collect()) for index in (stored, fresh)]
        assert rows[0] == rows[1] != []
