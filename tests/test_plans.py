"""Physical plans keep the properties the operators are built for."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.results import sort_order, top_k, top_n_per_group
from quarry.operators.scoring import relevance
from quarry.plans import search as srch
from quarry.sources.tables import open_collection


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_filter_and_column_pruning_reach_the_scan(spark, small_tables):
    coll = srch.Collection.from_documents(open_collection(spark, small_tables))
    p = plan(relevance(coll.index, "assets", "subject", "treboba zionain"))
    assert "EqualTo(core,assets)" in p
    # Only the queried text field is read and tokenized.
    scans = [line for line in p.split("\n") if "FileScan parquet" in line]
    assert scans and all("title" not in s for s in scans)


def test_top_k_is_a_bounded_sort(spark, small_tables):
    coll = srch.Collection.from_documents(open_collection(spark, small_tables))
    p = plan(top_k(relevance(coll.index, "assets", "subject", "treboba"), sort_order(None), 10))
    assert "TakeOrderedAndProject" in p
    assert "rangepartitioning" not in p.lower()


def test_top_n_per_group_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    p = plan(top_n_per_group(df, ["g"], [F.col("v").desc()], 5))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_page_rows_fetch_text_after_the_page(spark, small_tables):
    coll = srch.Collection.from_documents(open_collection(spark, small_tables))
    p = plan(srch.search_page(coll, "assets", "treboba", "subject", F.col("in_stock"), None, 0, 10))
    assert "TakeOrderedAndProject" in p
    assert "BroadcastHashJoin" in p
