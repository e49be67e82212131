"""Facet counts, labelled query facets and approximate collection summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.results import rank_within, top_n_per_group

FACET_FIELDS = ("category", "tags")


def facet_values(docs: DataFrame, keys: Sequence[str] = ("core",)) -> DataFrame:
    """``keys..., field, value``: each document's category and distinct tags, without nulls; values compare exactly."""
    return docs.select(*keys, F.inline(_facets_of_document()))


def _facets_of_document() -> Column:
    """``field, value`` of every facet value of a document, so that one scan counts all fields."""
    pair = lambda field: lambda x: F.struct(F.lit(field).alias("field"), x.alias("value"))
    known = lambda values: F.filter(values, lambda x: x.isNotNull())
    category = F.transform(known(F.array("category")), pair("category"))
    return F.concat(category, F.transform(known(F.array_distinct(F.coalesce("tags", F.array().cast("array<string>")))), pair("tags")))


def value_counts(docs: DataFrame, keys: Sequence[str] = ("core",)) -> DataFrame:
    """Documents per (keys, field, value) for category and for each distinct tag.

    Counting is a partial-then-final aggregation, so a hot value is combined map-side.
    """
    return facet_values(docs, keys).groupBy(*keys, "field", "value").agg(F.count(F.lit(1)).alias("count"))


def facet_order() -> list[Column]:
    return [F.col("count").desc(), F.col("value").asc()]


def facet_field(hit_docs: DataFrame, limit: int = 100, min_count: int = 1) -> DataFrame:
    """Top ``limit`` values per facet field over all hits: ``field, value, count, rank``."""
    counts = value_counts(hit_docs, keys=()).where(F.col("count") >= min_count)
    return (top_n_per_group(counts, ["field"], facet_order(), limit)
            .select("field", "value", "count", F.col("rank").cast("int").alias("rank")))


def facet_query(hit_docs: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Hits per labelled predicate in one aggregation; every label gets a row."""
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_l{i}") for i, pred in enumerate(labels.values())]
    wide = hit_docs.agg(*aggs)
    pairs = ", ".join(f"'{name}', _l{i}" for i, name in enumerate(labels))
    return wide.selectExpr(f"stack({len(labels)}, {pairs}) as (label, count)").select(
        "label", F.col("count").cast("bigint").alias("count"))


def collection_facets(docs: DataFrame) -> DataFrame:
    """Every category and tag value per core with its document count and rank."""
    counts = value_counts(docs, keys=("core",))
    return (rank_within(counts, ["core", "field"], facet_order())
            .select("core", "field", "value", "count", F.col("rank").cast("int").alias("rank")))


def approx_top_facets(docs: DataFrame, share: float = 0.0075, most: int = 2000, tracked: int = 20_000) -> DataFrame:
    """Frequent facet values per core: estimated counts above ``share`` of the core's documents.

    One pass keeps a sketch of at most ``tracked`` values for each core and
    field; an estimate is off by a small multiple of the values seen divided by
    ``tracked``.  The cut at 0.75% sits between the 1% that must be reported
    and the 0.5% that must not.
    """
    every = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("").alias("value")))  # counts the documents
    values = docs.select("core", F.inline(F.concat(every, _facets_of_document())))
    top = values.groupBy("core", "field").agg(F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k(value, {most}, {tracked})").alias("_top"))
    # One row for each core and field.
    per_core = top.groupBy("core").agg(F.sum(F.when(F.col("field").isNull(), F.col("_rows"))).alias("_n"), F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "_top"))).alias("_fields"))
    return (per_core.select("core", "_n", F.inline("_fields")).select("core", "_n", "field", F.inline("_top").alias("value", "count"))
            .where(F.col("count") >= F.col("_n") * F.lit(share))
            .select("core", "field", "value", F.col("count").cast("double").alias("count_est")))


def approx_value_quantiles(docs: DataFrame, columns: Sequence[str] = ("price", "views"),
                           qs: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Quantiles per core and column from a mergeable sketch (rank error <= n / accuracy)."""
    frames = []
    for c in columns:
        v = F.col(c).cast("double")
        frames.append(docs.where(v.isNotNull()).groupBy("core")
                      .agg(F.percentile_approx(v, list(qs), accuracy).alias("_vals"))
                      .select("core", F.lit(c).alias("column"),
                              F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                           F.col("_vals").alias("value")).alias("_z")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("core", "column", F.inline("_z")).select("core", "column", "q", "value")


def approx_vocabulary_size(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per (core, field)."""
    return (tokens.groupBy("core", "field")
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms")))
