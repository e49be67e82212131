"""Token streams of the text fields (analyze) and stop-word removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import token_structs, trimmed
from quarry.sources.tables import TEXT_FIELDS


def field_tokens(docs: DataFrame, fields: Sequence[str] = TEXT_FIELDS, id_col: str = "id",
                 keys: Sequence[str] = ("core",)) -> DataFrame:
    """One row per (document, field) having tokens: ``keys..., id, field, toks, dl``.

    ``toks`` is the ordered array of ``struct(pos, term)``; ``dl`` its length.
    Each field is its own branch of a union, so a query on one field reads
    and tokenizes only that column.
    """
    schema = docs.schema
    out = None
    for f in fields:
        # The field name stays a plain literal, so a filter on it removes the
        # whole branch.  The one-element inline makes the tokens a generator
        # output, so the emptiness filter cannot be pushed under it and
        # tokenizing runs once per value.
        one = F.array(F.struct(token_structs(F.col(f), schema[f].dataType).alias("toks")))
        branch = (docs.select(*keys, id_col, F.lit(f).alias("field"), F.inline(one))
                  .where(F.size("toks") > 0))
        out = branch if out is None else out.unionByName(branch)
    return out.withColumn("dl", F.size("toks").cast("bigint"))


def analyze(docs: DataFrame, fields: Sequence[str] = TEXT_FIELDS, id_col: str = "id",
            keys: Sequence[str] = ("core",)) -> DataFrame:
    """One row per token occurrence: ``keys..., id, field, pos, term``."""
    return (field_tokens(docs, fields, id_col, keys)
            .select(*keys, id_col, "field", F.inline("toks")))


def stop_set(stop_terms: DataFrame, lang: str | None = "en") -> DataFrame:
    """Distinct stop words, lower-cased and trimmed (one column ``term``)."""
    words = stop_terms
    if lang is not None:
        words = words.where(F.col("lang") == lang)
    return words.select(F.lower(trimmed(F.col("term"))).alias("term")).where(F.col("term") != "").distinct()


def remove_stopwords(tokens: DataFrame, stop_terms: DataFrame, lang: str | None = "en") -> DataFrame:
    """Drop stop-word tokens, keeping the other rows (and their positions) unchanged.

    The stop list is a small fixed vocabulary; the anti join lets adaptive
    execution broadcast it once its runtime size is known.
    """
    return tokens.join(stop_set(stop_terms, lang), "term", "left_anti").select(*tokens.columns)
