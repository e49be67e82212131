"""Marking query terms in stored text with HTML tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import PIECE_PATTERN

PRE_TAG = '<span style="background-color: #FFFF00">'
POST_TAG = "</span>"


def _pieces(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(PIECE_PATTERN), 0)


def highlight_column(col: Column, terms: Sequence[str], pre: str = PRE_TAG, post: str = POST_TAG) -> Column:
    """Wrap every whole token whose lower-cased form is in ``terms``; keep all other text.

    The value is split into token and separator pieces, each token piece is
    tested, and the pieces are joined again, so the original characters and
    case are kept and tags never nest.
    """
    wanted = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    marked = F.transform(_pieces(col), lambda p: F.when(F.array_contains(wanted, F.lower(p)),
                                                         F.concat(F.lit(pre), p, F.lit(post))).otherwise(p))
    return F.when(col.isNull(), col).otherwise(F.array_join(marked, ""))


def mark_count(col: Column, terms: Sequence[str]) -> Column:
    wanted = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    return F.coalesce(F.size(F.filter(_pieces(col), lambda p: F.array_contains(wanted, F.lower(p)))), F.lit(0))


def highlight(docs: DataFrame, terms: Sequence[str], fields: Sequence[str] = ("title", "subject"),
              pre: str = PRE_TAG, post: str = POST_TAG, only_marked: bool = True) -> DataFrame:
    """Highlight ``fields`` of ``docs``; adds ``marks`` (occurrences wrapped)."""
    terms = [t.lower() for t in terms]
    marks = None
    for f in fields:
        m = mark_count(F.col(f), terms)
        marks = m if marks is None else marks + m
    out = docs.withColumn("marks", marks.cast("int"))
    for f in fields:
        out = out.withColumn(f, highlight_column(F.col(f), terms, pre, post))
    if only_marked:
        out = out.where(F.col("marks") > 0)
    return out
