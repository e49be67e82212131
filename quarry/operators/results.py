"""Ordering, ranking, top-k, pages and post-processing of result rows.

Relevance order is ``round(score, 6)`` descending, then ``id`` ascending.  A
sort list orders by document columns (nulls last in both directions, strings
by code point) and then by ``id``.  Ranks are 1-based positions in that order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import pin

SortList = Sequence[tuple[str, bool]]


def relevance_order(score: str = "score", id_col: str = "id") -> list[Column]:
    return [F.round(F.col(score), 6).desc(), F.col(id_col).asc()]


def sort_order(sort: SortList | None, score: str = "score", id_col: str = "id") -> list[Column]:
    """Ordering columns for a sort list, or relevance order when it is empty."""
    if not sort:
        return relevance_order(score, id_col)
    cols = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in sort]
    return cols + [F.col(id_col).asc()]


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` without moving all rows to one task.

    The frame is range-partitioned and sorted by ``order``; each row gets its
    position inside its partition, and a tiny table of per-partition counts
    (one row per partition) gives each partition's offset.  The sorted frame
    is pinned to reliable storage first so both passes see the same rows.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_rk_part", F.spark_partition_id())
              .withColumn("_rk_mono", F.monotonically_increasing_id()))
    tagged = pin(tagged)
    local = F.col("_rk_mono") - F.shiftleft(F.col("_rk_part").cast("bigint"), 33)
    counts = tagged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.select(
        "_rk_part",
        F.coalesce(F.sum("_rk_n").over(Window.orderBy("_rk_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rk_off"))
    return (tagged.join(F.broadcast(offsets), "_rk_part")
            .withColumn(rank_col, (F.col("_rk_off") + local + 1).cast("bigint"))
            .drop("_rk_part", "_rk_mono", "_rk_off"))


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", offset: int = 0) -> DataFrame:
    """Number an already bounded frame (a top-k or a page) in ``order``."""
    return df.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint"))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 500, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank.

    ``orderBy().limit(k)`` plans as a top-k (each task keeps k rows), so no
    global sort of the matches happens.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    return number_rows(df.orderBy(*order).limit(k), order, rank_col)


def page(df: DataFrame, order: Sequence[Column], start: int, stop: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked in the half-open, zero-based slice ``[start, stop)``."""
    if start is None or stop is None or not (0 <= int(start) <= int(stop)):
        raise ValueError(f"page bounds must satisfy 0 <= start <= stop, got [{start}, {stop})")
    start, stop = int(start), int(stop)
    sliced = df.orderBy(*order).offset(start).limit(stop - start)
    return number_rows(sliced, order, rank_col, offset=start)


def comes_after(last: Mapping, sort: SortList | None, score: str = "score", id_col: str = "id") -> Column:
    """Whether a row stands behind ``last`` in the order of :func:`sort_order`; ``last`` holds the columns sorted by."""
    keys = [(F.col(c), last[c], ascending) for c, ascending in sort or []] or [(F.round(F.col(score), 6), F.round(F.lit(last[score]), 6), False)]
    later = F.lit(False)
    for column, value, ascending in reversed([*keys, (F.col(id_col), last[id_col], True)]):
        same = column.isNull() if value is None else F.coalesce(column == F.lit(value), F.lit(False))
        later = same & later
        if value is not None:  # nulls stand last in both directions
            later = later | column.isNull() | (column > F.lit(value) if ascending else column < F.lit(value))
    return F.coalesce(later, F.lit(False))


def next_page(df: DataFrame, sort: SortList | None, last: Mapping | None, size: int, rank_col: str = "rank") -> DataFrame:
    """The ``size`` rows behind row ``last`` of the page before; the first ones where it is None.

    However far the reader has come, each task keeps ``size`` rows at most;
    :func:`page` keeps all those before the page too.
    """
    if size < 0:
        raise ValueError("size must be >= 0")
    rest = df if last is None else df.where(comes_after(last, sort))
    order = sort_order(sort)
    return number_rows(rest.orderBy(*order).limit(size), order, rank_col, offset=last[rank_col] if last else 0)


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``n`` rows per group and a
    hot group cannot flood one task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows of each group, for groups of any size.

    Rows are numbered globally in (groups, order) with :func:`rank_all`; each
    group's first global number is then subtracted, so a group larger than one
    task's memory is still handled.
    """
    ranked = rank_all(df, [F.col(g).asc() for g in groups] + list(order), "_rw_global")
    starts = ranked.groupBy(*groups).agg(F.min("_rw_global").alias("_rw_start"))
    return (ranked.join(starts, list(groups))
            .withColumn(rank_col, (F.col("_rw_global") - F.col("_rw_start") + 1).cast("int"))
            .drop("_rw_global", "_rw_start"))


def post_filter(rows: DataFrame, predicate: Column | None) -> DataFrame:
    """Keep the rows where ``predicate`` is true (null counts as false)."""
    if predicate is None:
        return rows
    return rows.where(F.coalesce(predicate, F.lit(False)))


def post_sort(rows: DataFrame, sort: SortList, rank_col: str = "new_rank", id_col: str = "id") -> DataFrame:
    """Number already limited rows in another order, keeping the same rows."""
    return number_rows(rows, sort_order(sort, id_col=id_col), rank_col)
