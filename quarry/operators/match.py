"""Query clauses.  Each returns a match frame ``id, score`` (plus extras).

Term, phrase and sloppy-phrase clauses read postings; range and exact-value
clauses read document columns; pattern clauses (prefix, wildcard, regex)
first match the vocabulary, then fetch the postings of the matching terms.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from quarry.functions.text import distinct_tokens, tokenize
from quarry.operators.index import PIECE, TextIndex
from quarry.operators.scoring import K1, B, bm25, empty_matches, relevance, term_idf, term_scores

# Python workers receive this module's functions by value, so executors need
# no installed copy of the library to run its vectorized UDFs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _core_docs(docs: DataFrame, core: str) -> DataFrame:
    return docs.where(F.col("core") == F.lit(core))


def term_query(index: TextIndex, docs: DataFrame, core: str, field: str, value: str | None,
               k1: float = K1, b: float = B) -> DataFrame:
    """``field:value``.

    Tokenized fields need every token of ``value`` (BM25 sum of the tokens);
    ``category`` must equal ``value`` exactly; ``tags`` must contain it.  Exact
    matches score 1.0.
    """
    spark = docs.sparkSession
    if field in index.fields:
        terms = distinct_tokens(value)
        if not terms:
            return empty_matches(spark)
        return (term_scores(index, core, field, terms, k1, b)
                .groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.sum("score").alias("score"))
                .where(F.col("_n") == len(terms)).select("id", "score"))
    if value is None:
        return empty_matches(spark)
    d = _core_docs(docs, core)
    if field == "tags":
        pred = F.array_contains(F.col("tags"), F.lit(value))
    else:
        pred = F.col(field) == F.lit(value)
    return d.where(F.coalesce(pred, F.lit(False))).select("id", F.lit(1.0).alias("score"))


def match_all(docs: DataFrame, core: str) -> DataFrame:
    return _core_docs(docs, core).select("id", F.lit(1.0).alias("score"))


def _phrase_candidates(index: TextIndex, core: str, field: str, terms: Sequence[str]) -> DataFrame:
    """Documents holding every distinct phrase term, with a term -> positions map."""
    distinct = list(dict.fromkeys(terms))
    post = index.postings.where((F.col("core") == core) & (F.col("field") == field)
                                & F.col("term").isin(distinct))
    return (post.groupBy("core", "field", "id", "dl")
            .agg(F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("pos"))
            .where(F.size("pos") == len(distinct)))


def _exact_phrase_tf(pos: Column, terms: Sequence[str]) -> Column:
    """Start positions p with terms[i] at p + i, counted."""
    def shift_back(offset: int):
        return lambda x: x - F.lit(offset)

    starts = pos[terms[0]]
    for i, t in enumerate(terms[1:], start=1):
        starts = F.array_intersect(starts, F.transform(pos[t], shift_back(i)))
    return F.size(starts).cast("bigint")


def sloppy_count(positions: Sequence[Sequence[int]], slop: int) -> int:
    """Number of positions of the first term that start a match within ``slop``.

    ``positions[i]`` are the sorted positions of the phrase's i-th term.  A
    match assigns distinct positions p_i with max(p_i - i) - min(p_i - i) <= slop.
    For a start p_0 and each window [lo, lo + slop] holding p_0, offsets are
    filled greedily with the smallest free position; with equal-length windows
    ordered by offset this finds an assignment whenever one exists.
    """
    first = positions[0]
    count = 0
    for p0 in first:
        for lo in range(p0 - slop, p0 + 1):
            used = {p0}
            ok = True
            for i in range(1, len(positions)):
                cand = positions[i]
                j = bisect_left(cand, lo + i)
                hi = lo + i + slop
                while j < len(cand) and cand[j] <= hi and cand[j] in used:
                    j += 1
                if j >= len(cand) or cand[j] > hi:
                    ok = False
                    break
                used.add(cand[j])
            if ok:
                count += 1
                break
    return count


@pandas_udf(LongType())
def _sloppy_tf_udf(pos_lists: pd.Series, slop: pd.Series) -> pd.Series:
    return pd.Series([sloppy_count([list(p) for p in lists], int(s)) for lists, s in zip(pos_lists, slop)])


def phrase_query(index: TextIndex, core: str, field: str, text: str | None, slop: int = 0,
                 k1: float = K1, b: float = B) -> DataFrame:
    """Documents holding the phrase, exact (``slop`` 0) or within ``slop`` moves.

    The phrase counts as one term: tf is the number of matching start
    positions, idf the sum of the idf of its distinct terms.  Returns
    ``id, tf, score``.
    """
    spark = index.postings.sparkSession
    terms = tokenize(text)
    if not terms:
        return empty_matches(spark, ", tf bigint").select("id", "tf", "score")
    if slop < 0:
        raise ValueError("slop must be >= 0")
    cand = _phrase_candidates(index, core, field, terms)
    if slop == 0 or len(terms) == 1:
        tf = _exact_phrase_tf(F.col("pos"), terms)
    else:
        lists = F.array(*[F.col("pos")[t] for t in terms])
        tf = _sloppy_tf_udf(lists, F.lit(int(slop)))
    stats = term_idf(index, core, field, list(dict.fromkeys(terms)))
    # One row per distinct phrase term: safe to broadcast.
    phrase_stats = stats.groupBy("core", "field").agg(F.sum("idf").alias("idf"), F.first("avgdl").alias("avgdl"))
    scored = (cand.withColumn("tf", tf).where(F.col("tf") > 0)
              .join(F.broadcast(phrase_stats), ["core", "field"])
              .select("id", "tf", bm25(F.col("tf"), F.col("dl"), F.col("idf"), F.col("avgdl"), k1, b).alias("score")))
    return scored


def range_query(docs: DataFrame, core: str, field: str, lo=None, hi=None,
                include_lo: bool = True, include_hi: bool = True) -> DataFrame:
    """Documents whose ``field`` is not null and within the bounds (either may be open)."""
    c = F.col(field)
    pred = c.isNotNull()
    if lo is not None:
        pred = pred & ((c >= F.lit(lo)) if include_lo else (c > F.lit(lo)))
    if hi is not None:
        pred = pred & ((c <= F.lit(hi)) if include_hi else (c < F.lit(hi)))
    return _core_docs(docs, core).where(pred).select("id", F.lit(1.0).alias("score"))


def wildcard_to_like(pattern: str) -> str:
    """``?`` -> one character, ``*`` -> any run; everything else literal (escape ``\\``)."""
    out = []
    for ch in pattern:
        if ch == "?":
            out.append("_")
        elif ch == "*":
            out.append("%")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def required_piece(pattern: str, kind: str) -> str | None:
    """Three letters that every term fitting the pattern holds, a space standing for a term's ends; None if there are none for sure.

    Regexes with groups, alternatives or escapes are not looked into.
    """
    if kind == "wildcard":
        literals = re.split(r"[?*]", f" {pattern.lower()} ")
    elif kind == "like" and "\\" not in pattern:
        literals = re.split(r"[%_]", f" {pattern.lower()} ")
    elif kind == "regex" and not re.search(r"[\\(|]", pattern):
        plain = re.sub(r"\[[^\[\]]+\]", ".", pattern)
        plain = re.sub(r".(?:[*?+]|\{[^{}]*\})[?+]?", ".", plain, flags=re.S)
        literals = [] if re.search(r"[\[\]{}*?+]", plain) else re.split(r"[.^$]", f" {plain} ")
    else:
        literals = []
    longest = max(literals, key=len, default="")
    start = (len(longest) - PIECE) // 2  # few terms share their middle
    return longest[start:start + PIECE] if start >= 0 else None


def pattern_query(index: TextIndex, core: str, field: str, pattern: str, kind: str = "prefix") -> DataFrame:
    """Documents with a term fitting a prefix, a wildcard pattern, a LIKE pattern or a whole-term regex.

    The pattern is tested once per vocabulary term, not once per posting; the
    matching terms are then semi-joined to the postings.  On a stored index,
    only terms are tested that hold three letters which the pattern requires.
    """
    term = F.col("term")
    if kind == "prefix":
        pred = term.startswith(pattern.lower())
    elif kind == "wildcard":
        pred = term.like(wildcard_to_like(pattern.lower()))
    elif kind == "like":
        pred = term.like(pattern.lower())
    elif kind == "regex":
        pred = term.rlike(f"^(?:{pattern})$")
    else:
        raise ValueError(f"unknown pattern kind {kind!r}")
    scope = (F.col("core") == core) & (F.col("field") == field)
    piece = None if index.pieces is None or kind == "prefix" else required_piece(pattern, kind)
    known = index.vocabulary if piece is None else index.pieces.where(F.col("piece") == piece)
    terms = known.where(scope & pred).select("term")
    post = index.postings.where(scope)
    return (post.join(terms, "term", "left_semi")
            .select("id").distinct().select("id", F.lit(1.0).alias("score")))


def default_query(index: TextIndex, docs: DataFrame, core: str, field: str, text: str | None,
                  alt: tuple[str, str] | None = None) -> DataFrame:
    """Relevance of ``text``; when it has no token, the alternate query.

    ``alt`` is a ``(field, value)`` term query, or None for every document.
    """
    if distinct_tokens(text):
        return relevance(index, core, field, text)
    if alt is None:
        return match_all(docs, core)
    return term_query(index, docs, core, alt[0], alt[1])


def _tagged(frames: Sequence[DataFrame], kind: str, start: int) -> list[DataFrame]:
    return [f.select("id", "score", F.lit(kind).alias("_kind"), F.lit(start + i).alias("_clause"))
            for i, f in enumerate(frames)]


def bool_query(docs: DataFrame, core: str, must: Sequence[DataFrame] = (), should: Sequence[DataFrame] = (),
               must_not: Sequence[DataFrame] = ()) -> DataFrame:
    """Must / should / must-not combination; returns ``id, score, matched``.

    All clause matches are tagged and unioned, then one aggregation per
    document counts the must and should clauses it satisfies.
    """
    must, should, must_not = list(must), list(should), list(must_not)
    if not must and not should:
        base = _core_docs(docs, core).select("id", F.lit(0.0).alias("score"), F.lit(0).alias("matched"))
    else:
        tagged = _tagged(must, "must", 0) + _tagged(should, "should", len(must))
        union = tagged[0]
        for t in tagged[1:]:
            union = union.unionByName(t)
        agg = (union.groupBy("id")
               .agg(F.count_distinct(F.when(F.col("_kind") == "must", F.col("_clause"))).alias("_must"),
                    F.count_distinct(F.when(F.col("_kind") == "should", F.col("_clause"))).alias("_should"),
                    F.sum("score").alias("score")))
        cond = F.col("_must") == len(must)
        if not must:
            cond = cond & (F.col("_should") >= 1)
        base = agg.where(cond).select("id", "score", (F.col("_must") + F.col("_should")).cast("int").alias("matched"))
    for excl in must_not:
        base = base.join(excl.select("id"), "id", "left_anti")
    return base


def required_count(n: int, mm) -> int:
    """Number of optional clauses required by a minimum-should-match rule.

    ``k``, ``-k``, ``p%``, ``-p%`` or a list of ``(threshold, rule)`` pairs,
    where the last pair whose threshold is below ``n`` applies (all clauses
    are required when none does).  The result is clamped to ``[1, n]``.
    """
    if n <= 0:
        return 0
    if isinstance(mm, (list, tuple)):
        chosen = None
        for threshold, rule in mm:
            if int(threshold) < n:
                chosen = rule
        if chosen is None:
            return n
        mm = chosen
    s = str(mm).strip()
    if s.endswith("%"):
        p = int(s[:-1])
        if p < 0:
            r = n - (n * (-p)) // 100
        else:
            r = (n * p) // 100
    else:
        k = int(s)
        r = n + k if k < 0 else k
    return max(1, min(n, r))


def min_should_match(clauses: Sequence[DataFrame], mm) -> DataFrame:
    """Documents matching at least the required number of optional clauses."""
    clauses = list(clauses)
    r = required_count(len(clauses), mm)
    tagged = _tagged(clauses, "should", 0)
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    return (union.groupBy("id")
            .agg(F.count_distinct("_clause").alias("matched"), F.sum("score").alias("score"))
            .where(F.col("matched") >= r)
            .select("id", "score", F.col("matched").cast("int").alias("matched")))


def filter_query(matches: DataFrame, docs: DataFrame, predicates: Sequence[Column] = (),
                 clauses: Sequence[DataFrame] = ()) -> DataFrame:
    """Keep matches satisfying every predicate (null excludes) and clause; scores unchanged."""
    out = matches
    if predicates:
        pred = F.lit(True)
        for p in predicates:
            pred = pred & F.coalesce(p, F.lit(False))
        out = out.join(docs.where(pred).select("id"), "id", "left_semi")
    for c in clauses:
        out = out.join(c.select("id"), "id", "left_semi")
    return out
