"""Search services over one core of a collection.

Matching carries only ``(id, score)`` through the shuffles; document text is
fetched after the top-k or page is chosen, for those rows only.  Scoring
statistics always come from the whole core, so filters never change a score.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import distinct_tokens
from quarry.operators.analysis import stop_set
from quarry.operators.facets import facet_field
from quarry.operators.highlight import highlight
from quarry.operators.index import TextIndex
from quarry.operators.results import SortList, next_page, page, post_filter, sort_order, top_k
from quarry.operators.scoring import K1, B, add_scores, best_matches, bm25, dismax, empty_matches, relevance, scale
from quarry.operators.similar import similar_documents
from quarry.functions.distance import edit_distance
from quarry.session import pin

RESULT_COLUMNS = ("rank", "id", "title", "subject", "category", "price", "score")


@dataclass
class Collection:
    """A documents table and its text index."""

    docs: DataFrame
    index: TextIndex

    @classmethod
    def from_documents(cls, docs: DataFrame) -> "Collection":
        return cls(docs, TextIndex.from_documents(docs))

    def core(self, core: str) -> DataFrame:
        return self.docs.where(F.col("core") == F.lit(core))


def _sort_columns(sort: SortList | None) -> list[str]:
    return [c for c, _ in (sort or [])]


def _hits(coll: Collection, core: str, matches: DataFrame, filter_pred: Column | None,
          sort: SortList | None) -> DataFrame:
    """Matches with the columns needed to filter and sort them (nothing else)."""
    need = _sort_columns(sort)
    if filter_pred is None and not need:
        return matches
    docs = coll.core(core)
    if filter_pred is not None:
        docs = docs.where(F.coalesce(filter_pred, F.lit(False)))
    return matches.join(docs.select("id", *need), "id")


def _with_text(coll: Collection, core: str, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach document columns to the rows of a result; a page may hold every match."""
    return rows.join(coll.core(core).select("id", *columns), "id")


def search(coll: Collection, core: str, text: str | None, field: str = "subject", sort: SortList | None = None,
           max_items: int = 500, post: Column | None = None) -> DataFrame:
    """Match, order, keep the first ``max_items``, project, then post-filter those rows."""
    if not distinct_tokens(text):
        return coll.docs.sparkSession.createDataFrame(
            [], "rank bigint, id string, title string, subject string, category string, price double, score double")
    m = relevance(coll.index, core, field, text) if sort else best_matches(coll.index, core, field, text, max_items)
    top = top_k(_hits(coll, core, m, None, sort), sort_order(sort), max_items).select("rank", "id", "score")
    rows = _with_text(coll, core, top, ["title", "subject", "category", "price"])
    return post_filter(rows, post).select(*RESULT_COLUMNS)


def search_page(coll: Collection, core: str, text: str | None, field: str = "subject",
                filter_pred: Column | None = None, sort: SortList | None = None,
                start: int = 0, stop: int = 10) -> DataFrame:
    """Ranks ``(start, stop]`` (zero-based ``[start, stop)``) of the filtered, ordered matches."""
    if not (start is not None and stop is not None and 0 <= int(start) <= int(stop)):
        raise ValueError(f"page bounds must satisfy 0 <= start <= stop, got [{start}, {stop})")
    if not distinct_tokens(text):
        return coll.docs.sparkSession.createDataFrame(
            [], "rank bigint, id string, title string, subject string, category string, price double, score double")
    m = relevance(coll.index, core, field, text)
    rows = page(_hits(coll, core, m, filter_pred, sort), sort_order(sort), start, stop).select("rank", "id", "score")
    return _with_text(coll, core, rows, ["title", "subject", "category", "price"]).select(*RESULT_COLUMNS)


def search_next(coll: Collection, core: str, text: str | None, field: str = "subject", filter_pred: Column | None = None, sort: SortList | None = None,
                last: Mapping | None = None, size: int = 10) -> DataFrame:
    """The ``size`` filtered, ordered matches that follow ``last``, the last row of the page before; the first ones without it.

    Also returns the columns sorted by, which the next call needs of its ``last``.
    """
    columns = [*RESULT_COLUMNS, *(c for c in _sort_columns(sort) if c not in RESULT_COLUMNS)]
    m = relevance(coll.index, core, field, text)
    rows = next_page(_hits(coll, core, m, filter_pred, sort), sort, last, size).select("rank", "id", "score")
    return _with_text(coll, core, rows, [c for c in columns if c not in rows.columns]).select(*columns)


def search_highlight(coll: Collection, core: str, text: str | None, field: str = "subject",
                     filter_pred: Column | None = None, sort: SortList | None = None,
                     start: int = 0, stop: int = 10) -> DataFrame:
    """A page whose title and subject have every query token marked up."""
    rows = search_page(coll, core, text, field, filter_pred, sort, start, stop)
    return highlight(rows, distinct_tokens(text), ("title", "subject"), only_marked=False).select(*RESULT_COLUMNS)


def count_matches(coll: Collection, core: str, text: str | None, field: str = "subject",
                  filter_pred: Column | None = None) -> DataFrame:
    """One row: the number of filtered matches (0 for a blank query)."""
    m = relevance(coll.index, core, field, text)
    return _hits(coll, core, m.select("id"), filter_pred, None).agg(F.count(F.lit(1)).cast("bigint").alias("matches"))


@dataclass
class BoostedResult:
    rows: DataFrame
    similar: DataFrame | None


def search_boosted(coll: Collection, core: str, text: str | None, fields: Sequence[tuple[str, float]],
                   tie: float = 0.0, filter_pred: Column | None = None, sort: SortList | None = None,
                   more_like_this: bool = False, rows: int = 500) -> BoostedResult:
    """Dismax over weighted fields, pre-filtered and ordered; the best ``rows`` documents.

    With ``more_like_this`` the result also lists similar documents of each
    returned id over the same weighted fields.
    """
    index = coll.index.of_core(core).pinned() if more_like_this else coll.index  # similar documents read it many times
    m = dismax(index, core, text, fields, tie)
    top = top_k(_hits(coll, core, m, filter_pred, sort), sort_order(sort), rows).select("rank", "id", "score")
    similar = None
    if more_like_this:
        top = pin(top)
        seeds = top.select(F.lit(core).alias("core"), F.col("id").alias("seed_id"))
        similar = similar_documents(index, seeds, fields)
    return BoostedResult(top, similar)


def search_with_similar(coll: Collection, core: str, text: str | None, fields: Sequence[tuple[str, float]],
                        tie: float = 0.0, filter_pred: Column | None = None, sort: SortList | None = None,
                        rows: int = 500) -> DataFrame:
    """As :func:`search_boosted`, with each document's similar documents, best first, in column ``similar``."""
    found = search_boosted(coll, core, text, fields, tie, filter_pred, sort, more_like_this=True, rows=rows)
    ids = F.transform(F.sort_array(F.collect_list(F.struct("rank", "id"))), lambda x: x["id"])
    lists = found.similar.groupBy(F.col("seed_id").alias("id")).agg(ids.alias("similar"))
    return (found.rows.join(lists, "id", "left")
            .select("rank", "id", "score", F.coalesce("similar", F.array().cast("array<string>")).alias("similar")))


def fuzzy_terms(index: TextIndex, stop_terms: DataFrame | None, core: str, field: str, word: str,
                max_edits: int = 2, prefix_len: int = 0, max_expansions: int = 50,
                transpositions: bool = False) -> DataFrame:
    """Vocabulary terms of (core, field) within ``max_edits`` of one word: ``term, distance, df, rank``.

    The word is lower-cased and trimmed; an empty word or a stop word expands
    to nothing.  One pass over the vocabulary with a bounded built-in distance
    narrows the terms before any exact distance is computed.
    """
    spark = index.postings.sparkSession
    w = (word or "").strip().lower()
    if not w or not 0 <= max_edits <= 2:
        return spark.createDataFrame([], "term string, distance int, df bigint, rank int")
    vocab = index.vocabulary.where((F.col("core") == core) & (F.col("field") == field))
    if prefix_len > 0:
        vocab = vocab.where(F.substr("term", F.lit(1), F.lit(prefix_len)) == F.lit(w[:prefix_len]))
    bound = 2 * max_edits if transpositions else max_edits
    cand = (vocab.where(F.levenshtein(F.col("term"), F.lit(w), bound) >= 0)
            .withColumn("distance", edit_distance(F.lit(w), F.col("term"), transpositions))
            .where(F.col("distance") <= max_edits))
    if stop_terms is not None:
        stopped = stop_set(stop_terms, lang=None).where(F.col("term") == F.lit(w))
        # Empty when the word is a stop word; a semi-anti join keeps this inside the plan.
        cand = cand.withColumn("_w", F.lit(w)).join(stopped.select(F.col("term").alias("_w")), "_w", "left_anti")
    order = [F.col("distance").asc(), F.col("df").desc(), F.col("term").asc()]
    return top_k(cand.select("term", "distance", "df"), order, max_expansions).select(
        "term", F.col("distance").cast("int").alias("distance"), "df", F.col("rank").cast("int").alias("rank"))


def fuzzy_matches(index: TextIndex, core: str, field: str, word: str, expansions: DataFrame,
                  k1: float = K1, b: float = B) -> DataFrame:
    """Documents holding an expansion: ``id, score, best_term``.

    A document's score is the best weighted BM25 over its expansions, the
    weight being ``1 - distance / max(len(word), len(term))``.
    """
    w = (word or "").strip().lower()
    # At most max_expansions rows: safe to broadcast.
    exp = F.broadcast(expansions.select("term", "distance", "df"))
    stats = index.field_stats.where((F.col("core") == core) & (F.col("field") == field)).select("n_docs", "avgdl",
                                                                                             "core", "field")
    post = index.postings.where((F.col("core") == core) & (F.col("field") == field))
    scored = (post.join(exp, "term").join(F.broadcast(stats), ["core", "field"])
              .withColumn("idf", F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5)))
              .withColumn("wt", F.lit(1.0) - F.col("distance") / F.greatest(F.lit(len(w)), F.char_length("term")))
              .withColumn("s", F.col("wt") * bm25(F.col("tf"), F.col("dl"), F.col("idf"), F.col("avgdl"), k1, b)))
    return (scored.groupBy("id")
            .agg(F.max("s").alias("score"), F.min_by("term", F.struct((-F.col("s")).alias("a"), F.col("term").alias("b"))).alias("best_term")))


def search_fuzzy(coll: Collection, stop_terms: DataFrame | None, core: str, field: str, word: str,
                 max_edits: int = 2, prefix_len: int = 0, max_expansions: int = 50,
                 transpositions: bool = False, rows: int = 500) -> DataFrame:
    """Documents whose field holds a term near ``word``, ranked, at most ``rows``."""
    exp = fuzzy_terms(coll.index, stop_terms, core, field, word, max_edits, prefix_len, max_expansions, transpositions)
    m = fuzzy_matches(coll.index, core, field, word, exp)
    return top_k(m, sort_order(None), rows).select("rank", "id", "score", "best_term")


def results_page_bundle(coll: Collection, core: str, text: str | None, field: str = "subject",
                        filter_pred: Column | None = None, sort: SortList | None = None,
                        start: int = 0, stop: int = 10, facet_limit: int = 100) -> DataFrame:
    """One search screen from one shared match set: highlighted page, total count and facets.

    Rows carry a ``section`` ('page', 'count' or 'facet'); the match set is
    computed once and pinned, and all three sections read it.
    """
    m = relevance(coll.index, core, field, text)
    hits = pin(_hits(coll, core, m, filter_pred, sort))
    rows = page(hits, sort_order(sort), start, stop).select("rank", "id", "score")
    shown = highlight(_with_text(coll, core, rows, ["title", "subject"]), distinct_tokens(text),
                      only_marked=False)
    page_rows = shown.select(F.lit("page").alias("section"), "rank", "id", "title", "subject", "score",
                             F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"),
                             F.lit(None).cast("bigint").alias("count"))
    total = hits.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
        F.lit("count").alias("section"), F.lit(None).cast("bigint").alias("rank"), F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("value"), "count")
    hit_docs = coll.core(core).join(hits.select("id"), "id", "left_semi")
    facets = facet_field(hit_docs, facet_limit).select(
        F.lit("facet").alias("section"), F.col("rank").cast("bigint").alias("rank"), F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("double").alias("score"), "field", "value", "count")
    return page_rows.unionByName(total).unionByName(facets)


def query_expansion(coll: Collection, stop_terms: DataFrame, core: str, text: str | None, field: str = "subject",
                    feedback_docs: int = 10, added_terms: int = 10, weight: float = 0.5,
                    k1: float = K1, b: float = B) -> DataFrame:
    """Pseudo-relevance feedback: widen the query with its top documents' best terms, search again.

    Returns the second round's matches: ``id, score`` (relevance of the query
    plus ``weight`` times relevance of the added terms).
    """
    idx = coll.index
    q_terms = distinct_tokens(text)
    if not q_terms:
        return empty_matches(coll.docs.sparkSession)
    first = relevance(idx, core, field, text, k1, b)
    # At most feedback_docs rows.
    top = F.broadcast(top_k(first, sort_order(None), feedback_docs).select("id"))
    scope = (F.col("core") == core) & (F.col("field") == field)
    stats = idx.field_stats.where(scope).select("core", "field", "n_docs", "avgdl")
    fb = (idx.postings.where(scope & ~F.col("term").isin(q_terms)).join(top, "id", "left_semi")
          .join(stop_set(stop_terms, lang=None), "term", "left_anti"))
    weighted = (fb.join(idx.vocabulary.where(scope), ["core", "field", "term"])
                .join(F.broadcast(stats), ["core", "field"])
                .withColumn("idf", F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5)))
                .groupBy("term").agg((F.sum("tf") * F.first("idf")).alias("tw")))
    # The added terms: at most added_terms rows, safe to broadcast.
    added = F.broadcast(weighted.orderBy(F.col("tw").desc(), F.col("term").asc()).limit(added_terms).select("term"))
    post = idx.postings.where(scope).join(added, "term")
    tstats = (idx.vocabulary.where(scope).join(added, "term").join(F.broadcast(stats), ["core", "field"])
              .select("term", F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"),
                      "avgdl"))
    second = (post.join(F.broadcast(tstats), "term")
              .select("id", bm25(F.col("tf"), F.col("dl"), F.col("idf"), F.col("avgdl"), k1, b).alias("s"))
              .groupBy("id").agg(F.sum("s").alias("score")))
    return add_scores([first, scale(second, weight)]).where(F.col("score") > 0)
