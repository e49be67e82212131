"""BM25 relevance and the ways scores are combined and boosted.

score_t = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))
idf     = ln(1 + (N - df + 0.5) / (df + 0.5))

``N`` and ``avgdl`` are the field statistics of the core, ``df`` comes from the
vocabulary; all statistics describe the whole core, never a filtered subset.
A *match frame* has one row per matching document: ``id, score``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarry.functions.text import distinct_tokens
from quarry.operators.index import TextIndex, grade_limits

K1 = 1.2
B = 0.75


def idf(df: Column, n_docs: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def bm25(tf: Column, dl: Column, idf_col: Column, avgdl: Column, k1: float = K1, b: float = B) -> Column:
    tf = tf.cast("double")
    return idf_col * tf * F.lit(k1 + 1.0) / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / avgdl))


def empty_matches(spark, extra: str = "") -> DataFrame:
    return spark.createDataFrame([], "id string, score double" + extra)


def field_statistics(index: TextIndex, core: str, field: str) -> DataFrame:
    """The single (core, field) statistics row: n_docs, avgdl."""
    return (index.field_stats.where((F.col("core") == core) & (F.col("field") == field))
            .select("core", "field", "n_docs", "avgdl"))


def term_idf(index: TextIndex, core: str, field: str, terms: Sequence[str]) -> DataFrame:
    """``term, df, idf`` for the given terms (at most ``len(terms)`` rows)."""
    vocab = index.vocabulary.where((F.col("core") == core) & (F.col("field") == field)
                                   & F.col("term").isin(list(terms)))
    stats = field_statistics(index, core, field)
    # Both sides are bounded: one statistics row, and one row per query term.
    return (vocab.join(F.broadcast(stats), ["core", "field"])
            .select("core", "field", "term", "df", idf(F.col("df"), F.col("n_docs")).alias("idf"), "n_docs", "avgdl"))


def term_scores(index: TextIndex, core: str, field: str, terms: Sequence[str],
                k1: float = K1, b: float = B) -> DataFrame:
    """``id, term, tf, dl, positions, score`` for every posting of the given terms."""
    terms = list(dict.fromkeys(terms))
    if not terms:
        return index.postings.sparkSession.createDataFrame(
            [], "id string, term string, tf bigint, dl bigint, positions array<int>, score double")
    post = index.postings.where((F.col("core") == core) & (F.col("field") == field)
                                & F.col("term").isin(terms))
    # The statistics side holds at most one row per query term.
    stats = F.broadcast(term_idf(index, core, field, terms))
    return (post.join(stats, ["core", "field", "term"])
            .select("id", "term", "tf", "dl", "positions",
                    bm25(F.col("tf"), F.col("dl"), F.col("idf"), F.col("avgdl"), k1, b).alias("score")))


def relevance(index: TextIndex, core: str, field: str, text: str | None,
              k1: float = K1, b: float = B) -> DataFrame:
    """Documents holding any distinct query token, scored by the BM25 sum."""
    terms = distinct_tokens(text)
    if not terms:
        return empty_matches(index.postings.sparkSession)
    return (term_scores(index, core, field, terms, k1, b)
            .groupBy("id").agg(F.sum("score").alias("score")))


def _needed_grades(words: dict[str, tuple[float, float]], counts: Sequence[Row], k: int, k1: float, b: float) -> dict[str, list[int]]:
    """For each common word, the grades of postings that a document of common words among the best ``k`` can have.

    ``words`` has each word's idf and mean field length.  The word whose own
    best ``k`` postings score highest gives a score that ``k`` documents reach.
    A posting is needed if it reaches that together with the best of all other
    common words.
    """
    def score(word: str, tf: float, dl: float) -> float:
        idf, avgdl = words[word]
        return idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

    best, reached, limits = {}, 0.0, {}
    for word in {r.term for r in counts}:
        rows = []
        for r in counts:
            if r.term == word:
                (low_tf, high_tf), (low_dl, high_dl) = grade_limits(r.grade)
                rows.append((score(word, low_tf, high_dl), score(word, high_tf, low_dl), r.n, r.grade))
        best[word], limits[word] = max(r[1] for r in rows), rows
        seen = 0
        for low, _, n, _ in sorted(rows, reverse=True):
            seen += n
            if seen >= k:
                reached = max(reached, low)
                break
    slack = 2e-6  # ranks go by scores rounded to six decimals
    others = lambda word: sum(x for w, x in best.items() if w != word)
    return {word: sorted(r[3] for r in rows if r[1] + others(word) >= reached - slack) for word, rows in limits.items()}


def best_matches(index: TextIndex, core: str, field: str, text: str | None, k: int, k1: float = K1, b: float = B) -> DataFrame:
    """Matches that include the ``k`` best ones of :func:`relevance`, with the same scores.

    On a complete stored index, postings of common words that cannot bring a
    document among the best ``k`` are left out.  If all words are common, their
    row groups are not even read.  The documents of the other words, which are
    few by definition, keep all their postings.  Documents below the best ``k``
    may be missing, or have too low a score.
    """
    terms = distinct_tokens(text)
    if index.grades is None or not terms or k < 1:
        return relevance(index, core, field, text, k1, b)
    scope = (F.col("core") == core) & (F.col("field") == field) & F.col("term").isin(terms)
    words = {r.term: (r.idf, r.avgdl) for r in term_idf(index, core, field, terms).collect()}  # one row for each word of the query
    needed = _needed_grades(words, index.grades.where(scope).collect(), k, k1, b)
    wanted = ~F.col("term").isin(list(needed))
    if rare := [w for w in words if w not in needed]:
        ids = index.postings.where(scope & F.col("term").isin(rare)).select("id").distinct().collect()  # few for each word: they are not common
        wanted = wanted | F.col("id").isin([r.id for r in ids])
    for word, grades in needed.items():
        wanted = wanted | ((F.col("term") == word) & F.col("grade").isin(grades))
    return relevance(replace(index, postings=index.graded.where(scope & wanted)), core, field, text, k1, b)


def scale(matches: DataFrame, weight: float) -> DataFrame:
    """Multiply every score of a match frame by ``weight``."""
    return matches.withColumn("score", F.col("score") * F.lit(float(weight)))


def add_scores(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of match frames; a document's score is the sum of its scores."""
    frames = list(frames)
    out = frames[0].select("id", "score")
    for f in frames[1:]:
        out = out.unionByName(f.select("id", "score"))
    return out.groupBy("id").agg(F.sum("score").alias("score"))


def clause_boost(index: TextIndex, core: str, text: str, clauses: Sequence[tuple[str, float]],
                 k1: float = K1, b: float = B) -> DataFrame:
    """Sum of per-field relevance, each field's clause multiplied by its weight."""
    return add_scores([scale(relevance(index, core, f, text, k1, b), w) for f, w in clauses])


def dismax(index: TextIndex, core: str, text: str | None, fields: Sequence[tuple[str, float]],
           tie: float = 0.0, k1: float = K1, b: float = B) -> DataFrame:
    """Per token: best weighted field score plus ``tie`` times the other fields' scores."""
    terms = distinct_tokens(text)
    if not terms:
        return empty_matches(index.postings.sparkSession)
    per_field = None
    for f, w in fields:
        s = term_scores(index, core, f, terms, k1, b).select("id", "term", (F.col("score") * F.lit(float(w))).alias("s"))
        per_field = s if per_field is None else per_field.unionByName(s)
    per_term = (per_field.groupBy("id", "term")
                .agg(F.max("s").alias("mx"), F.sum("s").alias("sm"))
                .select("id", (F.col("mx") + F.lit(float(tie)) * (F.col("sm") - F.col("mx"))).alias("s")))
    return per_term.groupBy("id").agg(F.sum("s").alias("score")).where(F.col("score") > 0)


def boost_query(matches: DataFrame, boost: DataFrame, weight: float = 1.0) -> DataFrame:
    """Add ``weight`` times a second query's score; the match set does not change."""
    b = boost.select("id", F.col("score").alias("_boost"))
    return (matches.join(b, "id", "left")
            .select("id", (F.col("score") + F.lit(float(weight)) * F.coalesce("_boost", F.lit(0.0))).alias("score")))


def boost_function(matches: DataFrame, docs: DataFrame, function: Column, weight: float = 1.0) -> DataFrame:
    """Add ``weight * function(document)`` to each match's score."""
    values = docs.select("id", function.alias("_fn"))
    return (matches.join(values, "id", "left")
            .select("id", (F.col("score") + F.lit(float(weight)) * F.coalesce("_fn", F.lit(0.0))).alias("score")))


def popularity(views: Column) -> Column:
    """ln(1 + views), null views counting as 0 (values above 2^53 as the nearest double)."""
    return F.log1p(F.coalesce(views.cast("double"), F.lit(0.0)))


def phrase_boost(index: TextIndex, base: DataFrame, phrase_scores: Mapping[str, DataFrame],
                 weights: Mapping[str, float]) -> DataFrame:
    """Base matches plus weighted phrase scores; only base documents are returned."""
    out = base.select("id", "score")
    for g, frame in phrase_scores.items():
        ps = frame.select("id", F.col("score").alias("_ps"))
        out = (out.join(ps, "id", "left")
               .select("id", (F.col("score") + F.lit(float(weights[g])) * F.coalesce("_ps", F.lit(0.0))).alias("score")))
    return out
