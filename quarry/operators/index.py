"""Postings, vocabulary and field statistics: the search structures.

``postings``  core, field, term, id, tf, positions, dl
``vocabulary`` core, field, term, df, total_tf
``field_stats`` core, field, n_docs, avgdl, total_dl

They are ordinary DataFrames.  :class:`TextIndex` holds the three together,
either derived lazily from a documents table or read from a stored version
written by :func:`build_index`.  Stored postings lie in buckets of documents, as
the bucket of a posting follows from its id.  Each file is sorted by term, core
and field, so a query reads only the pages that can hold its terms.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.analysis import field_tokens
from quarry.sources import snapshots
from quarry.sources.tables import TEXT_FIELDS

POSTING_COLUMNS = ("core", "field", "term", "id", "tf", "positions", "dl")


def postings_from_tokens(ftoks: DataFrame) -> DataFrame:
    """Postings from :func:`field_tokens` rows.

    The aggregate runs partially in each task before the shuffle, so what
    crosses the network is one row per posting, not one per token.
    """
    return (ftoks.select("core", "field", "id", "dl", F.inline("toks"))
            .groupBy("core", "field", "term", "id", "dl")
            .agg(F.count(F.lit(1)).alias("tf"), F.sort_array(F.collect_list("pos")).alias("positions"))
            .select(*POSTING_COLUMNS))


def postings_within_rows(ftoks: DataFrame) -> DataFrame:
    """The same postings, for work on a whole collection whose ids are unique.

    All tokens of a document's field are in one row, so they are grouped there
    and nothing is sent between tasks.  Searches for a few terms are quicker
    with :func:`postings_from_tokens`, which drops the other tokens first.
    """
    keys = ("core", "field", "id", "dl")
    once = lambda name, value: F.inline(F.array(F.struct(value.alias(name))))  # a generator's output is computed once
    ordered = ftoks.select(*keys, once("t", F.sort_array(F.transform("toks", lambda t: F.struct(t["term"].alias("term"), t["pos"].alias("pos"))))))
    begins = F.filter(F.sequence(F.lit(0), F.size("t") - 1), lambda i: (i == 0) | (F.get("t", i)["term"] != F.get("t", i - 1)["term"]))
    runs = ordered.select(*keys, "t", once("at", begins))
    length = lambda start, i: F.coalesce(F.get("at", i + 1), F.size("t")) - start
    posting = lambda start, i: F.struct(F.get("t", start)["term"].alias("term"), length(start, i).cast("long").alias("tf"),
                                        F.slice("t", start + 1, length(start, i))["pos"].alias("positions"))
    return runs.select(*keys, F.inline(F.transform("at", posting))).select(*POSTING_COLUMNS)


def build_postings(docs: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """One posting per (core, field, term, id) with tf, sorted positions and field length."""
    return postings_from_tokens(field_tokens(docs, fields))


def term_stats(postings: DataFrame) -> DataFrame:
    """Vocabulary: document frequency and total frequency per (core, field, term)."""
    return (postings.groupBy("core", "field", "term")
            .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_tf")))


def field_stats_from_tokens(ftoks: DataFrame) -> DataFrame:
    """Documents with text and their token totals per (core, field)."""
    return (ftoks.groupBy("core", "field")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("dl").alias("total_dl"))
            .withColumn("avgdl", F.col("total_dl") / F.col("n_docs"))
            .select("core", "field", "n_docs", "avgdl", "total_dl"))


def field_stats_from_postings(postings: DataFrame) -> DataFrame:
    """Field statistics from postings of string fields.

    Each document with tokens has exactly one posting holding position 0
    (its first token), so those rows count documents and carry their length
    without regrouping postings by document.
    """
    firsts = postings.where(F.array_contains("positions", 0)).select("core", "field", "dl")
    return (firsts.groupBy("core", "field")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("dl").alias("total_dl"))
            .withColumn("avgdl", F.col("total_dl") / F.col("n_docs"))
            .select("core", "field", "n_docs", "avgdl", "total_dl"))


def field_stats(docs: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    return field_stats_from_tokens(field_tokens(docs, fields))


#: Classes of a posting's frequency and field length for each doubling of the value.
GRADE_STEPS = 4
_LENGTH_GRADES = 1000


def posting_grade() -> Column:
    """A class of similar ``tf`` and ``dl``, and so of similar scores, whatever the statistics of the collection are."""
    step = lambda c: F.floor(F.log2(F.col(c).cast("double")) * GRADE_STEPS + 1e-9)
    return (step("tf") * _LENGTH_GRADES + step("dl")).cast("int")


def grade_limits(grade: int) -> tuple[tuple[float, float], tuple[float, float]]:
    """Lowest and highest ``tf``, and lowest and highest ``dl``, of a class."""
    ends = lambda step: (2 ** (step / GRADE_STEPS) * (1 - 1e-6), 2 ** ((step + 1) / GRADE_STEPS) * (1 + 1e-6))
    return ends(grade // _LENGTH_GRADES), ends(grade % _LENGTH_GRADES)


#: Letters of the pieces by which patterns find terms.
PIECE = 3


def term_pieces(vocabulary: DataFrame) -> DataFrame:
    """Every run of three letters of each term, ``core, field, piece, term``; a space stands for either end of a term."""
    whole = F.concat(F.lit(" "), "term", F.lit(" "))
    runs = F.transform(F.sequence(F.lit(1), F.length("term")), lambda i: F.substring(whole, i, F.lit(PIECE)))
    return vocabulary.where(F.length("term") > 0).select("core", "field", F.explode(F.array_distinct(runs)).alias("piece"), "term")


def _write_sorted(table: DataFrame, path: str, *last: str, by: str = "term") -> None:
    """Write in order of core, field and term: a query reads only the parts whose ranges hold its terms.

    Ranges end between any two rows, so many tasks share a large core or a
    common term.
    """
    order = ("core", "field", by, *last)
    table.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)


#: Tokens whose postings one task sorts in memory, and the letters that make up so many.
BUCKET_TOKENS = 2_000_000
_BUCKET_LETTERS = 8 * BUCKET_TOKENS
_LEAST_BUCKETS = 8


def _bucket_number(amount: int | None, each: int) -> int:
    """A power of two, so that the buckets of a small table are unions of those of a larger one."""
    return 1 << (max(_LEAST_BUCKETS, -(-(amount or 0) // each)) - 1).bit_length()


def _postings_in_buckets(docs: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, int]:
    """Postings of documents that are sent to their buckets as texts, which are far smaller than their postings."""
    letters = sum((F.coalesce(F.length(F.col(f).cast("string")), F.lit(0)) for f in fields), F.lit(0))
    buckets = _bucket_number(docs.agg(F.sum(letters)).first()[0], _BUCKET_LETTERS)
    return postings_within_rows(field_tokens(docs.select("core", "id", *fields).repartition(buckets, "id"), fields)), buckets


def _write_postings(postings: DataFrame, version: str, buckets: int) -> None:
    """Store postings in buckets, each file in order of term, core, field, grade and id."""
    spark, name = postings.sparkSession, f"postings_{uuid.uuid4().hex}"
    (postings.select(*POSTING_COLUMNS, posting_grade().alias("grade")).write.option("compression", "zstd")
     .bucketBy(buckets, "id").sortBy("term", "core", "field", "grade", "id").saveAsTable(name, path=f"{version}/postings"))
    spark.sql(f"DROP TABLE {name}")  # the files stay
    snapshots.write_text(spark, f"{version}/buckets", str(buckets))


def _stored_buckets(spark: SparkSession, version: str) -> int | None:
    """In how many buckets the postings of a version lie; None where they are in no buckets."""
    return int(snapshots.read_text(spark, f"{version}/buckets")) if snapshots.exists(spark, f"{version}/buckets") else None


def _without(spark: SparkSession, version: str, removed: list[DataFrame]) -> DataFrame:
    """The postings of a version but for those of ``removed`` ids; only these ids are sent between tasks."""
    path, buckets = f"{version}/postings", _stored_buckets(spark, version)
    postings = spark.read.parquet(path)
    if not removed:
        return postings.select(*POSTING_COLUMNS)
    if buckets:
        name, columns = f"postings_{uuid.uuid4().hex}", ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in postings.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (id) INTO {buckets} BUCKETS LOCATION '{path}'")
        postings = spark.table(name)
        postings.schema  # resolves the table before its name is dropped
        spark.sql(f"DROP TABLE {name}")
    ids = removed[0]
    for more in removed[1:]:
        ids = ids.unionByName(more)
    return postings.select(*POSTING_COLUMNS).join(ids.hint("shuffle_hash"), "id", "left_anti").select(*POSTING_COLUMNS)


@dataclass
class TextIndex:
    """Postings, vocabulary and field statistics of one collection."""

    postings: DataFrame
    vocabulary: DataFrame
    field_stats: DataFrame
    fields: tuple[str, ...] = TEXT_FIELDS
    # True when every field is a plain string, so each document's first token is at position 0.
    string_fields: bool = True
    # True when the tables are read from storage and nothing is tokenized again.
    stored: bool = False
    # Of a complete stored version: the postings with their grade, and how many postings of each grade a common term has.
    graded: DataFrame | None = None
    grades: DataFrame | None = None
    # Of a complete stored version: the terms that hold each piece of three letters.
    pieces: DataFrame | None = None
    # Of an index derived from documents: their tokens, for work that needs every posting.
    tokens: DataFrame | None = None
    # Of an index derived from documents: these.
    docs: DataFrame | None = None
    # Of a stored version: in how many buckets its postings lie, if in any.
    buckets: int | None = None

    @classmethod
    def from_documents(cls, docs: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> "TextIndex":
        ftoks = field_tokens(docs, fields)
        postings = postings_from_tokens(ftoks)
        plain = all(docs.schema[f].dataType.typeName() == "string" for f in fields)
        return cls(postings, term_stats(postings), field_stats_from_tokens(ftoks), tuple(fields), plain, tokens=ftoks, docs=docs)

    def of_core(self, core: str) -> "TextIndex":
        """The part of the index that describes one core."""
        mine = lambda table: table.where(F.col("core") == core)
        return replace(self, postings=mine(self.postings), vocabulary=mine(self.vocabulary), field_stats=mine(self.field_stats),
                       tokens=None if self.tokens is None else mine(self.tokens), docs=None if self.docs is None else mine(self.docs))

    def every_posting(self) -> DataFrame:
        """All postings, derived in the way that is best for reading the whole collection."""
        return self.postings if self.tokens is None else postings_within_rows(self.tokens)

    def every_term(self) -> DataFrame:
        """The vocabulary, derived in the way that is best for reading all of it: tasks send terms, not postings."""
        return self.vocabulary if self.tokens is None else term_stats(self.every_posting())

    def with_terms(self, wanted: Column) -> "TextIndex":
        """The index of the terms for which ``wanted`` (of ``field`` and ``term``) is true, stored; their statistics are complete."""
        from quarry.session import pin
        if self.stored:
            return self
        postings = pin(self.postings.where(wanted))
        return replace(self, postings=postings, vocabulary=term_stats(postings), field_stats=pin(self.field_stats), stored=True, tokens=None, docs=None)

    def pinned(self) -> "TextIndex":
        """The same index materialized once, for jobs that read it in several plans.

        A batch job over a whole log joins postings, vocabulary and statistics
        in many branches; pinning tokenizes the documents once instead of once
        per branch.
        """
        from quarry.session import pin
        if self.stored:
            return self
        postings = pin(self.every_posting())
        if self.string_fields:
            return TextIndex(postings, pin(term_stats(postings)), pin(field_stats_from_postings(postings)),
                             self.fields, True, True)
        return TextIndex(postings, pin(self.vocabulary), pin(self.field_stats), self.fields, False, True)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "TextIndex":
        """The latest committed index under ``root``.

        A full version holds all postings; each later update version holds
        only the postings of changed documents and the ids whose old postings
        they replace, plus complete vocabulary and field statistics.  Updates
        are applied in commit order on top of the last full version.
        """
        versions = snapshots.committed(spark, root)
        if not versions:
            raise FileNotFoundError(f"no committed index under {root}")
        full = max(i for i, v in enumerate(versions) if v.rsplit("/", 1)[1].startswith("index-"))
        updates = versions[full + 1:]
        removed = [spark.read.parquet(f"{upd}/removed") for upd in updates]
        postings = _without(spark, versions[full], removed)
        for i, upd in enumerate(updates):
            postings = postings.unionByName(_without(spark, upd, removed[i + 1:]))
        latest = versions[-1]
        return cls(postings, spark.read.parquet(f"{latest}/vocabulary"), spark.read.parquet(f"{latest}/field_stats"), stored=True,
                   buckets=_stored_buckets(spark, versions[full]),
                   **({name: spark.read.parquet(f"{latest}/{table}") for name, table in (("graded", "postings"), ("grades", "grades"), ("pieces", "pieces"))}
                      if full == len(versions) - 1 else {}))

    def _in_buckets(self) -> tuple[DataFrame, int]:
        """All postings, those of a bucket's documents together, and the number of buckets."""
        if self.docs is not None:
            return _postings_in_buckets(self.docs, self.fields)
        needed = _bucket_number(self.field_stats.agg(F.sum("total_dl")).first()[0], BUCKET_TOKENS)
        if self.buckets and needed <= 2 * self.buckets:
            return self.postings, self.buckets
        return self.postings.repartition(needed, "id"), needed

    def write(self, root: str, derive_statistics: bool = False, after: int | None = None, common: int = 256) -> str:
        """Write all three tables into a new version folder, then commit it.

        The pieces of all terms are written too, for patterns that do not say
        how a term begins.

        A term's postings are sorted by their grade, and those of each grade are
        counted for terms with at least ``common`` documents, so that a search
        for the best few can tell which ones it need not read.

        With ``derive_statistics`` only the postings are computed from the
        documents (one tokenizing pass); vocabulary and field statistics are
        then aggregated from the stored postings.  ``after`` is the number of
        the version that this one builds on, if any.
        """
        spark = self.postings.sparkSession
        version = snapshots.new_version_dir(root, "index")
        postings, buckets = self._in_buckets()
        _write_postings(postings, version, buckets)
        vocabulary, fstats = self.vocabulary, self.field_stats
        stored = spark.read.parquet(f"{version}/postings")
        if derive_statistics and self.string_fields:
            vocabulary, fstats = term_stats(stored), field_stats_from_postings(stored)
        _write_sorted(vocabulary, f"{version}/vocabulary")
        fstats.coalesce(1).write.parquet(f"{version}/field_stats")
        terms = spark.read.parquet(f"{version}/vocabulary")
        _write_sorted(term_pieces(terms), f"{version}/pieces", "term", by="piece")
        often = terms.where(F.col("df") >= common).select("core", "field", "term")  # few of all terms, whatever the size
        grades = (stored.join(F.broadcast(often), ["core", "field", "term"], "left_semi")
                  .groupBy("core", "field", "term", "grade").agg(F.count(F.lit(1)).alias("n")))
        _write_sorted(grades, f"{version}/grades", "grade")
        snapshots.commit(spark, root, version, after)
        return version


def compact_index(spark: SparkSession, root: str) -> TextIndex:
    """Fold the stored updates into one complete version; searches may go on meanwhile.

    Does nothing if the latest version is complete.  Fails, and leaves the
    stored versions as they are, if an update is committed in the meantime.
    """
    number = snapshots.current_number(spark, root)
    current = TextIndex.load(spark, root)
    if not snapshots.current(spark, root).rsplit("/", 1)[1].startswith("index-"):
        current.write(root, derive_statistics=True, after=number)
    return TextIndex.load(spark, root)


def index_summary(docs: DataFrame, index: TextIndex) -> DataFrame:
    """Per core: documents, postings, distinct (field, term) pairs and tokens."""
    per_core_docs = docs.groupBy("core").agg(F.count(F.lit(1)).alias("docs"))
    per_core_postings = (index.postings.groupBy("core")
                         .agg(F.count(F.lit(1)).alias("postings"), F.sum("tf").alias("tokens")))
    per_core_terms = index.vocabulary.groupBy("core").agg(F.count(F.lit(1)).alias("terms"))
    return (per_core_docs.join(per_core_postings, "core", "left").join(per_core_terms, "core", "left")
            .select("core", "docs",
                    F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
                    F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms"),
                    F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens")))


def build_index(docs: DataFrame, root: str, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Build and commit the index of ``docs`` under ``root``; return the per-core summary.

    The summary is computed from the stored tables, so it also checks them.
    """
    TextIndex.from_documents(docs, fields).write(root, derive_statistics=True)
    stored = TextIndex.load(docs.sparkSession, root)
    return index_summary(docs, stored)


def write_update(root: str, removed_ids: DataFrame, new_docs: DataFrame, fields: Sequence[str], vocabulary: DataFrame,
                 fstats: DataFrame, after: int | None = None) -> str:
    """Commit an update version: only changed documents' postings are written."""
    spark = new_docs.sparkSession
    version = snapshots.new_version_dir(root, "update")
    removed_ids.select("id").distinct().write.parquet(f"{version}/removed")
    postings, buckets = _postings_in_buckets(new_docs, fields)
    _write_postings(postings, version, buckets)
    _write_sorted(vocabulary, f"{version}/vocabulary")
    fstats.coalesce(1).write.parquet(f"{version}/field_stats")
    snapshots.commit(spark, root, version, after)
    return version


def update_index(root: str, old_docs: DataFrame, new_docs: DataFrame,
                 fields: Sequence[str] = TEXT_FIELDS) -> TextIndex:
    """Apply changed documents to the committed index under ``root`` and commit the update.

    ``old_docs``: previous versions of changed or removed documents;
    ``new_docs``: their new versions.  Unchanged documents' postings are not
    rewritten.
    """
    spark = new_docs.sparkSession
    number = snapshots.current_number(spark, root)
    current = TextIndex.load(spark, root)
    updated = update_postings(current.postings, current.vocabulary, current.field_stats, old_docs, new_docs, fields)
    changed_ids = old_docs.select("id").unionByName(new_docs.select("id")).distinct()
    write_update(root, changed_ids, new_docs, fields, updated.vocabulary, updated.field_stats, number)
    return TextIndex.load(spark, root)


def update_postings(postings: DataFrame, vocabulary: DataFrame, fstats: DataFrame,
                    old_docs: DataFrame, new_docs: DataFrame,
                    fields: Sequence[str] = TEXT_FIELDS) -> TextIndex:
    """Replace the postings of changed documents only.

    ``old_docs`` are the previous versions of the changed (or removed)
    documents, ``new_docs`` their new versions (added or replaced).  Unchanged
    documents keep their postings rows; vocabulary and field statistics are
    corrected by the difference between the new and old versions.
    """
    changed_ids = old_docs.select("id").unionByName(new_docs.select("id")).distinct()
    old_tok = field_tokens(old_docs, fields)
    new_tok = field_tokens(new_docs, fields)
    new_post = postings_within_rows(new_tok)
    kept = postings.join(changed_ids, "id", "left_anti")
    postings2 = kept.select(*POSTING_COLUMNS).unionByName(new_post)

    old_post = postings_within_rows(old_tok)
    delta_vocab = (term_stats(new_post)
                   .unionByName(term_stats(old_post).select("core", "field", "term",
                                                           (-F.col("df")).alias("df"),
                                                           (-F.col("total_tf")).alias("total_tf"))))
    vocab2 = (vocabulary.select("core", "field", "term", "df", "total_tf").unionByName(delta_vocab)
              .groupBy("core", "field", "term")
              .agg(F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf"))
              .where(F.col("df") > 0))

    def _stat_rows(tok: DataFrame, sign: int) -> DataFrame:
        return (tok.groupBy("core", "field")
                .agg((F.count(F.lit(1)) * sign).alias("n_docs"), (F.sum("dl") * sign).alias("total_dl")))

    fstats2 = (fstats.select("core", "field", "n_docs", "total_dl")
               .unionByName(_stat_rows(new_tok, 1)).unionByName(_stat_rows(old_tok, -1))
               .groupBy("core", "field")
               .agg(F.sum("n_docs").alias("n_docs"), F.sum("total_dl").alias("total_dl"))
               .where(F.col("n_docs") > 0)
               .withColumn("avgdl", F.col("total_dl") / F.col("n_docs"))
               .select("core", "field", "n_docs", "avgdl", "total_dl"))
    return TextIndex(postings2, vocab2, fstats2, tuple(fields))
