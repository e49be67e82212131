"""Ready-to-run jobs over a folder of collection tables.

Each job takes ``(spark, tables)`` where ``tables`` is a folder holding
``core_docs.parquet``, ``doc_feed.parquet``, ``doc_batches.parquet``,
``search_log.parquet``, ``field_decls.parquet`` and ``stop_terms.parquet``,
and returns a DataFrame.  Jobs that store something (indexes, snapshots,
stream state) write under the session's checkpoint folder.  Query
parameters are the example values below; every job reads the whole tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.functions.text import distinct_tokens
from quarry.operators import analysis, facets, highlight as hl, index as ix, ingest, match, schema, similar
from quarry.operators.categories import complete_categories
from quarry.operators.mentions import mentions_of
from quarry.operators.results import page, post_filter, post_sort, rank_all, sort_order, top_k
from quarry.operators import scoring
from quarry.plans import logs, query_strings, refresh, search as srch
from quarry.session import pin, share_package, work_dir
from quarry.sources import snapshots
from quarry.sources.tables import open_collection, read_table, collection_scan

# Example parameters of the jobs.
CORE = "assets"
FIELD = "subject"
WORDS = "treboba zionain"
SORT = [("price", False), ("published", True)]
RECENT = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _collection(spark: SparkSession, tables: str) -> srch.Collection:
    return srch.Collection.from_documents(open_collection(spark, tables))


def _ranked(matches: DataFrame) -> DataFrame:
    return rank_all(matches.select("id", "score"), sort_order(None)).select("rank", "id", "score")


def analyze_job(spark, tables):
    return analysis.analyze(open_collection(spark, tables)).select("core", "id", "field", "pos", "term")


def build_postings_job(spark, tables):
    return ix.build_postings(open_collection(spark, tables))


def term_stats_job(spark, tables):
    return ix.TextIndex.from_documents(open_collection(spark, tables)).every_term().select(
        "core", "field", "term", "df", "total_tf")


def field_stats_job(spark, tables):
    return ix.field_stats(open_collection(spark, tables)).select("core", "field", "n_docs", "avgdl")


def build_index_job(spark, tables):
    return ix.build_index(open_collection(spark, tables), work_dir(spark, "index"))


def index_search_job(spark, tables):
    """Build and store the index, then answer a search from what is stored."""
    root = work_dir(spark, "index")
    ix.TextIndex.from_documents(open_collection(spark, tables)).write(root, derive_statistics=True)
    return _ranked(scoring.relevance(ix.TextIndex.load(spark, root), CORE, FIELD, WORDS))


def index_wildcard_search_job(spark, tables):
    """Build and store the index, then find terms by letters in their middle in what is stored."""
    root = work_dir(spark, "index")
    ix.TextIndex.from_documents(open_collection(spark, tables)).write(root, derive_statistics=True)
    return match.pattern_query(ix.TextIndex.load(spark, root), CORE, FIELD, "*ebo*", "wildcard")


def collection_scan_job(spark, tables):
    return collection_scan(open_collection(spark, tables), CORE)


def term_query_job(spark, tables):
    c = _collection(spark, tables)
    return match.term_query(c.index, c.docs, CORE, FIELD, "Mebosi treboba")


def phrase_query_job(spark, tables):
    return match.phrase_query(_collection(spark, tables).index, CORE, FIELD, "treboba mebosi")


def sloppy_phrase_job(spark, tables):
    return match.phrase_query(_collection(spark, tables).index, CORE, FIELD, "treboba mebosi", slop=2)


def range_query_job(spark, tables):
    return match.range_query(open_collection(spark, tables), CORE, "price", 20.0, 100.0, True, False)


def prefix_query_job(spark, tables):
    return match.pattern_query(_collection(spark, tables).index, CORE, FIELD, "tre", "prefix")


def wildcard_query_job(spark, tables):
    return match.pattern_query(_collection(spark, tables).index, CORE, FIELD, "tr?b*a", "wildcard")


def regex_query_job(spark, tables):
    return match.pattern_query(_collection(spark, tables).index, CORE, FIELD, "t[a-z]+ba|me(bo)+si", "regex")


def default_query_job(spark, tables):
    c = _collection(spark, tables)
    return match.default_query(c.index, c.docs, CORE, FIELD, "  ", alt=("category", "pump"))


def bool_query_job(spark, tables):
    c = _collection(spark, tables)
    must = [match.term_query(c.index, c.docs, CORE, "subject", "treboba")]
    should = [match.term_query(c.index, c.docs, CORE, "title", "mebosi"),
              match.phrase_query(c.index, CORE, "subject", "treboba mebosi").select("id", "score")]
    must_not = [match.range_query(c.docs, CORE, "price", None, 5.0)]
    return match.bool_query(c.docs, CORE, must, should, must_not)


def min_should_match_job(spark, tables):
    c = _collection(spark, tables)
    words = ["treboba", "mebosi", "zionain", "tutrizai"]
    clauses = [match.term_query(c.index, c.docs, CORE, FIELD, w) for w in words]
    return match.min_should_match(clauses, "75%")


def filter_query_job(spark, tables):
    c = _collection(spark, tables)
    m = scoring.relevance(c.index, CORE, FIELD, WORDS)
    return match.filter_query(m, c.core(CORE), [F.col("in_stock")],
                              [match.range_query(c.docs, CORE, "price", 10.0, None)])


def post_filter_job(spark, tables):
    c = _collection(spark, tables)
    top = top_k(scoring.relevance(c.index, CORE, FIELD, WORDS), sort_order(None), 50)
    rows = srch._with_text(c, CORE, top.select("rank", "id", "score"), ["category", "price"])
    return post_filter(rows, F.col("price") < 100).select("rank", "id", "category", "price", "score")


def relevance_rank_job(spark, tables):
    return _ranked(scoring.relevance(_collection(spark, tables).index, CORE, FIELD, WORDS))


def clause_boost_job(spark, tables):
    return _ranked(scoring.clause_boost(_collection(spark, tables).index, CORE, WORDS, [("title", 2.0), ("subject", 1.0)]))


def dismax_job(spark, tables):
    return _ranked(scoring.dismax(_collection(spark, tables).index, CORE, WORDS, [("title", 2.0), ("subject", 1.0)], 0.3))


def phrase_boost_job(spark, tables):
    c = _collection(spark, tables)
    base = scoring.relevance(c.index, CORE, FIELD, WORDS)
    weights = {"title": 2.0, "subject": 1.0}
    phrases = {g: match.phrase_query(c.index, CORE, g, WORDS) for g in weights}
    return _ranked(scoring.phrase_boost(c.index, base, phrases, weights))


def boost_query_job(spark, tables):
    c = _collection(spark, tables)
    base = scoring.relevance(c.index, CORE, FIELD, WORDS)
    return _ranked(scoring.boost_query(base, match.term_query(c.index, c.docs, CORE, "category", "pump"), 2.0))


def boost_function_job(spark, tables):
    c = _collection(spark, tables)
    base = scoring.relevance(c.index, CORE, FIELD, WORDS)
    return _ranked(scoring.boost_function(base, c.core(CORE), scoring.popularity(F.col("views")), 1.0))


def sort_by_job(spark, tables):
    c = _collection(spark, tables)
    hits = scoring.relevance(c.index, CORE, FIELD, WORDS).join(c.core(CORE).select("id", "price", "published"), "id")
    return rank_all(hits, sort_order(SORT)).select("rank", "id", "price", "published")


def top_k_job(spark, tables):
    return top_k(scoring.relevance(_collection(spark, tables).index, CORE, FIELD, WORDS), sort_order(None), 500).select(
        "rank", "id", "score")


def page_job(spark, tables):
    return page(scoring.relevance(_collection(spark, tables).index, CORE, FIELD, WORDS), sort_order(None), 10, 30).select(
        "rank", "id", "score")


def post_sort_job(spark, tables):
    c = _collection(spark, tables)
    top = top_k(scoring.relevance(c.index, CORE, FIELD, WORDS), sort_order(None), 20)
    rows = srch._with_text(c, CORE, top.select("rank", "id", "score"), ["price"])
    return post_sort(rows, [("price", True)]).select("rank", "new_rank", "id", "score", "price")


def search_job(spark, tables):
    return srch.search(_collection(spark, tables), CORE, WORDS, FIELD, sort=[("price", False)], max_items=50,
                       post=F.col("category") == "pump")


def search_query_string_job(spark, tables):
    query = 'title:treboba^2 OR (treboba AND "treboba mebosi"~2) OR (zionain -category:valve) OR tu?riz*^0.5'
    return query_strings.search_query_string(_collection(spark, tables), CORE, query, "price:[10 TO *] AND NOT in_stock:false")


def search_page_job(spark, tables):
    return srch.search_page(_collection(spark, tables), CORE, WORDS, FIELD, F.col("in_stock"), None, 10, 30)


def search_next_job(spark, tables):
    """The page that follows the first ten matches, found from the last of them."""
    coll = _collection(spark, tables)
    wanted = CORE, WORDS, FIELD, F.col("in_stock"), None
    first = srch.search_next(coll, *wanted, None, 10).collect()
    return srch.search_next(coll, *wanted, max(first, key=lambda r: r["rank"], default=None), 20)


def search_highlight_job(spark, tables):
    return srch.search_highlight(_collection(spark, tables), CORE, WORDS, FIELD, F.col("in_stock"), None, 0, 10)


def search_boosted_job(spark, tables):
    res = srch.search_boosted(_collection(spark, tables), CORE, WORDS, [("title", 2.0), ("subject", 1.0)], 0.0,
                              F.col("price") >= 10, None, more_like_this=True)
    # The similar-document lists of the returned ids are delivered as a table.
    res.similar.write.parquet(work_dir(spark, "boosted-similar"))
    return res.rows


def search_with_similar_job(spark, tables):
    return srch.search_with_similar(_collection(spark, tables), CORE, WORDS, [("title", 2.0), ("subject", 1.0)], 0.0,
                                    F.col("price") >= 10)


def search_fuzzy_job(spark, tables):
    return srch.search_fuzzy(_collection(spark, tables), read_table(spark, tables, "stop_terms"), CORE, FIELD,
                             "Terboba", max_edits=2, prefix_len=1, max_expansions=50, transpositions=True)


def count_matches_job(spark, tables):
    return srch.count_matches(_collection(spark, tables), CORE, WORDS, FIELD, F.col("in_stock"))


def highlight_job(spark, tables):
    docs = open_collection(spark, tables).where(F.col("core") == CORE)
    return hl.highlight(docs, ["treboba", "mebosi"]).select("id", "title", "subject", "marks")


def facet_field_job(spark, tables):
    c = _collection(spark, tables)
    hits = c.core(CORE).join(scoring.relevance(c.index, CORE, FIELD, WORDS).select("id"), "id", "left_semi")
    return facets.facet_field(hits, 100, 1)


def facet_query_job(spark, tables):
    c = _collection(spark, tables)
    hits = c.core(CORE).join(scoring.relevance(c.index, CORE, FIELD, WORDS).select("id"), "id", "left_semi")
    price = F.col("price")
    labels = {"cheap": price < 20, "middle": (price >= 20) & (price < 100), "dear": price >= 100,
              "stocked": F.col("in_stock") == F.lit(True), "recent": F.col("published") >= F.lit(RECENT)}
    return facets.facet_query(hits, labels)


def collection_facets_job(spark, tables):
    return facets.collection_facets(open_collection(spark, tables))


def approx_top_facets_job(spark, tables):
    return facets.approx_top_facets(open_collection(spark, tables))


def approx_value_quantiles_job(spark, tables):
    return facets.approx_value_quantiles(open_collection(spark, tables))


def approx_vocabulary_size_job(spark, tables):
    return facets.approx_vocabulary_size(analysis.analyze(open_collection(spark, tables)))


def remove_stopwords_job(spark, tables):
    toks = analysis.analyze(open_collection(spark, tables)).select("core", "id", "field", "pos", "term")
    return analysis.remove_stopwords(toks, read_table(spark, tables, "stop_terms"))


PROJECT_SHAPE = StructType([StructField("id", StringType()), StructField("views", DoubleType()),
                            StructField("in_stock", StringType()), StructField("published", StringType()),
                            StructField("missing", DoubleType())])


def project_shape_job(spark, tables):
    return schema.project_shape(open_collection(spark, tables), PROJECT_SHAPE)


def discover_shape_job(spark, tables):
    return schema.discover_shape(read_table(spark, tables, "field_decls"))


def asset_mentions_job(spark, tables):
    """Where manuals, alerts and work orders name assets."""
    return mentions_of(open_collection(spark, tables), CORE, read_table(spark, tables, "stop_terms"), work_dir(spark, "names"))


def complete_categories_job(spark, tables):
    """Give every document a category, store the collection with them as a new version, and list them."""
    docs, root = open_collection(spark, tables), work_dir(spark, "categories")
    completed = pin(complete_categories(docs))
    version = snapshots.new_version_dir(root, "documents")
    docs.drop("category").join(completed.select("id", "category"), "id").select(*docs.columns).write.parquet(version)
    snapshots.commit(spark, root, version)
    return completed


def conform_types_job(spark, tables):
    shape = schema.discover_shape(read_table(spark, tables, "field_decls")).where(F.col("core") == CORE)
    # The declarations of one core: a small, fixed list read on the driver to build the projection.
    decls = [(r["name"], r["type"]) for r in shape.orderBy("position").select("name", "type").collect()]
    docs = open_collection(spark, tables).where(F.col("core") == CORE)
    return schema.conform_types(docs, decls)


def upsert_job(spark, tables):
    docs, rejected = ingest.upsert(open_collection(spark, tables), read_table(spark, tables, "doc_batches"), 1)
    rejected.write.parquet(work_dir(spark, "upsert-quarantine"))
    return docs


def ingest_table_job(spark, tables):
    docs, rejected = ingest.ingest_table(open_collection(spark, tables), read_table(spark, tables, "doc_batches"))
    root = work_dir(spark, "collection")
    rejected.write.parquet(f"{root}-quarantine")
    ingest.write_snapshot(docs, root)
    return ingest.read_snapshot(spark, root)


def ingest_json_job(spark, tables):
    feed = read_table(spark, tables, "doc_feed")
    # Parsed once and pinned: quarantine, type report and winners all read it.
    parsed = pin(ingest.parse_feed(feed))
    root = work_dir(spark, "collection")
    ingest.feed_rejections(parsed).write.parquet(f"{root}-quarantine")
    ingest.wrong_type_report(parsed).write.parquet(f"{root}-wrong-types")
    docs = ingest.replace_documents(open_collection(spark, tables), ingest.feed_winners(parsed))
    ingest.write_snapshot(docs, root)
    return ingest.read_snapshot(spark, root)


def _refreshed(spark, tables):
    """A collection that took the table batches and then the feed, in a folder of its own."""
    root = work_dir(spark, "collection")
    refresh.create_named(open_collection(spark, tables), root)
    refresh.add_batches(root, read_table(spark, tables, "doc_batches"))
    return refresh.add_feed(root, read_table(spark, tables, "doc_feed"))


def refresh_collection_job(spark, tables):
    return _refreshed(spark, tables)


def load_batches_job(spark, tables):
    root = work_dir(spark, "collection")
    refresh.create_named(open_collection(spark, tables), root)
    return refresh.load_batches(root, read_table(spark, tables, "doc_batches"))


def compact_index_job(spark, tables):
    return refresh.refreshed_index_summary(
        open_collection(spark, tables), read_table(spark, tables, "doc_batches"), read_table(spark, tables, "doc_feed"),
        work_dir(spark, "collection"), work_dir(spark, "index"))


def ranking_change_report_job(spark, tables):
    return refresh.ranking_changes(open_collection(spark, tables), _refreshed(spark, tables), read_table(spark, tables, "search_log"))


def document_history_job(spark, tables):
    return ingest.document_history(read_table(spark, tables, "doc_feed"))


def latest_versions_job(spark, tables):
    return ingest.latest_versions(ingest.parse_feed(read_table(spark, tables, "doc_feed")))


def snapshot_diff_job(spark, tables):
    return ingest.snapshot_diff(open_collection(spark, tables), read_table(spark, tables, "doc_batches"))


def feed_validation_report_job(spark, tables):
    return ingest.feed_validation_report(read_table(spark, tables, "doc_feed"))


def feed_schema_drift_job(spark, tables):
    return ingest.feed_schema_drift(read_table(spark, tables, "doc_feed"),
                                    read_table(spark, tables, "field_decls").select("core", "name"))


def incremental_index_update_job(spark, tables):
    docs = open_collection(spark, tables)
    batches = read_table(spark, tables, "doc_batches")
    root = work_dir(spark, "index")
    ix.TextIndex.from_documents(docs).write(root, derive_statistics=True)
    changed = ingest.snapshot_diff(docs, batches).where(F.col("status") != "unchanged").select("id")
    new_docs, _ = ingest.ingest_table(docs, batches)
    old_versions = docs.join(changed, "id", "left_semi")
    new_versions = new_docs.join(changed, "id", "left_semi")
    return ix.update_index(root, old_versions, new_versions).postings.select(*ix.POSTING_COLUMNS)


def more_like_this_job(spark, tables):
    index = _collection(spark, tables).index.of_core(CORE).pinned()
    seeds = top_k(scoring.relevance(index, CORE, FIELD, WORDS), sort_order(None), 5).select(
        F.lit(CORE).alias("core"), F.col("id").alias("seed_id"))
    return similar.similar_documents(index, seeds)


def related_for_all_job(spark, tables):
    c = _collection(spark, tables)
    seeds = c.docs.select("core", F.col("id").alias("seed_id"))
    return similar.similar_documents(c.index.pinned(), seeds)


def manuals_for_alerts_job(spark, tables):
    return similar.manuals_for_alerts(_collection(spark, tables).index.pinned())


def related_terms_job(spark, tables):
    return similar.related_terms(_collection(spark, tables).index, read_table(spark, tables, "stop_terms"))


def duplicate_subjects_job(spark, tables):
    return similar.duplicate_subjects(open_collection(spark, tables))


def duplicate_groups_job(spark, tables):
    return similar.duplicate_groups(open_collection(spark, tables))


def approx_near_duplicates_job(spark, tables):
    return similar.approx_near_duplicates(open_collection(spark, tables))


def fuzzy_expand_job(spark, tables):
    return logs.logged_fuzzy_expand(_collection(spark, tables).index, read_table(spark, tables, "search_log"))


def fuzzy_transpose_job(spark, tables):
    return logs.logged_fuzzy_expand(_collection(spark, tables).index, read_table(spark, tables, "search_log"),
                                    transpositions=True)


def spell_check_job(spark, tables):
    return logs.logged_spell_check(_collection(spark, tables).index, read_table(spark, tables, "search_log"))


def spell_suggest_job(spark, tables):
    return logs.logged_spell_suggest(_collection(spark, tables).index, read_table(spark, tables, "search_log"))


def did_you_mean_job(spark, tables):
    return logs.did_you_mean(_collection(spark, tables).index, read_table(spark, tables, "search_log"))


def fuzzy_widening_job(spark, tables):
    return logs.fuzzy_widening(_collection(spark, tables).index, read_table(spark, tables, "search_log"),
                               read_table(spark, tables, "stop_terms"))


def replay_counts_job(spark, tables):
    c = _collection(spark, tables)
    return logs.replay_counts(c.index, c.docs, read_table(spark, tables, "search_log"))


def zero_result_queries_job(spark, tables):
    c = _collection(spark, tables)
    return logs.zero_result_queries(c.index, c.docs, read_table(spark, tables, "search_log"))


def query_term_popularity_job(spark, tables):
    return logs.query_term_popularity(read_table(spark, tables, "search_log"))


def autocomplete_terms_job(spark, tables):
    return logs.autocomplete_terms(_collection(spark, tables).index)


def query_expansion_job(spark, tables):
    c = _collection(spark, tables)
    m = srch.query_expansion(c, read_table(spark, tables, "stop_terms"), CORE, "zionain", FIELD)
    return _ranked(m)


def results_page_bundle_job(spark, tables):
    return srch.results_page_bundle(_collection(spark, tables), CORE, WORDS, FIELD, None, None, 0, 10)


def _feed_stream(spark, tables, **options):
    from quarry.sources.tables import FEED_SCHEMA, stream_table, table_path
    return stream_table(spark, table_path(tables, "doc_feed"), FEED_SCHEMA, **options)


def _run_ingest_stream(spark, tables):
    from quarry.sources.tables import table_path
    from quarry.streaming import feed
    root = work_dir(spark, "live")
    stream = _feed_stream(spark, tables, bytes_per_batch=feed.batch_bytes(spark, table_path(tables, "core_docs")))
    feed.ingest_stream(open_collection(spark, tables), stream, root, f"{root}-checkpoint")
    return root


def ingest_stream_job(spark, tables):
    from quarry.streaming import feed
    return feed.live_collection(spark, _run_ingest_stream(spark, tables)).select(*ingest.COLLECTION_COLUMNS)


def stream_term_stats_job(spark, tables):
    from quarry.streaming import feed
    return feed.live_term_stats(spark, _run_ingest_stream(spark, tables))


def stream_facet_counts_job(spark, tables):
    from quarry.streaming import feed
    return feed.live_facet_counts(spark, _run_ingest_stream(spark, tables))


def stream_standing_queries_job(spark, tables):
    from quarry.streaming import feed
    share_package(spark)
    base = open_collection(spark, tables)
    queries = feed.saved_queries(read_table(spark, tables, "search_log"), ix.TextIndex.from_documents(base).vocabulary)
    queries = pin(queries)
    root = work_dir(spark, "standing")
    feed.run_feed_stream(_feed_stream(spark, tables), f"{root}-checkpoint",
                         lambda df, bid: feed.standing_queries_batch(queries, root, df, bid))
    return feed.standing_query_counts(spark, root)


def replay_search_log_job(spark, tables):
    c = _collection(spark, tables)
    return logs.replay_search_log(c.index, c.docs, read_table(spark, tables, "search_log"),
                                  read_table(spark, tables, "stop_terms"))
