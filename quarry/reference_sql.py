r"""Reference SQL for jobs whose result plain SQL can state (DuckDB dialect).

Each statement reads the tables as views named after them and uses the same
example parameters as :mod:`quarry.jobs` (core 'assets', field 'subject',
words 'treboba zionain').  Tests compare the Spark jobs with these
statements on small tables; ordered results are compared through their
``rank`` column.
"""

# Token occurrences of title and subject: maximal runs of letters and digits
# of the lower-cased text, numbered from 0.
TOKENS_CTE = r"""
tok_lists AS (
    SELECT core, id, 'title' AS field, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS toks FROM core_docs
    UNION ALL
    SELECT core, id, 'subject' AS field, regexp_extract_all(lower(subject), '[\p{L}\p{N}]+') AS toks FROM core_docs
),
tokens AS (
    SELECT core, id, field, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS term,
           CAST(len(toks) AS BIGINT) AS dl
    FROM tok_lists WHERE len(toks) > 0
),
postings AS (
    SELECT core, field, term, id, CAST(count(*) AS BIGINT) AS tf, list(pos ORDER BY pos) AS positions,
           any_value(dl) AS dl
    FROM tokens GROUP BY core, field, term, id
),
vocab AS (
    SELECT core, field, term, CAST(count(*) AS BIGINT) AS df, CAST(sum(tf) AS BIGINT) AS total_tf
    FROM postings GROUP BY core, field, term
),
fstats AS (
    SELECT core, field, CAST(count(*) AS BIGINT) AS n_docs, avg(len(toks)) AS avgdl
    FROM tok_lists WHERE len(toks) > 0 GROUP BY core, field
)
"""

# BM25 of every posting of the query words in (assets, subject).
BM25_CTE = r"""
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('treboba zionain'), '[\p{L}\p{N}]+')) AS term),
scored AS (
    SELECT p.id, p.term,
           ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl)) AS score
    FROM postings p JOIN q USING (term)
    JOIN vocab v USING (core, field, term) JOIN fstats s USING (core, field)
    WHERE p.core = 'assets' AND p.field = 'subject'
),
rel AS (SELECT id, sum(score) AS score FROM scored GROUP BY id)
"""

ANALYZE_SQL = "WITH " + TOKENS_CTE + "SELECT core, id, field, pos, term FROM tokens"
BUILD_POSTINGS_SQL = "WITH " + TOKENS_CTE + "SELECT core, field, term, id, tf, positions, dl FROM postings"
TERM_STATS_SQL = "WITH " + TOKENS_CTE + "SELECT core, field, term, df, total_tf FROM vocab"
FIELD_STATS_SQL = "WITH " + TOKENS_CTE + "SELECT core, field, n_docs, avgdl FROM fstats"
BUILD_INDEX_SQL = "WITH " + TOKENS_CTE + r"""
SELECT d.core, CAST(d.docs AS BIGINT) AS docs, CAST(coalesce(p.postings, 0) AS BIGINT) AS postings,
       CAST(coalesce(v.terms, 0) AS BIGINT) AS terms, CAST(coalesce(p.tokens, 0) AS BIGINT) AS tokens
FROM (SELECT core, count(*) AS docs FROM core_docs GROUP BY core) d
LEFT JOIN (SELECT core, count(*) AS postings, sum(tf) AS tokens FROM postings GROUP BY core) p USING (core)
LEFT JOIN (SELECT core, count(*) AS terms FROM vocab GROUP BY core) v USING (core)
"""
COLLECTION_SCAN_SQL = "SELECT *, 1.0::DOUBLE AS score FROM core_docs WHERE core = 'assets'"

TERM_QUERY_SQL = "WITH " + TOKENS_CTE + r""",
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('Mebosi treboba'), '[\p{L}\p{N}]+')) AS term),
scored AS (
    SELECT p.id, p.term,
           ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl)) AS score
    FROM postings p JOIN q USING (term)
    JOIN vocab v USING (core, field, term) JOIN fstats s USING (core, field)
    WHERE p.core = 'assets' AND p.field = 'subject'
)
SELECT id, sum(score) AS score FROM scored GROUP BY id HAVING count(*) = (SELECT count(*) FROM q)
"""

RELEVANCE_RANK_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score FROM rel
"""

TOP_K_SQL = "SELECT * FROM (" + RELEVANCE_RANK_SQL + ") WHERE rank <= 500"
PAGE_SQL = "SELECT * FROM (" + RELEVANCE_RANK_SQL + ") WHERE rank > 10 AND rank <= 30"

SORT_BY_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY d.price DESC NULLS LAST, d.published ASC NULLS LAST, d.id) AS BIGINT) AS rank,
       d.id, d.price, d.published
FROM rel JOIN core_docs d USING (id) WHERE d.core = 'assets'
"""

POST_SORT_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
top AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score
                       FROM rel) WHERE rank <= 20)
SELECT t.rank, CAST(row_number() OVER (ORDER BY d.price ASC NULLS LAST, t.id) AS BIGINT) AS new_rank,
       t.id, t.score, d.price
FROM top t JOIN core_docs d USING (id)
"""

POST_FILTER_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
top AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score
                       FROM rel) WHERE rank <= 50)
SELECT t.rank, t.id, d.category, d.price, t.score FROM top t JOIN core_docs d USING (id) WHERE d.price < 100
"""

FILTER_QUERY_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r"""
SELECT r.id, r.score FROM rel r JOIN core_docs d USING (id)
WHERE d.in_stock AND d.price IS NOT NULL AND d.price >= 10
"""

SEARCH_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
top AS (SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY d.price DESC NULLS LAST, r.id) AS BIGINT) AS rank, r.id, r.score
    FROM rel r JOIN core_docs d USING (id)) WHERE rank <= 50)
SELECT t.rank, t.id, d.title, d.subject, d.category, d.price, t.score
FROM top t JOIN core_docs d USING (id) WHERE d.category = 'pump'
"""

SEARCH_PAGE_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
ordered AS (
    SELECT CAST(row_number() OVER (ORDER BY round(r.score, 6) DESC, r.id) AS BIGINT) AS rank, r.id, r.score
    FROM rel r JOIN core_docs d USING (id) WHERE d.in_stock)
SELECT o.rank, o.id, d.title, d.subject, d.category, d.price, o.score
FROM ordered o JOIN core_docs d USING (id) WHERE o.rank > 10 AND o.rank <= 30
"""

COUNT_MATCHES_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r"""
SELECT CAST(count(*) AS BIGINT) AS matches FROM rel r JOIN core_docs d USING (id) WHERE d.in_stock
"""

CLAUSE_BOOST_SQL = "WITH " + TOKENS_CTE + r""",
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('treboba zionain'), '[\p{L}\p{N}]+')) AS term),
w AS (SELECT 'title' AS field, 2.0 AS weight UNION ALL SELECT 'subject', 1.0),
scored AS (
    SELECT p.id, w.weight * ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl)) AS score
    FROM postings p JOIN q USING (term) JOIN w USING (field)
    JOIN vocab v USING (core, field, term) JOIN fstats s USING (core, field)
    WHERE p.core = 'assets'
),
agg AS (SELECT id, sum(score) AS score FROM scored GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score FROM agg
"""

DISMAX_SQL = "WITH " + TOKENS_CTE + r""",
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('treboba zionain'), '[\p{L}\p{N}]+')) AS term),
w AS (SELECT 'title' AS field, 2.0 AS weight UNION ALL SELECT 'subject', 1.0),
scored AS (
    SELECT p.id, p.term, w.weight * ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl)) AS s
    FROM postings p JOIN q USING (term) JOIN w USING (field)
    JOIN vocab v USING (core, field, term) JOIN fstats s USING (core, field)
    WHERE p.core = 'assets'
),
per_term AS (SELECT id, term, max(s) + 0.3 * (sum(s) - max(s)) AS s FROM scored GROUP BY id, term),
agg AS (SELECT id, sum(s) AS score FROM per_term GROUP BY id HAVING sum(s) > 0)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score FROM agg
"""

BOOST_QUERY_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
agg AS (SELECT r.id, r.score + 2.0 * (CASE WHEN d.category = 'pump' THEN 1.0 ELSE 0.0 END) AS score
        FROM rel r JOIN core_docs d USING (id))
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score FROM agg
"""

BOOST_FUNCTION_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
agg AS (SELECT r.id, r.score + 1.0 * ln(1 + coalesce(CAST(d.views AS DOUBLE), 0)) AS score
        FROM rel r JOIN core_docs d USING (id))
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score FROM agg
"""

PHRASE_QUERY_SQL = "WITH " + TOKENS_CTE + r""",
hits AS (
    SELECT a.id, a.dl, CAST(count(*) AS BIGINT) AS tf
    FROM tokens a JOIN tokens b ON a.core = b.core AND a.field = b.field AND a.id = b.id AND b.pos = a.pos + 1
    WHERE a.core = 'assets' AND a.field = 'subject' AND a.term = 'treboba' AND b.term = 'mebosi'
    GROUP BY a.id, a.dl
),
st AS (
    SELECT sum(ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5))) AS idf, any_value(s.avgdl) AS avgdl
    FROM vocab v JOIN fstats s USING (core, field)
    WHERE v.core = 'assets' AND v.field = 'subject' AND v.term IN ('treboba', 'mebosi')
)
SELECT h.id, h.tf, st.idf * h.tf * 2.2 / (h.tf + 1.2 * (0.25 + 0.75 * h.dl / st.avgdl)) AS score FROM hits h, st
"""

RANGE_QUERY_SQL = r"""
SELECT id, 1.0::DOUBLE AS score FROM core_docs
WHERE core = 'assets' AND price IS NOT NULL AND price >= 20 AND price < 100
"""

PREFIX_QUERY_SQL = "WITH " + TOKENS_CTE + r"""
SELECT DISTINCT id, 1.0::DOUBLE AS score FROM tokens
WHERE core = 'assets' AND field = 'subject' AND starts_with(term, 'tre')
"""

WILDCARD_QUERY_SQL = "WITH " + TOKENS_CTE + r"""
SELECT DISTINCT id, 1.0::DOUBLE AS score FROM tokens
WHERE core = 'assets' AND field = 'subject' AND term LIKE 'tr_b%a'
"""

ASSET_MENTIONS_SQL = "WITH " + TOKENS_CTE + r""",
stops AS (SELECT DISTINCT lower(trim(term)) AS term FROM stop_terms WHERE term IS NOT NULL),
names AS (
    SELECT array_to_string(toks, ' ') AS name, len(toks) AS n, count(*) AS assets
    FROM tok_lists, (SELECT coalesce(list(term), []) AS words FROM stops)
    WHERE core = 'assets' AND field = 'title' AND len(list_filter(toks, lambda x: NOT list_contains(words, x))) > 0 GROUP BY ALL),
starts AS (SELECT id, core, field, toks, unnest(range(1, len(toks) + 1)) AS s FROM tok_lists WHERE core <> 'assets'),
found AS (
    SELECT t.id, t.core, t.field, t.s, t.s + l.n AS e, n.name, n.assets
    FROM starts t JOIN (SELECT DISTINCT n FROM names) l ON t.s + l.n <= len(t.toks) + 1
    JOIN names n ON n.name = array_to_string(t.toks[t.s:t.s + l.n - 1], ' '))
SELECT id, core, name, count(*) AS mentions, any_value(assets) AS assets FROM found f
WHERE NOT EXISTS (SELECT 1 FROM found g WHERE g.id = f.id AND g.field = f.field AND g.s <= f.s AND g.e >= f.e AND g.e - g.s > f.e - f.s)
GROUP BY id, core, name
"""

COMPLETE_CATEGORIES_SQL = "WITH " + TOKENS_CTE + r""",
clean AS (
    SELECT id, core, nullif(trim(regexp_replace(lower(category), '\s+', ' ', 'g')), '') AS category FROM core_docs),
words AS (SELECT c.id, c.category, t.term FROM tokens t JOIN clean c USING (id) WHERE t.field IN ('title', 'subject')),
model AS (SELECT category, term, count(*) AS n FROM words WHERE category IS NOT NULL GROUP BY ALL),
sizes AS (
    SELECT category, count(*) AS examples, coalesce((SELECT sum(n) FROM model m WHERE m.category = c.category), 0) AS n
    FROM clean c WHERE category IS NOT NULL GROUP BY category),
pairs AS (
    SELECT c.id, s.category, ln(s.examples / (SELECT sum(examples) FROM sizes)) AS prior, s.n + (SELECT count(DISTINCT term) FROM model) AS below
    FROM clean c, sizes s WHERE c.category IS NULL),
scored AS (
    SELECT p.id, p.category, any_value(p.prior) + coalesce(sum(ln((coalesce(m.n, 0) + 1) / p.below)) FILTER (w.term IS NOT NULL), 0) AS score
    FROM pairs p LEFT JOIN words w USING (id) LEFT JOIN model m ON m.category = p.category AND m.term = w.term GROUP BY p.id, p.category),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, category) = 1)
SELECT c.id, c.core, coalesce(c.category, b.category) AS category, b.score FROM clean c LEFT JOIN best b USING (id)
"""

INDEX_WILDCARD_SEARCH_SQL = WILDCARD_QUERY_SQL.replace("tr_b%a", "%ebo%")

REGEX_QUERY_SQL = "WITH " + TOKENS_CTE + r"""
SELECT DISTINCT id, 1.0::DOUBLE AS score FROM tokens
WHERE core = 'assets' AND field = 'subject' AND regexp_full_match(term, 't[a-z]+ba|me(bo)+si')
"""

DEFAULT_QUERY_SQL = "SELECT id, 1.0::DOUBLE AS score FROM core_docs WHERE core = 'assets' AND category = 'pump'"

REMOVE_STOPWORDS_SQL = "WITH " + TOKENS_CTE + r""",
stops AS (SELECT DISTINCT lower(trim(term)) AS term FROM stop_terms WHERE lang = 'en')
SELECT core, id, field, pos, term FROM tokens WHERE term NOT IN (SELECT term FROM stops)
"""

FACET_FIELD_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
hits AS (SELECT d.* FROM core_docs d JOIN rel USING (id)),
vals AS (
    SELECT 'category' AS field, category AS value FROM hits WHERE category IS NOT NULL
    UNION ALL
    SELECT 'tags', v FROM (SELECT DISTINCT id, unnest(tags) AS v FROM hits) WHERE v IS NOT NULL
),
counts AS (SELECT field, value, CAST(count(*) AS BIGINT) AS count FROM vals GROUP BY field, value)
SELECT * FROM (
    SELECT field, value, count, CAST(row_number() OVER (PARTITION BY field ORDER BY count DESC, value) AS INTEGER) AS rank
    FROM counts) WHERE rank <= 100
"""

FACET_QUERY_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
hits AS (SELECT d.* FROM core_docs d JOIN rel USING (id))
SELECT 'cheap' AS label, CAST(count(*) FILTER (WHERE price < 20) AS BIGINT) AS count FROM hits
UNION ALL SELECT 'middle', count(*) FILTER (WHERE price >= 20 AND price < 100) FROM hits
UNION ALL SELECT 'dear', count(*) FILTER (WHERE price >= 100) FROM hits
UNION ALL SELECT 'stocked', count(*) FILTER (WHERE in_stock) FROM hits
UNION ALL SELECT 'recent', count(*) FILTER (WHERE published >= TIMESTAMPTZ '2024-01-01 00:00:00+00') FROM hits
"""

COLLECTION_FACETS_SQL = r"""
WITH vals AS (
    SELECT core, 'category' AS field, category AS value FROM core_docs WHERE category IS NOT NULL
    UNION ALL
    SELECT core, 'tags', v FROM (SELECT DISTINCT core, id, unnest(tags) AS v FROM core_docs) WHERE v IS NOT NULL
),
counts AS (SELECT core, field, value, CAST(count(*) AS BIGINT) AS count FROM vals GROUP BY ALL)
SELECT core, field, value, count,
       CAST(row_number() OVER (PARTITION BY core, field ORDER BY count DESC, value) AS INTEGER) AS rank
FROM counts
"""

DISCOVER_SHAPE_SQL = r"""
SELECT core, name, type,
       CASE WHEN type = 'boolean' THEN 'BOOLEAN'
            WHEN type IN ('pdouble', 'pfloat', 'plong') THEN 'NUMBER'
            WHEN type = 'pdate' THEN 'DATETIME' ELSE 'STRING' END AS base_type,
       CAST(position AS INTEGER) AS position, indexed, stored
FROM (SELECT *, row_number() OVER (PARTITION BY core, name ORDER BY position) AS rn FROM field_decls)
WHERE rn = 1
"""

DUPLICATE_SUBJECTS_SQL = r"""
WITH d AS (SELECT core, id, subject FROM core_docs WHERE subject IS NOT NULL AND trim(subject) <> ''),
g AS (SELECT core, subject, min(id) AS group_id, CAST(count(*) AS BIGINT) AS group_size
      FROM d GROUP BY core, subject HAVING count(*) >= 2)
SELECT d.core, d.id, g.group_id, g.group_size FROM d JOIN g USING (core, subject)
"""

QUERY_TERM_POPULARITY_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_log),
t AS (SELECT DISTINCT core, request_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS term FROM r),
c AS (SELECT core, term, CAST(count(*) AS BIGINT) AS requests FROM t GROUP BY core, term)
SELECT * FROM (SELECT core, term, requests,
                      CAST(row_number() OVER (PARTITION BY core ORDER BY requests DESC, term) AS INTEGER) AS rank
               FROM c) WHERE rank <= 100
"""

SPELL_CHECK_SQL = "WITH " + TOKENS_CTE + r""",
r AS (SELECT DISTINCT ON (request_id) * FROM search_log),
w AS (SELECT DISTINCT core, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS word FROM r)
SELECT w.core, w.word, CAST(coalesce(v.df, 0) AS BIGINT) AS frequency, coalesce(v.df, 0) > 0 AS correct
FROM w LEFT JOIN vocab v ON v.core = w.core AND v.field = 'subject' AND v.term = w.word
"""

AUTOCOMPLETE_TERMS_SQL = "WITH " + TOKENS_CTE + r""",
v AS (SELECT core, term, df FROM vocab WHERE field = 'subject' AND length(term) >= 3),
p AS (SELECT core, term, df, substr(term, 1, 2) AS prefix FROM v
      UNION ALL SELECT core, term, df, substr(term, 1, 3) FROM v)
SELECT * FROM (SELECT core, prefix, term, df,
                      CAST(row_number() OVER (PARTITION BY core, prefix ORDER BY df DESC, term) AS INTEGER) AS rank
               FROM p) WHERE rank <= 5
"""

ZERO_RESULT_QUERIES_SQL = "WITH " + TOKENS_CTE + r""",
r AS (SELECT DISTINCT ON (request_id) *, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS toks,
             coalesce(query_field, 'subject') AS fld FROM search_log),
q AS (SELECT * FROM r WHERE len(toks) > 0),
found AS (
    SELECT DISTINCT q.request_id FROM q, unnest(q.toks) AS u(term)
    JOIN vocab v ON v.core = q.core AND v.field = q.fld AND v.term = u.term
    WHERE q.fld <> 'category'
    UNION
    SELECT q.request_id FROM q WHERE q.fld = 'category'
      AND EXISTS (SELECT 1 FROM core_docs d WHERE d.core = q.core AND d.category = trim(q.query_text))
)
SELECT core, array_to_string(toks, ' ') AS query, CAST(count(*) AS BIGINT) AS requests,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM q WHERE request_id NOT IN (SELECT request_id FROM found)
GROUP BY core, array_to_string(toks, ' ')
"""

HIGHLIGHT_SQL = r"""
WITH d AS (SELECT id, title, subject FROM core_docs WHERE core = 'assets'),
p AS (
    SELECT id, title, subject,
           regexp_extract_all(title, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS tp,
           regexp_extract_all(subject, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS sp
    FROM d
),
m AS (
    SELECT id,
        CASE WHEN title IS NULL THEN NULL ELSE array_to_string(list_transform(tp, lambda x: CASE WHEN lower(x) IN ('treboba', 'mebosi')
             THEN '<span style="background-color: #FFFF00">' || x || '</span>' ELSE x END), '') END AS title,
        CASE WHEN subject IS NULL THEN NULL ELSE array_to_string(list_transform(sp, lambda x: CASE WHEN lower(x) IN ('treboba', 'mebosi')
             THEN '<span style="background-color: #FFFF00">' || x || '</span>' ELSE x END), '') END AS subject,
        CAST(coalesce(len(list_filter(tp, lambda x: lower(x) IN ('treboba', 'mebosi'))), 0)
           + coalesce(len(list_filter(sp, lambda x: lower(x) IN ('treboba', 'mebosi'))), 0) AS INTEGER) AS marks
    FROM p
)
SELECT * FROM m WHERE marks > 0
"""

UPSERT_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM doc_batches WHERE batch_id = 1 AND id IS NOT NULL),
top AS (SELECT id, max(seq) AS seq FROM b GROUP BY id),
at_top AS (SELECT b.* FROM b JOIN top USING (id, seq)),
ok AS (SELECT id FROM at_top GROUP BY id HAVING count(*) = 1),
win AS (SELECT a.* FROM at_top a JOIN ok USING (id))
SELECT id, core, title, subject, category, price, weight, views, in_stock, published, tags, updated_at
FROM core_docs WHERE id NOT IN (SELECT id FROM win)
UNION ALL
SELECT id, core, title, subject, category, price, weight, views, in_stock, published, tags, updated_at FROM win
"""

INGEST_TABLE_SQL = UPSERT_SQL.replace("WHERE batch_id = 1 AND id IS NOT NULL", "WHERE id IS NOT NULL")

# Feed rows whose document is a JSON object, with the id of accepted rows.
FEED_CTE = r"""
feed AS (SELECT *, coalesce(try(json_type(doc)) = 'OBJECT', false) AS obj FROM doc_feed),
objs AS (SELECT * FROM feed WHERE obj),
accepted AS (
    SELECT DISTINCT seq, core, received_at, doc, json_extract_string(doc, '$.id') AS id FROM objs
    WHERE json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> ''
)
"""

LATEST_VERSIONS_SQL = "WITH " + FEED_CTE + r"""
SELECT id, arg_max(core, seq) AS core, max(seq) AS seq, arg_max(received_at, seq) AS received_at,
       CAST(count(DISTINCT seq) AS BIGINT) AS versions
FROM accepted GROUP BY id
"""

_WRONG_TYPE = r"""(
    coalesce(json_type(doc, '$.title') NOT IN ('VARCHAR', 'NULL'), false)
    OR coalesce(json_type(doc, '$.subject') NOT IN ('VARCHAR', 'NULL'), false)
    OR coalesce(json_type(doc, '$.category') NOT IN ('VARCHAR', 'NULL'), false)
    OR coalesce(json_type(doc, '$.price') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
    OR coalesce(json_type(doc, '$.weight') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
    OR coalesce(json_type(doc, '$.views') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
    OR coalesce(json_type(doc, '$.in_stock') NOT IN ('BOOLEAN', 'NULL'), false)
    OR coalesce(json_type(doc, '$.published') NOT IN ('VARCHAR', 'NULL')
                OR (json_type(doc, '$.published') = 'VARCHAR'
                    AND try_cast(json_extract_string(doc, '$.published') AS TIMESTAMPTZ) IS NULL), false)
    OR coalesce(json_type(doc, '$.updated_at') NOT IN ('VARCHAR', 'NULL')
                OR (json_type(doc, '$.updated_at') = 'VARCHAR'
                    AND try_cast(json_extract_string(doc, '$.updated_at') AS TIMESTAMPTZ) IS NULL), false)
    OR coalesce(json_type(doc, '$.tags') NOT IN ('ARRAY', 'NULL')
                OR (json_type(doc, '$.tags') = 'ARRAY'
                    AND len(list_filter(json_extract(doc, '$.tags[*]'), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) > 0), false)
)"""

FEED_VALIDATION_REPORT_SQL = "WITH " + FEED_CTE + r""",
oflags AS (
    SELECT DISTINCT seq,
           coalesce(json_type(doc, '$.id') = 'VARCHAR' AND json_extract_string(doc, '$.id') <> '', false) AS has_id,
           """ + _WRONG_TYPE + r""" AS wrong,
           len(list_filter(json_keys(doc), lambda k: k NOT IN
               ('id', 'core', 'title', 'subject', 'category', 'price', 'weight', 'views', 'in_stock',
                'published', 'tags', 'updated_at'))) > 0 AS unknown
    FROM objs
),
flags AS (
    SELECT f.seq, f.core, f.obj, coalesce(o.has_id, false) AS has_id, coalesce(o.wrong, false) AS wrong,
           coalesce(o.unknown, false) AS unknown,
           coalesce(min(f.received_at) OVER (ORDER BY f.seq RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               < f.received_at - INTERVAL 1 HOUR, false) AS late
    FROM feed f LEFT JOIN oflags o USING (seq)
)
SELECT core, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT seq) AS BIGINT) AS distinct_seq,
       CAST(count(DISTINCT seq) FILTER (WHERE NOT obj) AS BIGINT) AS malformed,
       CAST(count(DISTINCT seq) FILTER (WHERE obj AND NOT has_id) AS BIGINT) AS missing_id,
       CAST(count(DISTINCT seq) FILTER (WHERE wrong) AS BIGINT) AS wrong_type,
       CAST(count(DISTINCT seq) FILTER (WHERE unknown) AS BIGINT) AS unknown_keys,
       CAST(count(DISTINCT seq) FILTER (WHERE late) AS BIGINT) AS late
FROM flags GROUP BY core
"""

FEED_SCHEMA_DRIFT_SQL = "WITH " + FEED_CTE + r""",
o AS (SELECT DISTINCT seq, core, doc FROM objs),
kv AS (SELECT seq, core, key, json_type(json_extract(doc, '$."' || key || '"')) AS jt
       FROM (SELECT seq, core, doc, unnest(json_keys(doc)) AS key FROM o)),
typed AS (SELECT seq, core, key, CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean'
                                    WHEN jt = 'NULL' THEN 'null' WHEN jt = 'ARRAY' THEN 'array'
                                    WHEN jt = 'OBJECT' THEN 'object' ELSE 'number' END AS t FROM kv),
agg AS (SELECT core, key, CAST(count(DISTINCT seq) AS BIGINT) AS rows, list_sort(list(DISTINCT t)) AS types
        FROM typed GROUP BY core, key)
SELECT a.core, a.key, a.rows, a.types,
       EXISTS (SELECT 1 FROM field_decls d WHERE d.core = a.core AND d.name = a.key) AS declared
FROM agg a
"""

INGEST_JSON_SQL = "WITH " + FEED_CTE + r""",
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM accepted) WHERE rn = 1),
typed AS (
    SELECT id, core,
        CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN json_extract_string(doc, '$.title') END AS title,
        CASE WHEN json_type(doc, '$.subject') = 'VARCHAR' THEN json_extract_string(doc, '$.subject') END AS subject,
        CASE WHEN json_type(doc, '$.category') = 'VARCHAR' THEN json_extract_string(doc, '$.category') END AS category,
        CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(doc, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(doc, '$.weight') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(CAST(json_extract(doc, '$.weight') AS DOUBLE) AS FLOAT) END AS weight,
        CASE WHEN json_type(doc, '$.views') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract_string(doc, '$.views') AS BIGINT) END AS views,
        CASE WHEN json_type(doc, '$.in_stock') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.in_stock') AS BOOLEAN) END AS in_stock,
        CASE WHEN json_type(doc, '$.published') = 'VARCHAR'
             THEN try_cast(json_extract_string(doc, '$.published') AS TIMESTAMPTZ) END AS published,
        CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN CAST(json_extract(doc, '$.tags') AS VARCHAR[]) END AS tags,
        CASE WHEN json_type(doc, '$.updated_at') = 'VARCHAR'
             THEN try_cast(json_extract_string(doc, '$.updated_at') AS TIMESTAMPTZ) END AS updated_at
    FROM win
)
SELECT id, core, title, subject, category, price, weight, views, in_stock, published, tags, updated_at
FROM core_docs WHERE id NOT IN (SELECT id FROM typed)
UNION ALL SELECT * FROM typed
"""

SNAPSHOT_DIFF_SQL = r"""
WITH b AS (SELECT DISTINCT * FROM doc_batches WHERE id IS NOT NULL),
top AS (SELECT id, max(seq) AS seq FROM b GROUP BY id),
at_top AS (SELECT b.* FROM b JOIN top USING (id, seq)),
ok AS (SELECT id FROM at_top GROUP BY id HAVING count(*) = 1),
w AS (SELECT a.* FROM at_top a JOIN ok USING (id))
SELECT w.id,
       CASE WHEN d.id IS NULL THEN 'added'
            WHEN len(ch) = 0 THEN 'unchanged' ELSE 'replaced' END AS status,
       CASE WHEN d.id IS NULL THEN []::VARCHAR[] ELSE ch END AS changed
FROM (
    SELECT w.*, d.id AS did, list_filter([
        CASE WHEN w.category IS DISTINCT FROM d.category THEN 'category' END,
        CASE WHEN w.core IS DISTINCT FROM d.core THEN 'core' END,
        CASE WHEN w.id IS DISTINCT FROM d.id THEN 'id' END,
        CASE WHEN w.in_stock IS DISTINCT FROM d.in_stock THEN 'in_stock' END,
        CASE WHEN w.price IS DISTINCT FROM d.price THEN 'price' END,
        CASE WHEN w.published IS DISTINCT FROM d.published THEN 'published' END,
        CASE WHEN w.subject IS DISTINCT FROM d.subject THEN 'subject' END,
        CASE WHEN w.tags IS DISTINCT FROM d.tags THEN 'tags' END,
        CASE WHEN w.title IS DISTINCT FROM d.title THEN 'title' END,
        CASE WHEN w.updated_at IS DISTINCT FROM d.updated_at THEN 'updated_at' END,
        CASE WHEN w.views IS DISTINCT FROM d.views THEN 'views' END,
        CASE WHEN w.weight IS DISTINCT FROM d.weight THEN 'weight' END], lambda x: x IS NOT NULL) AS ch
    FROM w LEFT JOIN core_docs d USING (id)
) w LEFT JOIN core_docs d ON d.id = w.id
"""

PROJECT_SHAPE_SQL = r"""
SELECT id, CAST(views AS DOUBLE) AS views,
       CASE WHEN in_stock THEN 'true' WHEN NOT in_stock THEN 'false' END AS in_stock,
       strftime(published AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS published,
       CAST(NULL AS DOUBLE) AS missing
FROM core_docs
"""

CONFORM_TYPES_SQL = r"""
SELECT id, title, subject, category, price, CAST(weight AS DOUBLE) AS weight, views, in_stock, published,
       to_json(tags)::VARCHAR AS tags, updated_at
FROM core_docs WHERE core = 'assets'
"""

MIN_SHOULD_MATCH_SQL = "WITH " + TOKENS_CTE + r""",
q AS (SELECT unnest(['treboba', 'mebosi', 'zionain', 'tutrizai']) AS term),
scored AS (
    SELECT p.id, p.term,
           ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) * p.tf * 2.2
             / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl)) AS score
    FROM postings p JOIN q USING (term)
    JOIN vocab v USING (core, field, term) JOIN fstats s USING (core, field)
    WHERE p.core = 'assets' AND p.field = 'subject'
)
SELECT id, sum(score) AS score, CAST(count(DISTINCT term) AS INTEGER) AS matched
FROM scored GROUP BY id HAVING count(DISTINCT term) >= 3
"""

BOOL_QUERY_SQL = "WITH " + TOKENS_CTE + r""",
bm AS (
    SELECT p.field, p.term, p.id, p.tf, p.positions,
           ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) AS idf, p.dl, s.avgdl
    FROM postings p JOIN vocab v USING (core, field, term) JOIN fstats s USING (core, field)
    WHERE p.core = 'assets'
),
must AS (SELECT id, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
         FROM bm WHERE field = 'subject' AND term = 'treboba'),
should_title AS (SELECT id, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
                 FROM bm WHERE field = 'title' AND term = 'mebosi'),
ph AS (
    SELECT a.id, a.dl, a.avgdl, a.idf + b.idf AS idf,
           len(list_intersect(a.positions, list_transform(b.positions, lambda x: x - 1))) AS tf
    FROM bm a JOIN bm b ON a.id = b.id AND a.field = b.field
    WHERE a.field = 'subject' AND a.term = 'treboba' AND b.term = 'mebosi'
),
should_phrase AS (SELECT id, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score FROM ph WHERE tf > 0),
excluded AS (SELECT id FROM core_docs WHERE core = 'assets' AND price IS NOT NULL AND price <= 5)
SELECT m.id,
       m.score + coalesce(t.score, 0) + coalesce(f.score, 0) AS score,
       CAST(1 + (t.id IS NOT NULL)::INT + (f.id IS NOT NULL)::INT AS INTEGER) AS matched
FROM must m LEFT JOIN should_title t USING (id) LEFT JOIN should_phrase f USING (id)
WHERE m.id NOT IN (SELECT id FROM excluded)
"""

PHRASE_BOOST_SQL = "WITH " + TOKENS_CTE + "," + BM25_CTE + r""",
bm AS (
    SELECT p.field, p.term, p.id, p.positions, p.dl, s.avgdl, ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) AS idf
    FROM postings p JOIN vocab v USING (core, field, term) JOIN fstats s USING (core, field)
    WHERE p.core = 'assets' AND p.term IN ('treboba', 'zionain')
),
ph AS (
    SELECT a.field, a.id, a.dl, a.avgdl, a.idf + b.idf AS idf,
           len(list_intersect(a.positions, list_transform(b.positions, lambda x: x - 1))) AS tf
    FROM bm a JOIN bm b ON a.id = b.id AND a.field = b.field
    WHERE a.term = 'treboba' AND b.term = 'zionain'
),
ps AS (SELECT field, id, idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS s FROM ph WHERE tf > 0),
agg AS (
    SELECT r.id, r.score
           + 2.0 * coalesce((SELECT s FROM ps WHERE ps.field = 'title' AND ps.id = r.id), 0)
           + 1.0 * coalesce((SELECT s FROM ps WHERE ps.field = 'subject' AND ps.id = r.id), 0) AS score
    FROM rel r
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score FROM agg
"""

QUERY_EXPANSION_SQL = "WITH " + TOKENS_CTE + r""",
scope AS (
    SELECT p.*, ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) AS idf, s.avgdl
    FROM postings p JOIN vocab v USING (core, field, term) JOIN fstats s USING (core, field)
    WHERE p.core = 'assets' AND p.field = 'subject'
),
first AS (SELECT id, sum(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
          FROM scope WHERE term = 'zionain' GROUP BY id),
top AS (SELECT id FROM first ORDER BY round(score, 6) DESC, id LIMIT 10),
stops AS (SELECT DISTINCT lower(trim(term)) AS term FROM stop_terms),
cand AS (
    SELECT term, sum(tf * idf) AS tw FROM scope
    WHERE id IN (SELECT id FROM top) AND term <> 'zionain' AND term NOT IN (SELECT term FROM stops)
    GROUP BY term
),
added AS (SELECT term FROM cand ORDER BY tw DESC, term LIMIT 10),
second AS (SELECT id, sum(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
           FROM scope WHERE term IN (SELECT term FROM added) GROUP BY id),
agg AS (
    SELECT coalesce(f.id, s.id) AS id, coalesce(f.score, 0) + 0.5 * coalesce(s.score, 0) AS score
    FROM first f FULL OUTER JOIN second s ON f.id = s.id
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS BIGINT) AS rank, id, score
FROM agg WHERE score > 0
"""

MANUALS_FOR_ALERTS_SQL = "WITH " + TOKENS_CTE + r""",
scored AS (
    SELECT a.id AS alert_id, p.id AS manual_id,
           sum(ln(1 + (s.n_docs - v.df + 0.5) / (v.df + 0.5)) * p.tf * 2.2
               / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl))) AS score
    FROM postings a JOIN postings p USING (term)
    JOIN vocab v ON v.core = p.core AND v.field = p.field AND v.term = p.term
    JOIN fstats s ON s.core = p.core AND s.field = p.field
    WHERE a.core = 'alerts' AND a.field = 'title' AND p.core = 'manuals' AND p.field = 'subject'
    GROUP BY a.id, p.id
)
SELECT alert_id, manual_id, score, CAST(row_number() OVER (PARTITION BY alert_id ORDER BY round(score, 6) DESC, manual_id) AS INT) AS rank
FROM scored QUALIFY rank <= 5
"""

RELATED_TERMS_SQL = "WITH " + TOKENS_CTE + r""",
kept AS (SELECT core, term, df FROM vocab WHERE field = 'subject' AND df >= 5 AND term NOT IN (SELECT lower(trim(term)) FROM stop_terms)),
held AS (SELECT core, id, term, df FROM postings JOIN kept USING (core, term) WHERE field = 'subject'),
pairs AS (
    SELECT a.core, a.term, b.term AS related, count(*) AS shared, count(*) / (a.df + b.df - count(*)) AS strength
    FROM held a JOIN held b ON a.core = b.core AND a.id = b.id AND a.term <> b.term
    GROUP BY a.core, a.term, b.term, a.df, b.df
)
SELECT core, term, related, shared, strength,
       CAST(row_number() OVER (PARTITION BY core, term ORDER BY strength DESC, related) AS INT) AS rank
FROM pairs QUALIFY rank <= 5
"""

QUERIES: dict[str, str] = {
    "manuals_for_alerts": MANUALS_FOR_ALERTS_SQL,
    "related_terms": RELATED_TERMS_SQL,
    "analyze": ANALYZE_SQL,
    "build_postings": BUILD_POSTINGS_SQL,
    "term_stats": TERM_STATS_SQL,
    "field_stats": FIELD_STATS_SQL,
    "build_index": BUILD_INDEX_SQL,
    "collection_scan": COLLECTION_SCAN_SQL,
    "term_query": TERM_QUERY_SQL,
    "relevance_rank": RELEVANCE_RANK_SQL,
    "index_search": RELEVANCE_RANK_SQL,
    "top_k": TOP_K_SQL,
    "page": PAGE_SQL,
    "sort_by": SORT_BY_SQL,
    "post_sort": POST_SORT_SQL,
    "post_filter": POST_FILTER_SQL,
    "filter_query": FILTER_QUERY_SQL,
    "search": SEARCH_SQL,
    "search_page": SEARCH_PAGE_SQL,
    "search_next": SEARCH_PAGE_SQL,
    "complete_categories": COMPLETE_CATEGORIES_SQL,
    "asset_mentions": ASSET_MENTIONS_SQL,
    "count_matches": COUNT_MATCHES_SQL,
    "clause_boost": CLAUSE_BOOST_SQL,
    "dismax": DISMAX_SQL,
    "boost_query": BOOST_QUERY_SQL,
    "boost_function": BOOST_FUNCTION_SQL,
    "phrase_query": PHRASE_QUERY_SQL,
    "range_query": RANGE_QUERY_SQL,
    "prefix_query": PREFIX_QUERY_SQL,
    "wildcard_query": WILDCARD_QUERY_SQL,
    "index_wildcard_search": INDEX_WILDCARD_SEARCH_SQL,
    "regex_query": REGEX_QUERY_SQL,
    "default_query": DEFAULT_QUERY_SQL,
    "remove_stopwords": REMOVE_STOPWORDS_SQL,
    "facet_field": FACET_FIELD_SQL,
    "facet_query": FACET_QUERY_SQL,
    "collection_facets": COLLECTION_FACETS_SQL,
    "discover_shape": DISCOVER_SHAPE_SQL,
    "duplicate_subjects": DUPLICATE_SUBJECTS_SQL,
    "query_term_popularity": QUERY_TERM_POPULARITY_SQL,
    "spell_check": SPELL_CHECK_SQL,
    "autocomplete_terms": AUTOCOMPLETE_TERMS_SQL,
    "zero_result_queries": ZERO_RESULT_QUERIES_SQL,
    "highlight": HIGHLIGHT_SQL,
    "upsert": UPSERT_SQL,
    "ingest_table": INGEST_TABLE_SQL,
    "latest_versions": LATEST_VERSIONS_SQL,
    "feed_validation_report": FEED_VALIDATION_REPORT_SQL,
    "feed_schema_drift": FEED_SCHEMA_DRIFT_SQL,
    "ingest_json": INGEST_JSON_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "project_shape": PROJECT_SHAPE_SQL,
    "conform_types": CONFORM_TYPES_SQL,
    "min_should_match": MIN_SHOULD_MATCH_SQL,
    "bool_query": BOOL_QUERY_SQL,
    "phrase_boost": PHRASE_BOOST_SQL,
    "query_expansion": QUERY_EXPANSION_SQL,
}
