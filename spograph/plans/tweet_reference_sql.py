"""Reference SQL (DuckDB dialect) stating what the tweet jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (``tweet_lines``, ``graph_requests``).  They restate the
jobs' semantics literally, with no attention to scale, and serve as test
oracles for the Spark jobs in :mod:`spograph.plans.tweet_jobs`.
"""

# Shared building blocks: parsed triples, relation and attribute lines, edges,
# vertex attribute sets and degrees.
TWEET_BASE = r"""
WITH tw AS (
    SELECT file_name, value, regexp_replace(value, '\r$', '') AS line FROM tweet_lines
), tw_trim AS (
    SELECT *, rtrim(line, '|') AS trimmed FROM tw
), tw_parts AS (
    SELECT *, string_split(trimmed, '|') AS p,
           CASE WHEN trimmed = '' THEN 0 ELSE len(string_split(trimmed, '|')) END AS n_fields
    FROM tw_trim
), triples AS (
    SELECT file_name, line, p[1] AS subject, p[2] AS predicate,
           substr(trimmed, length(p[1]) + length(p[2]) + 3) AS object
    FROM tw_parts WHERE n_fields >= 3
), single_line AS (
    SELECT * FROM triples WHERE NOT regexp_matches(line, '[\r\x{85}\x{2028}\x{2029}]')
), relations AS (
    SELECT * FROM single_line
    WHERE contains(line, '_hashtags_text') OR contains(line, 'entities_user_mentions_id')
       OR contains(line, 'place_id') OR contains(line, 'tweet_user_id')
), labelled AS (
    SELECT *, CASE WHEN strpos(rtrim(predicate, '_'), '_') > 0
                   THEN regexp_extract(rtrim(predicate, '_'), '[^_]*_[^_]*$')
                   ELSE rtrim(predicate, '_') END AS label
    FROM single_line
), attributes AS (
    SELECT file_name, subject, predicate, object, label || ':' || object AS attr FROM labelled
    WHERE contains(line, 'tweet_text') OR contains(line, 'tweet_user_screen_name')
       OR contains(line, 'mentions_screen_name') OR contains(line, 'user_screen_name')
       OR contains(line, 'place_name')
), edges AS (
    SELECT l.subject AS src, l.object AS dst, l.label FROM labelled l
    WHERE contains(line, '_hashtags_text') OR contains(line, 'entities_user_mentions_id')
       OR contains(line, 'place_id') OR contains(line, 'tweet_user_id')
), vertices AS (
    SELECT id, list_sort(list(DISTINCT attr)) AS attrs FROM (
        SELECT src AS id, 'id' AS attr FROM edges
        UNION ALL SELECT dst, 'id' FROM edges
        UNION ALL SELECT subject, attr FROM attributes
    ) GROUP BY id
), degrees AS (
    SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id
), hubs AS (
    SELECT id, degree, CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank
    FROM degrees WHERE degree >= 3 ORDER BY degree DESC, id LIMIT 15
)
"""

READ_TWEET_TRIPLES_SQL = TWEET_BASE + "SELECT file_name, subject, predicate, object FROM triples"

TWEET_LINE_QUARANTINE_SQL = TWEET_BASE + (
    "SELECT file_name, value, CAST(n_fields AS INTEGER) AS n_fields FROM tw_parts WHERE n_fields < 3"
)

RELATION_TRIPLES_SQL = TWEET_BASE + "SELECT file_name, subject, predicate, object FROM relations"

ATTRIBUTE_TRIPLES_SQL = TWEET_BASE + "SELECT file_name, subject, predicate, object, attr FROM attributes"

ACCIDENTAL_RELATION_LINES_SQL = TWEET_BASE + """
SELECT file_name, subject, predicate, object, label FROM labelled
WHERE (contains(line, '_hashtags_text') OR contains(line, 'entities_user_mentions_id')
       OR contains(line, 'place_id') OR contains(line, 'tweet_user_id'))
  AND NOT (contains(predicate, '_hashtags_text') OR contains(predicate, 'entities_user_mentions_id')
       OR contains(predicate, 'place_id') OR contains(predicate, 'tweet_user_id'))
"""

TWEET_EDGES_SQL = TWEET_BASE + "SELECT src, dst, label FROM edges"

VERTEX_ATTRIBUTE_SETS_SQL = TWEET_BASE + "SELECT id, attrs FROM vertices"

TWEET_GRAPH_BUILD_SQL = TWEET_BASE + """
SELECT 'edge' AS kind, src, dst, label, NULL::VARCHAR AS id, NULL::VARCHAR[] AS attrs FROM edges
UNION ALL
SELECT 'vertex', NULL, NULL, NULL, id, attrs FROM vertices
"""

TWEET_TOTAL_DEGREES_SQL = TWEET_BASE + "SELECT id, degree FROM degrees"

TWEET_IN_DEGREES_SQL = TWEET_BASE + "SELECT dst AS id, count(*) AS indegree FROM edges GROUP BY dst"

DEGREE_DISTRIBUTION_SQL = TWEET_BASE + "SELECT degree, count(*) AS n_vertices FROM degrees GROUP BY degree"

PARALLEL_EDGE_REPORT_SQL = TWEET_BASE + """
SELECT src, dst, label, count(*) AS n_copies FROM edges GROUP BY src, dst, label HAVING count(*) > 1
"""

TOP_HUBS_SQL = TWEET_BASE + "SELECT id, degree, rank FROM hubs"

HUB_SUBGRAPH_SQL = TWEET_BASE + """
, hub_edges AS (
    SELECT * FROM edges WHERE src IN (SELECT id FROM hubs) OR dst IN (SELECT id FROM hubs)
)
SELECT 'edge' AS kind, src, dst, label, NULL::VARCHAR AS id, NULL::VARCHAR[] AS attrs FROM hub_edges
UNION ALL
SELECT 'vertex', NULL, NULL, NULL, id, attrs FROM vertices
WHERE id IN (SELECT src FROM hub_edges) OR id IN (SELECT dst FROM hub_edges)
"""

NODE_NEIGHBORHOOD_SQL = TWEET_BASE + """
, node_edges AS (SELECT * FROM edges WHERE src = '9921003' OR dst = '9921003')
SELECT 'edge' AS kind, src, dst, label, NULL::VARCHAR AS id, NULL::VARCHAR[] AS attrs FROM node_edges
UNION ALL
SELECT 'vertex', NULL, NULL, NULL, id, attrs FROM vertices
WHERE id IN (SELECT src FROM node_edges) OR id IN (SELECT dst FROM node_edges)
"""

VERTEX_ATTRIBUTE_MAPS_SQL = TWEET_BASE + """
, entries AS (
    SELECT id, substr(a, 1, strpos(a, ':') - 1) AS label, substr(a, strpos(a, ':') + 1) AS val
    FROM (SELECT id, unnest(attrs) AS a FROM vertices) WHERE a <> 'id'
), per_label AS (
    SELECT id, label, list_sort(list(DISTINCT val)) AS vals FROM entries GROUP BY id, label
), maps AS (
    SELECT id, map_from_entries(list(struct_pack(k := label, v := vals) ORDER BY label)) AS attr_map
    FROM per_label GROUP BY id
)
SELECT v.id, coalesce(m.attr_map, MAP {}::MAP(VARCHAR, VARCHAR[])) AS attr_map
FROM vertices v LEFT JOIN maps m ON v.id = m.id
"""

JOINED_VERTEX_ATTRIBUTES_SQL = TWEET_BASE + "SELECT id, array_to_string(attrs, '_') AS joined FROM vertices"

NEIGHBORHOOD_LABEL_COUNTS_SQL = TWEET_BASE + """
SELECT r.request_id, e.label, 'out' AS direction, count(*) AS n_edges
FROM graph_requests r JOIN edges e ON e.src = r.node_id GROUP BY r.request_id, e.label
UNION ALL
SELECT r.request_id, e.label, 'in', count(*)
FROM graph_requests r JOIN edges e ON e.dst = r.node_id GROUP BY r.request_id, e.label
"""

NODE_NEIGHBORHOOD_LOOKUP_COUNTS_SQL = TWEET_BASE + """
, req_edges AS (
    SELECT r.request_id, e.src, e.dst FROM graph_requests r JOIN edges e
      ON e.src = r.node_id OR e.dst = r.node_id
), req_vertices AS (
    SELECT DISTINCT request_id, id FROM (
        SELECT request_id, src AS id FROM req_edges UNION ALL SELECT request_id, dst FROM req_edges
    ) x WHERE id IN (SELECT id FROM vertices)
)
SELECT r.request_id, r.node_id,
       coalesce((SELECT count(*) FROM req_edges e WHERE e.request_id = r.request_id), 0) AS n_edges,
       coalesce((SELECT count(*) FROM req_vertices v WHERE v.request_id = r.request_id), 0) AS n_vertices
FROM graph_requests r
"""

FORKS_SQL = TWEET_BASE + """
SELECT e1.src AS a, e1.dst AS b, e1.label AS ab_label, e2.dst AS c, e2.label AS ac_label
FROM edges e1 JOIN edges e2 ON e1.src = e2.src
"""

AUTHOR_FORKS_SQL = FORKS_SQL + " WHERE contains(e1.label, 'user_id')"

AUTHOR_FORKS_REPORT_SQL = AUTHOR_FORKS_SQL

AUTHOR_HASHTAG_COUNTS_SQL = TWEET_BASE + """
SELECT e1.dst AS author, e2.dst AS hashtag, count(DISTINCT e1.src) AS n_tweets
FROM edges e1 JOIN edges e2 ON e1.src = e2.src
WHERE contains(e1.label, 'user_id') AND e2.label = 'hashtags_text'
GROUP BY e1.dst, e2.dst
"""

AUTHOR_MENTION_EDGES_SQL = TWEET_BASE + """
SELECT e1.dst AS author, e2.dst AS mentioned, count(DISTINCT e1.src) AS n_tweets
FROM edges e1 JOIN edges e2 ON e1.src = e2.src
WHERE contains(e1.label, 'user_id') AND e2.label = 'mentions_id'
GROUP BY e1.dst, e2.dst
"""

CO_LINKED_ENTITY_PAIRS_SQL = TWEET_BASE + """
, links AS (SELECT DISTINCT src, dst FROM edges)
SELECT l1.dst AS b, l2.dst AS c, count(DISTINCT l1.src) AS n_sources
FROM links l1 JOIN links l2 ON l1.src = l2.src AND l1.dst < l2.dst
GROUP BY l1.dst, l2.dst
"""

HOURLY_BASE = r"""
, hour_edges AS (
    SELECT strptime(substr(regexp_extract(file_name, '[^/]*$'), 1, 10), '%Y%m%d%H') AS hour, src, dst, label
    FROM (
        SELECT l.file_name, l.subject AS src, l.object AS dst, l.label FROM labelled l
        WHERE contains(line, '_hashtags_text') OR contains(line, 'entities_user_mentions_id')
           OR contains(line, 'place_id') OR contains(line, 'tweet_user_id')
    ) WHERE regexp_matches(regexp_extract(file_name, '[^/]*$'), '^[0-9]{10}\.txt$')
      AND try_strptime(substr(regexp_extract(file_name, '[^/]*$'), 1, 10), '%Y%m%d%H') IS NOT NULL
)
"""

HOURLY_EDGE_LABEL_COUNTS_SQL = TWEET_BASE + HOURLY_BASE + """
SELECT hour, label, count(*) AS n_edges, count(DISTINCT src) AS n_distinct_src FROM hour_edges GROUP BY hour, label
"""

HUB_RANK_CHANGES_SQL = TWEET_BASE + HOURLY_BASE + """
, hour_degrees AS (
    SELECT hour, id, count(*) AS degree FROM (
        SELECT hour, src AS id FROM hour_edges UNION ALL SELECT hour, dst FROM hour_edges
    ) GROUP BY hour, id
), ranked AS (
    SELECT hour, id, degree, CAST(row_number() OVER (PARTITION BY hour ORDER BY degree DESC, id) AS INTEGER) AS rank
    FROM hour_degrees WHERE degree >= 3
), hub_list AS (SELECT * FROM ranked WHERE rank <= 15)
SELECT h.hour, h.id, h.rank, h.degree, p.rank AS prev_rank
FROM hub_list h LEFT JOIN hub_list p ON p.id = h.id AND p.hour = h.hour - INTERVAL 1 HOUR
"""

REDELIVERED_TWEETS_SQL = TWEET_BASE + """
SELECT subject AS tweet, count(DISTINCT file_name) AS n_files, min(file_name) AS first_file, max(file_name) AS last_file
FROM triples WHERE predicate = 'tweet_created_at' GROUP BY subject HAVING count(DISTINCT file_name) >= 2
"""

HOUR_FILE_FILTER = r"""
regexp_matches(regexp_extract(file_name, '[^/]*$'), '^[0-9]{10}\.txt$')
AND try_strptime(substr(regexp_extract(file_name, '[^/]*$'), 1, 10), '%Y%m%d%H') IS NOT NULL
"""

TWEET_HOURLY_STAGING_SQL = f"""
SELECT strptime(substr(regexp_extract(file_name, '[^/]*$'), 1, 10), '%Y%m%d%H') AS hour, file_name, value
FROM tweet_lines WHERE {HOUR_FILE_FILTER}
"""

STREAMING_FIRST_SEEN_VERTICES_SQL = TWEET_BASE + HOURLY_BASE + """
SELECT id, min(hour) AS first_hour, count(DISTINCT hour) AS n_hours FROM (
    SELECT hour, src AS id FROM hour_edges UNION ALL SELECT hour, dst FROM hour_edges
) GROUP BY id
"""

HOURLY_HUB_LISTS_SQL = TWEET_BASE + HOURLY_BASE + """
, hour_degrees AS (
    SELECT hour, id, count(*) AS degree FROM (
        SELECT hour, src AS id FROM hour_edges UNION ALL SELECT hour, dst FROM hour_edges
    ) GROUP BY hour, id
), ranked AS (
    SELECT hour, id, CAST(row_number() OVER (PARTITION BY hour ORDER BY degree DESC, id) AS INTEGER) AS rank, degree
    FROM hour_degrees WHERE degree >= 3
)
SELECT hour, id, rank, degree FROM ranked WHERE rank <= 15
"""

LATE_TWEETS_SQL = TWEET_BASE + f"""
, created AS (
    SELECT subject AS tweet, file_name,
           strptime(substr(regexp_extract(file_name, '[^/]*$'), 1, 10), '%Y%m%d%H') AS file_hour,
           CAST(try_strptime(object, '%a %b %d %H:%M:%S %z %Y') AS TIMESTAMP) AS created_at
    FROM triples
    WHERE predicate = 'tweet_created_at' AND {HOUR_FILE_FILTER}
      AND regexp_matches(object, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{{2}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}$')
), firsts AS (
    SELECT tweet, file_name, file_hour, min(created_at) AS created_at FROM created
    WHERE created_at IS NOT NULL GROUP BY tweet, file_name, file_hour
)
SELECT tweet, file_name, created_at, file_hour,
       CAST(date_diff('hour', date_trunc('hour', created_at), file_hour) AS INTEGER) AS hours_late
FROM firsts WHERE file_hour > date_trunc('hour', created_at)
"""

INCREMENTAL_TWEET_GRAPH_SQL = TWEET_BASE.replace(
    "FROM tweet_lines\n",
    "FROM tweet_lines WHERE " + HOUR_FILE_FILTER + "\n",
) + """
SELECT 'edge' AS kind, src, dst, label, NULL::VARCHAR AS id, NULL::VARCHAR[] AS attrs FROM edges
UNION ALL
SELECT 'vertex', NULL, NULL, NULL, id, attrs FROM vertices
"""

HOURLY_TOP_HASHTAGS_SQL = TWEET_BASE + HOURLY_BASE + """
, tag_counts AS (
    SELECT hour, dst AS hashtag, count(DISTINCT src) AS n_tweets FROM hour_edges
    WHERE label = 'hashtags_text' GROUP BY hour, dst
), ranked AS (
    SELECT hour, hashtag, n_tweets,
           CAST(row_number() OVER (PARTITION BY hour ORDER BY n_tweets DESC, hashtag) AS INTEGER) AS rank
    FROM tag_counts
)
SELECT hour, hashtag, n_tweets, rank FROM ranked WHERE rank <= 10
"""

HOURLY_HUB_SUBGRAPHS_SQL = TWEET_BASE + HOURLY_BASE + f"""
, hour_attrs AS (
    SELECT strptime(substr(regexp_extract(file_name, '[^/]*$'), 1, 10), '%Y%m%d%H') AS hour, subject, attr
    FROM attributes WHERE {HOUR_FILE_FILTER}
), hour_vertices AS (
    SELECT hour, id, list_sort(list(DISTINCT attr)) AS attrs FROM (
        SELECT hour, src AS id, 'id' AS attr FROM hour_edges
        UNION ALL SELECT hour, dst, 'id' FROM hour_edges
        UNION ALL SELECT hour, subject, attr FROM hour_attrs
    ) GROUP BY hour, id
), hour_degrees AS (
    SELECT hour, id, count(*) AS degree FROM (
        SELECT hour, src AS id FROM hour_edges UNION ALL SELECT hour, dst FROM hour_edges
    ) GROUP BY hour, id
), hour_ranked AS (
    SELECT hour, id, row_number() OVER (PARTITION BY hour ORDER BY degree DESC, id) AS rank
    FROM hour_degrees WHERE degree >= 3
), hour_hubs AS (SELECT hour, id FROM hour_ranked WHERE rank <= 15),
hub_edges AS (
    SELECT e.* FROM hour_edges e
    WHERE EXISTS (SELECT 1 FROM hour_hubs h WHERE h.hour = e.hour AND h.id = e.src)
       OR EXISTS (SELECT 1 FROM hour_hubs h WHERE h.hour = e.hour AND h.id = e.dst)
), hub_ends AS (
    SELECT DISTINCT hour, id FROM (SELECT hour, src AS id FROM hub_edges UNION ALL SELECT hour, dst FROM hub_edges)
)
SELECT hour, 'edge' AS kind, src, dst, label, NULL::VARCHAR AS id, NULL::VARCHAR[] AS attrs FROM hub_edges
UNION ALL
SELECT v.hour, 'vertex', NULL, NULL, NULL, v.id, v.attrs FROM hour_vertices v JOIN hub_ends x ON x.hour = v.hour AND x.id = v.id
"""

APPROX_TOP_HUBS_SQL = TWEET_BASE + "SELECT id, CAST(degree AS DOUBLE) AS est_degree FROM hubs"

SAVED_GRAPH_RELOAD_SQL = r"""
WITH d AS (
    SELECT doc_id, replace(body, chr(92), '') AS b FROM saved_graph_docs
), ok AS (
    SELECT doc_id, CAST(b AS JSON) AS j FROM d
    WHERE json_valid(b) AND json_type(CAST(b AS JSON)) = 'OBJECT'
      AND coalesce(json_type(CAST(b AS JSON), '$.edges'), 'ARRAY') IN ('ARRAY', 'NULL')
      AND coalesce(json_type(CAST(b AS JSON), '$.vertices'), 'ARRAY') IN ('ARRAY', 'NULL')
)
SELECT doc_id, 'edge' AS kind, e->>'src' AS src, e->>'dst' AS dst, e->>'attr' AS label,
       NULL::VARCHAR AS id, NULL::VARCHAR[] AS attrs
FROM ok, unnest(CAST(coalesce(j->'edges', '[]') AS JSON[])) AS t(e)
UNION ALL
SELECT doc_id, 'vertex', NULL, NULL, NULL, v->>'id', CAST(v->'attr' AS VARCHAR[])
FROM ok, unnest(CAST(coalesce(j->'vertices', '[]') AS JSON[])) AS t(v)
"""

GRAPH_ROWS_JSON_SQL = TWEET_BASE + """
SELECT 'edge' AS kind, CAST(to_json({'src': src, 'dst': dst, 'attr': label}) AS VARCHAR) AS json FROM edges
UNION ALL
SELECT 'vertex', CAST(to_json({'id': id, 'attr': attrs}) AS VARCHAR) FROM vertices
"""

TWEET_HUB_SUBGRAPH_EXPORT_SQL = TWEET_BASE + """
, hub_edges AS (SELECT * FROM edges WHERE src IN (SELECT id FROM hubs) OR dst IN (SELECT id FROM hubs)),
hub_vertices AS (
    SELECT * FROM vertices WHERE id IN (SELECT src FROM hub_edges) OR id IN (SELECT dst FROM hub_edges)
), e AS (
    SELECT coalesce(list({'src': src, 'dst': dst, 'attr': label} ORDER BY src, dst, label), []) AS l, count(*) AS n
    FROM hub_edges
), v AS (
    SELECT coalesce(list({'id': id, 'attr': attrs} ORDER BY id, attrs), []) AS l, count(*) AS n FROM hub_vertices
)
SELECT CAST(to_json({'edges': e.l, 'vertices': v.l}) AS VARCHAR) AS doc, e.n AS n_edges, v.n AS n_vertices FROM e, v
"""

NODE_NEIGHBORHOOD_LOOKUP_SQL = TWEET_BASE + """
, req_edges AS (
    SELECT r.request_id, e.src, e.dst, e.label FROM graph_requests r JOIN edges e ON e.src = r.node_id OR e.dst = r.node_id
), req_ends AS (
    SELECT DISTINCT request_id, id FROM (
        SELECT request_id, src AS id FROM req_edges UNION ALL SELECT request_id, dst FROM req_edges
    )
), ed AS (
    SELECT request_id, list({'src': src, 'dst': dst, 'attr': label} ORDER BY src, dst, label) AS l, count(*) AS n
    FROM req_edges GROUP BY request_id
), vd AS (
    SELECT x.request_id, list({'id': v.id, 'attr': v.attrs} ORDER BY v.id, v.attrs) AS l, count(*) AS n
    FROM req_ends x JOIN vertices v ON v.id = x.id GROUP BY x.request_id
)
SELECT r.request_id, r.node_id,
       CASE WHEN ed.l IS NULL THEN '{"edges":[],"vertices":[]}'
            ELSE CAST(to_json({'edges': ed.l, 'vertices': vd.l}) AS VARCHAR) END AS doc,
       coalesce(ed.n, 0) AS n_edges, coalesce(vd.n, 0) AS n_vertices
FROM graph_requests r LEFT JOIN ed ON ed.request_id = r.request_id LEFT JOIN vd ON vd.request_id = r.request_id
"""

RECORDS = TWEET_BASE + """
, records AS (
    SELECT subject AS tweet,
           min(CASE WHEN predicate = 'tweet_created_at'
                     AND regexp_matches(object, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$')
                    THEN CAST(try_strptime(object, '%a %b %d %H:%M:%S %z %Y') AS TIMESTAMP) END) AS created_at,
           min(CASE WHEN predicate = 'tweet_user_id' THEN object END) AS author,
           min(CASE WHEN predicate = 'tweet_user_screen_name' THEN object END) AS screen_name,
           min(CASE WHEN predicate = 'tweet_text' THEN object END) AS text,
           min(CASE WHEN predicate = 'tweet_lang' THEN object END) AS lang,
           min(CASE WHEN predicate = 'tweet_place_id' THEN object END) AS place_id,
           min(CASE WHEN predicate = 'tweet_place_name' THEN object END) AS place_name,
           min(CASE WHEN predicate = 'tweet_retweet_count' AND regexp_full_match(object, '[0-9]+')
                    THEN TRY_CAST(object AS BIGINT) END) AS retweet_count,
           coalesce(list_sort(list(DISTINCT object) FILTER (predicate = 'tweet_entities_hashtags_text')), []) AS hashtags,
           coalesce(list_sort(list(DISTINCT object) FILTER (predicate = 'tweet_entities_user_mentions_id')), []) AS mentions,
           coalesce(list_sort(list(DISTINCT object) FILTER (predicate = 'tweet_entities_user_mentions_screen_name')), [])
               AS mention_names
    FROM triples GROUP BY subject
)
"""

TWEET_RECORD_REBUILD_SQL = RECORDS + "SELECT * FROM records"

COORDINATED_ACCOUNTS_SQL = RECORDS + """
, posts AS (SELECT tweet, author, created_at, unnest(hashtags) AS tag FROM records)
SELECT a.author AS account_a, b.author AS account_b,
       count(DISTINCT (a.tweet, b.tweet)) AS n_tweet_pairs, count(DISTINCT a.tag) AS n_hashtags
FROM posts a JOIN posts b ON a.tag = b.tag AND a.author < b.author
 AND abs(epoch(a.created_at) - epoch(b.created_at)) <= 60
GROUP BY a.author, b.author
"""

GRAPH_LOOKUP_STORE_SQL = TWEET_BASE + """
SELECT id, direction, other, label, count(*) AS n_edges FROM (
    SELECT src AS id, 'out' AS direction, dst AS other, label FROM edges
    UNION ALL SELECT dst, 'in', src, label FROM edges
) GROUP BY id, direction, other, label
"""

ACCOUNT_ERASURE_SQL = TWEET_BASE + """
SELECT file_name, value FROM tw_parts
WHERE NOT (contains(value, '|') AND split_part(value, '|', 1) IN (
        SELECT subject FROM triples WHERE predicate = 'tweet_user_id' AND object IN ('40417', '9921003')))
  AND line NOT IN (
        SELECT line FROM triples
        WHERE (predicate = 'tweet_entities_user_mentions_id' AND object IN ('40417', '9921003'))
           OR (predicate = 'tweet_entities_user_mentions_screen_name' AND object IN ('relay_bot_7', 'daily_herald_feed')))
"""
