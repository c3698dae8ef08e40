"""Reference SQL (DuckDB dialect) stating what the knowledge-base jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names.  Triads are listed literally (all walks, then an
anti-join or a third edge), so these queries check the aggregate-based Spark
jobs in :mod:`spograph.plans.kb_jobs` by an independent route.
"""

KB_BASE = r"""
WITH kb_trim AS (
    SELECT file_name, value, rtrim(value, chr(9)) AS t FROM kb_fact_lines
), kb_split AS (
    SELECT *, string_split(t, chr(9)) AS f,
           CASE WHEN t = '' THEN 0 ELSE len(string_split(t, chr(9))) END AS n_fields
    FROM kb_trim
), facts AS (
    SELECT file_name, f[1] AS rdf_id, f[2] AS subject, f[3] AS predicate, f[4] AS object
    FROM kb_split WHERE n_fields >= 4
), inf AS (
    SELECT subject AS src, object AS dst FROM facts WHERE predicate = '<influences>'
), deg AS (
    SELECT src AS id, count(*) AS d FROM inf GROUP BY src
), e AS (
    SELECT src, dst FROM inf WHERE dst IN (SELECT id FROM deg)
), de AS (
    SELECT DISTINCT src, dst FROM e
), walks AS (
    SELECT e1.src AS v1, e1.dst AS v2, e2.dst AS v3 FROM de e1 JOIN de e2 ON e1.dst = e2.src
), open_t AS (
    SELECT w.* FROM walks w WHERE NOT EXISTS (SELECT 1 FROM de d WHERE d.src = w.v1 AND d.dst = w.v3)
), closed_t AS (
    SELECT e1.src AS v1, e1.dst AS v2, e2.dst AS v3
    FROM e e1 JOIN e e2 ON e1.dst = e2.src JOIN e e3 ON e3.src = e1.src AND e3.dst = e2.dst
), aa AS (
    SELECT o.v1, CAST(sum(CAST(d1.d AS HUGEINT) * d2.d * d3.d) AS DECIMAL(38,0)) AS ac
    FROM open_t o JOIN deg d1 ON d1.id = o.v1 JOIN deg d2 ON d2.id = o.v2 JOIN deg d3 ON d3.id = o.v3
    GROUP BY o.v1
), pa AS (
    SELECT c.v1, CAST(sum(CAST(d1.d AS HUGEINT) * d2.d * d3.d) AS DECIMAL(38,0)) AS pc
    FROM closed_t c JOIN deg d1 ON d1.id = c.v1 JOIN deg d2 ON d2.id = c.v2 JOIN deg d3 ON d3.id = c.v3
    GROUP BY c.v1
), scores AS (
    SELECT aa.v1 AS id, deg.d AS outdegree, ac, pc,
           CAST(ac AS DOUBLE) * CAST(pc AS DOUBLE) / (CAST(ac AS DOUBLE) + CAST(pc AS DOUBLE)) AS score
    FROM aa JOIN pa ON aa.v1 = pa.v1 JOIN deg ON deg.id = aa.v1
), entity_names AS (
    SELECT DISTINCT subject AS name FROM facts UNION SELECT DISTINCT object FROM facts
), dictionary AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS id FROM entity_names
), inf_names AS (
    SELECT src AS name FROM inf UNION SELECT dst FROM inf
), inf_dictionary AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS id FROM inf_names
), pair_counts AS (
    SELECT src AS u, dst AS v, count(*) AS n FROM inf WHERE src <> dst GROUP BY src, dst
)
"""

READ_KB_FACTS_SQL = KB_BASE + "SELECT file_name, rdf_id, subject, predicate, object FROM facts"

KB_LINE_QUARANTINE_SQL = KB_BASE + (
    "SELECT file_name, value, CAST(n_fields AS INTEGER) AS n_fields FROM kb_split WHERE n_fields < 4"
)

DISTINCT_PREDICATES_SQL = KB_BASE + "SELECT DISTINCT predicate FROM facts"

DISTINCT_ENTITIES_SQL = KB_BASE + "SELECT name AS entity FROM entity_names"

DENSE_ENTITY_IDS_SQL = KB_BASE + "SELECT name, id FROM dictionary"

ENCODED_KB_EDGES_SQL = KB_BASE + """
SELECT s.id AS src, o.id AS dst, f.predicate AS label
FROM facts f JOIN inf_dictionary s ON s.name = f.subject JOIN inf_dictionary o ON o.name = f.object
WHERE f.predicate = '<influences>'
"""

KB_GRAPH_BUILD_SQL = KB_BASE + """
SELECT 'vertex' AS kind, id, name, NULL::BIGINT AS src, NULL::BIGINT AS dst, NULL::VARCHAR AS label FROM dictionary
UNION ALL
SELECT 'edge', NULL, NULL, s.id, o.id, f.predicate
FROM facts f JOIN dictionary s ON s.name = f.subject JOIN dictionary o ON o.name = f.object
"""

KB_OUT_DEGREES_SQL = KB_BASE + "SELECT id, d AS outdegree FROM deg"

TWO_HOP_WALKS_SQL = KB_BASE + "SELECT e1.src AS v1, e1.dst AS v2, e2.dst AS v3 FROM e e1 JOIN e e2 ON e1.dst = e2.src"

OPEN_TRIADS_SQL = KB_BASE + "SELECT v1, v2, v3 FROM open_t"

CLOSED_TRIADS_SQL = KB_BASE + "SELECT v1, v2, v3 FROM closed_t"

OPEN_TRIAD_WEIGHTS_SQL = KB_BASE + "SELECT v1, ac FROM aa"

CLOSED_TRIAD_WEIGHTS_SQL = KB_BASE + "SELECT v1, pc FROM pa"

INFLUENCE_TRIAD_SCORES_SQL = KB_BASE + "SELECT id, outdegree, ac, pc, score FROM scores"

TOP_TRIAD_SCORES_SQL = KB_BASE + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, outdegree, score
FROM scores ORDER BY score DESC, id LIMIT 20
"""

APPROX_TRIAD_TOTALS_SQL = KB_BASE + """
SELECT 'open' AS kind, CAST(count(*) AS DOUBLE) AS estimate FROM open_t
UNION ALL SELECT 'closed', CAST(count(*) AS DOUBLE) FROM closed_t
"""

RECIPROCAL_INFLUENCES_SQL = KB_BASE + """
SELECT c1.u AS a, c1.v AS b, c1.n AS n_ab, c2.n AS n_ba
FROM pair_counts c1 JOIN pair_counts c2 ON c1.u = c2.v AND c1.v = c2.u WHERE c1.u < c1.v
"""

DIRECTED_THREE_CYCLES_SQL = KB_BASE + """
SELECT c1.u AS v1, c1.v AS v2, c2.v AS v3, c1.n * c2.n * c3.n AS n_walks
FROM pair_counts c1 JOIN pair_counts c2 ON c1.v = c2.u JOIN pair_counts c3 ON c2.v = c3.u AND c3.v = c1.u
WHERE c1.u < c1.v AND c1.u < c2.v AND c1.v <> c2.v
"""

COUNTRY_CITIZEN_COUNTS_SQL = KB_BASE + """
SELECT object AS country, count(DISTINCT subject) AS n_citizens, count(*) AS n_facts
FROM facts WHERE predicate = '<isCitizenOf>' GROUP BY object
"""

KB_PREDICATE_SUBSET_SQL = KB_BASE + """
SELECT s.selection, f.rdf_id, f.subject, f.predicate, f.object
FROM predicate_selections s JOIN facts f ON f.predicate = s.predicate
"""

MOVIE_COLLABORATIONS_SQL = KB_BASE + """
, movie_links AS (
    SELECT DISTINCT f.subject, f.object FROM facts f JOIN predicate_selections s
      ON s.predicate = f.predicate AND s.selection = 'movies'
)
SELECT a.subject AS p1, b.subject AS p2, count(DISTINCT a.object) AS n_works
FROM movie_links a JOIN movie_links b ON a.object = b.object AND a.subject < b.subject
GROUP BY a.subject, b.subject
"""

KB_FACT_SUBSETS_EXPORT_SQL = KB_BASE + """
SELECT 'predicates' AS subset, predicate AS value FROM (SELECT DISTINCT predicate FROM facts)
UNION ALL
SELECT s.selection, concat_ws(chr(9), f.rdf_id, f.subject, f.predicate, f.object)
FROM facts f JOIN predicate_selections s ON s.predicate = f.predicate
WHERE s.selection IN ('influence', 'movies')
"""

KB_PREDICATE_PROFILE_SQL = KB_BASE + """
SELECT predicate, count(*) AS n_facts, count(DISTINCT subject) AS n_subjects,
       count(DISTINCT object) AS n_objects, count(*) FILTER (WHERE subject = object) AS n_self_loops
FROM facts GROUP BY predicate
"""

PREDICATE_TRIAD_SCORES_SQL = KB_BASE + """
, pe AS (SELECT predicate AS p, subject AS src, object AS dst FROM facts),
pdeg AS (SELECT p, src AS id, count(*) AS d FROM pe GROUP BY p, src),
pe2 AS (SELECT e.p, e.src, e.dst FROM pe e JOIN pdeg g ON g.p = e.p AND g.id = e.dst),
pde AS (SELECT DISTINCT p, src, dst FROM pe2),
pwalks AS (SELECT a.p, a.src AS v1, a.dst AS v2, b.dst AS v3 FROM pde a JOIN pde b ON a.p = b.p AND a.dst = b.src),
popen AS (
    SELECT w.* FROM pwalks w
    WHERE NOT EXISTS (SELECT 1 FROM pde d WHERE d.p = w.p AND d.src = w.v1 AND d.dst = w.v3)
),
pclosed AS (
    SELECT a.p, a.src AS v1, a.dst AS v2, b.dst AS v3
    FROM pe2 a JOIN pe2 b ON a.p = b.p AND a.dst = b.src JOIN pe2 c ON c.p = a.p AND c.src = a.src AND c.dst = b.dst
),
paa AS (
    SELECT o.p, o.v1, CAST(sum(CAST(d1.d AS HUGEINT) * d2.d * d3.d) AS DECIMAL(38,0)) AS ac
    FROM popen o JOIN pdeg d1 ON d1.p = o.p AND d1.id = o.v1 JOIN pdeg d2 ON d2.p = o.p AND d2.id = o.v2
    JOIN pdeg d3 ON d3.p = o.p AND d3.id = o.v3 GROUP BY o.p, o.v1
),
ppa AS (
    SELECT c.p, c.v1, CAST(sum(CAST(d1.d AS HUGEINT) * d2.d * d3.d) AS DECIMAL(38,0)) AS pc
    FROM pclosed c JOIN pdeg d1 ON d1.p = c.p AND d1.id = c.v1 JOIN pdeg d2 ON d2.p = c.p AND d2.id = c.v2
    JOIN pdeg d3 ON d3.p = c.p AND d3.id = c.v3 GROUP BY c.p, c.v1
)
SELECT aa.p AS predicate, aa.v1 AS id, g.d AS outdegree, ac, pc,
       CAST(ac AS DOUBLE) * CAST(pc AS DOUBLE) / (CAST(ac AS DOUBLE) + CAST(pc AS DOUBLE)) AS score
FROM paa aa JOIN ppa pa ON pa.p = aa.p AND pa.v1 = aa.v1 JOIN pdeg g ON g.p = aa.p AND g.id = aa.v1
"""

INFLUENCE_TRIAD_SCORES_WITH_REPEATS_SQL = KB_BASE + """
, open_r AS (
    SELECT e1.src AS v1, e1.dst AS v2, e2.dst AS v3 FROM e e1 JOIN e e2 ON e1.dst = e2.src
    WHERE NOT EXISTS (SELECT 1 FROM de d WHERE d.src = e1.src AND d.dst = e2.dst)
), ar AS (
    SELECT o.v1, CAST(sum(CAST(d1.d AS HUGEINT) * d2.d * d3.d) AS DECIMAL(38,0)) AS ac
    FROM open_r o JOIN deg d1 ON d1.id = o.v1 JOIN deg d2 ON d2.id = o.v2 JOIN deg d3 ON d3.id = o.v3
    GROUP BY o.v1
)
SELECT ar.v1 AS id, deg.d AS outdegree, ac, pc,
       CAST(ac AS DOUBLE) * CAST(pc AS DOUBLE) / (CAST(ac AS DOUBLE) + CAST(pc AS DOUBLE)) AS score
FROM ar JOIN pa ON ar.v1 = pa.v1 JOIN deg ON deg.id = ar.v1
"""

KB_FACT_CONSOLIDATION_SQL = KB_BASE + """
SELECT subject, predicate, object, count(*) AS n_lines,
       coalesce(list_sort(list(DISTINCT rdf_id) FILTER (rdf_id <> '')), []) AS fact_ids
FROM facts GROUP BY subject, predicate, object
"""

COUNTRY_INFLUENCE_FLOWS_SQL = KB_BASE + """
, links AS (SELECT DISTINCT src, dst FROM inf
), citizens AS (SELECT DISTINCT subject, object AS country FROM facts WHERE predicate = '<isCitizenOf>')
SELECT a.country AS from_country, b.country AS to_country, count(*) AS n_pairs
FROM links JOIN citizens a ON a.subject = src JOIN citizens b ON b.subject = dst
GROUP BY a.country, b.country
"""

CONTRADICTORY_KB_FACTS_SQL = KB_BASE + """
, single AS (
    SELECT DISTINCT subject, predicate, object FROM facts WHERE predicate IN ('<wasBornOnDate>', '<wasBornIn>')
), clashes AS (
    SELECT DISTINCT a.subject, a.predicate
    FROM single a JOIN single b ON a.subject = b.subject AND a.predicate = b.predicate AND a.object < b.object
    WHERE length(a.object) <> length(b.object) OR len(list_filter(range(1, length(a.object) + 1), lambda i:
        a.object[i] <> b.object[i]
        AND NOT (a.object[i] = '#' AND b.object[i] BETWEEN '0' AND '9')
        AND NOT (b.object[i] = '#' AND a.object[i] BETWEEN '0' AND '9'))) > 0
)
SELECT subject, predicate, list_sort(list(DISTINCT object)) AS objects,
       coalesce(list_sort(list(DISTINCT rdf_id) FILTER (WHERE rdf_id <> '')), []) AS fact_ids
FROM facts JOIN clashes USING (subject, predicate) GROUP BY subject, predicate
"""

KB_RULE_MINING_SQL = KB_BASE + """
, known AS (
    SELECT DISTINCT subject AS s, predicate AS p, object AS o FROM facts
), chained AS (
    SELECT DISTINCT a.p AS p1, b.p AS p2, a.s AS x, b.o AS z FROM known a JOIN known b ON a.o = b.s
), judged AS (
    SELECT p1, p2, q.p AS p3, count(*) AS n_known,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM known k WHERE k.s = x AND k.p = q.p AND k.o = z)) AS n_hold
    FROM chained JOIN (SELECT DISTINCT s, p FROM known) q ON q.s = x GROUP BY p1, p2, q.p
), sizes AS (
    SELECT p1, p2, count(*) AS n_pairs FROM chained GROUP BY p1, p2
)
SELECT p1, p2, p3, n_pairs, n_hold, n_known, n_hold / n_pairs AS confidence, n_hold / n_known AS known_confidence
FROM judged JOIN sizes USING (p1, p2) WHERE n_hold > 0
"""
