"""Reference SQL (DuckDB dialect) for the whole-graph algorithms.

Recursive queries restate shortest distances and reachability literally; they
are practical only at small scale and serve as oracles.
"""

from spograph.plans.kb_reference_sql import KB_BASE
from spograph.plans.tweet_reference_sql import TWEET_BASE

UNDIRECTED = """
, adj AS (
    SELECT DISTINCT src AS v, dst AS u FROM edges WHERE src <> dst
    UNION SELECT DISTINCT dst, src FROM edges WHERE src <> dst
)
"""

K_HOP_NEIGHBORHOOD_SQL = TWEET_BASE + UNDIRECTED + """
, bfs AS (
    WITH RECURSIVE walk(id, hops) AS (
        SELECT DISTINCT id, 0 FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) WHERE id = '9921003'
        UNION
        SELECT a.u, w.hops + 1 FROM walk w JOIN adj a ON a.v = w.id WHERE w.hops < 2
    )
    SELECT id, hops FROM walk
)
SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY id
"""

STRONGLY_CONNECTED_COMPONENTS_SQL = KB_BASE + """
, nodes AS (SELECT src AS id FROM inf UNION SELECT dst FROM inf),
reach AS (
    WITH RECURSIVE r(a, b) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT r.a, i.dst FROM r JOIN inf i ON i.src = r.b
    )
    SELECT * FROM r
), mutual AS (
    SELECT r1.a AS id, r1.b AS other FROM reach r1 JOIN reach r2 ON r1.a = r2.b AND r1.b = r2.a
)
SELECT id, min(other) AS component, count(DISTINCT other) AS size FROM mutual GROUP BY id
"""
