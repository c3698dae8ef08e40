"""Reference SQL (DuckDB dialect) for the motif jobs: matches counted by listing them."""

from spograph.plans.kb_reference_sql import KB_BASE
from spograph.plans.tweet_reference_sql import TWEET_BASE

FORKS = "(SELECT count(*) FROM {e} x JOIN {e} y ON x.src = y.src)"
OPEN = """(SELECT count(*) FROM (
    SELECT DISTINCT x.src AS v1, x.dst AS v2, y.dst AS v3 FROM {e} x JOIN {e} y ON x.dst = y.src
) w WHERE NOT EXISTS (SELECT 1 FROM {e} z WHERE z.src = w.v1 AND z.dst = w.v3))"""
CLOSED = "(SELECT count(*) FROM {e} x JOIN {e} y ON x.dst = y.src JOIN {e} z ON z.src = x.src AND z.dst = y.dst)"


def _counts(graph: str, edges: str) -> str:
    named = {"fork": FORKS, "open": OPEN, "closed": CLOSED}
    return " UNION ALL ".join(f"SELECT '{graph}' AS graph, '{name}' AS motif, {sql.format(e=edges)} AS n_matches" for name, sql in named.items())


MOTIF_CENSUS_SQL = f"""
SELECT * FROM ({TWEET_BASE} {_counts("tweets", "edges")})
UNION ALL SELECT * FROM ({KB_BASE} {_counts("influence", "e")})
"""
