"""URL filtering by rules and by trust that spreads over links between hosts.

The longest rule that fits a page decides.  Other pages are judged by their
host: trust starts at hosts with allowed pages and follows links; distrust
starts at hosts with blocked pages and follows links backwards, since linking
to a bad host is a bad sign.  Both are personalised PageRanks, and a host is
blocked when it holds more distrust than trust.  A host without links to or
from others is blocked when it has more blocked than allowed pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.llm.exact_dedup import ascii_lower
from spograph.session import stored, table_path

#: Rules as (host and path, verdict).
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Share of a host's rank that goes on over its links, and the relative change in a round below which a rank is settled.
DAMPING, TOLERANCE = 0.85, 1e-6
HREF = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is the page's or a parent of it and whose path begins the page's."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda rule: len(rule[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts: ``src``, ``dst`` and ``count``.

    ``pages`` has ``host`` and ``html``.  Only links found in pages count: a
    shared parent domain doesn't tell who runs a host.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(HREF), F.lit(1)))
    linked = pages.select(F.col("host").alias("src"), target.alias("url"))
    linked = linked.select("src", host_of(F.concat(F.lit("x:"), F.regexp_replace("url", "^[a-zA-Z]+:", ""))).alias("dst"))
    counted = linked.where("src <> '' and dst <> '' and src <> dst").groupBy("src", "dst").count()
    return stored(counted, "host_links")


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRanks: ``kind``, ``host``, ``rank``, one rank for each kind of seed.

    ``seeds`` has ``kind``, ``host`` and ``weight``; a kind's rank moves over
    the ``links`` of that kind (``kind``, ``src``, ``dst``, ``count``), shared
    out by the counts of all links from the same ``src``, so none is made on
    the way.  Rank that reaches a host without links ends there.  Rounds go on
    until no rank grows by more than ``TOLERANCE`` of itself, so hosts at any
    distance from the seeds are reached.
    """
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(totals, "kind").where("weight > 0").select("kind", "host", (F.col("weight") / F.col("total")).alias("rank"))
    given = stored(start.withColumn("rank", F.col("rank") * (1 - DAMPING)), "seed_ranks").withColumn("before", F.col("rank"))
    outgoing = stored(links.groupBy("kind", "src").agg(F.sum("count").alias("total")), "host_link_totals")
    share = (F.col("count") / F.col("total") * DAMPING).alias("share")
    over = stored(links.join(outgoing, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", share), "host_shares")
    # Ranks only grow; ``before`` takes the same steps one round later.
    ranks, growing = given.withColumn("before", F.lit(0.0)), True
    while growing:
        moved = ranks.join(over, ["kind", "host"]).select(
            "kind", F.col("dst").alias("host"), *[(F.col(name) * F.col("share")).alias(name) for name in ("rank", "before")]
        )
        ranks = moved.unionByName(given).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))
        # Stored in every round, so that Spark can split the links of a host with very many.
        ranks = stored(ranks, "host_ranks")
        growing = not ranks.where(F.col("rank") - F.col("before") > TOLERANCE * F.col("rank")).isEmpty()
    return ranks.drop("before")


def judge_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Allow or block every page.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (the one that decided, or null), ``verdict``, ``trust`` and ``distrust`` of
    its host.  A url that is null or has no ``://`` has an empty host and path,
    fits no rule and is allowed, as are hosts that neither rank reaches.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = pages.select(
        F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("rule")
    )
    verdicts = F.create_map(*[F.lit(text) for rule in rules for text in rule])
    judged = stored(judged.withColumn("ruled", verdicts[F.col("rule")]), "judged_pages")
    links = host_links(pages.select(host.alias("host"), F.col(html_col).alias("html")))
    hosts = judged.where("host <> ''").groupBy("host")
    seeds = stored(
        hosts.agg(F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked")),
        "host_seeds",
    )
    of_kind = lambda kind, df: df.select(F.lit(kind).alias("kind"), "*")
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "count")
    ranks = spread(
        of_kind("trust", seeds.select("host", F.col("allowed").alias("weight"))).unionByName(
            of_kind("distrust", seeds.select("host", F.col("blocked").alias("weight")))
        ),
        stored(of_kind("trust", links).unionByName(of_kind("distrust", back)), "host_directions"),
    )
    ranks = ranks.groupBy("host").pivot("kind", ["trust", "distrust"]).agg(F.sum("rank")).fillna(0.0)
    linked = links.select(F.explode(F.array("src", "dst")).alias("host"), F.lit(True).alias("linked")).distinct()
    bad = F.when(F.col("linked"), F.col("distrust") > F.col("trust")).otherwise(F.col("blocked") > F.col("allowed"))
    ranks = ranks.join(seeds, "host", "left").join(linked, "host", "left").select("host", "trust", "distrust", bad.alias("bad"))
    known = judged.join(stored(ranks, "host_trust"), "host", "left").fillna(0.0, ["trust", "distrust"])
    method = F.when(F.col("bad"), "block").otherwise("allow")
    return known.select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of the ``pages`` table."""
    return judge_pages(spark.read.parquet(table_path(folder, "pages")))
