"""Whom an entity reaches by directed edges: shortest chains, and the few that reach most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spograph.operators.dense_ids import number_vertices
from spograph.session import new_output_dir, stored


def shortest_chains(edges: DataFrame, source: str) -> DataFrame:
    """``id, hops, chain``: the shortest directed chain from ``source`` to everyone it reaches.

    ``chain`` names the vertices from ``source`` to ``id``.  Of several
    shortest chains, the smallest counts, name by name in binary order.  A
    source without edges gives no rows.

    Each round writes the vertices one hop further to their own folder, so no
    vertex is written twice.  All chains of a round are equally long; so the
    smallest chain of a vertex extends the smallest one of a vertex before it.
    Chains hold vertex numbers, in the order of the names, until all are found.
    """
    spark = edges.sparkSession
    names, pairs = number_vertices(edges.select("src", "dst").distinct())
    reached = new_output_dir(spark, "chains")
    schema = "id bigint, chain array<bigint>, hops int"
    found = names.where(F.col("name") == source).select("id", F.array("id").alias("chain"))
    hops = 0
    while True:
        found.write.parquet(f"{reached}/hops={hops}")
        last = spark.read.schema("id bigint, chain array<bigint>").parquet(f"{reached}/hops={hops}")
        if last.isEmpty():
            break
        known = spark.read.schema(schema).parquet(reached).select("id")
        onward = pairs.join(last.withColumnRenamed("id", "src"), "src").join(known.withColumnRenamed("id", "dst"), "dst", "left_anti")
        found = onward.groupBy(F.col("dst").alias("id")).agg(F.min("chain").alias("chain"))
        found = found.select("id", F.concat("chain", F.array("id")).alias("chain"))
        hops += 1
    places = spark.read.schema(schema).parquet(reached).select(F.col("id").alias("end"), "hops", F.posexplode("chain").alias("place", "id"))
    named = places.join(names, "id").groupBy("end", "hops").agg(F.array_sort(F.collect_list(F.struct("place", "name"))).alias("chain"))
    return named.select(F.element_at("chain.name", -1).alias("id"), "hops", F.col("chain.name").alias("chain"))


def seed_set(edges: DataFrame, k: int = 15, first: int = 100) -> DataFrame:
    """``rank, id, n_new, n_total``: vertices that together reach the most others in two steps.

    A vertex reaches itself and everyone one or two edges from it.  Each time
    the vertex is chosen that reaches most vertices not reached so far, the
    smaller name on ties, until ``k`` are chosen or everyone is reached.

    Listing all that each vertex reaches would be quadratic in the degrees.
    But what a vertex adds never grows, so its last count is a bound, and the
    number of its two-step walks is one at the start.  In each round, the
    ``first`` vertices of the highest bounds are counted, then all others whose
    bound is no lower than the best count, if there are any: the rest can't win.
    Vertices are counted by number, in the order of their names.
    """
    spark = edges.sparkSession
    names, pairs = number_vertices(edges)
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("src")).select("src", F.col("src").alias("dst"))
    # With an edge from each vertex to itself, two steps cover none and one too.
    steps = stored(pairs.unionByName(ids).distinct(), "seed_steps")
    degrees = stored(steps.groupBy("src").agg(F.count(F.lit(1)).alias("n")), "seed_degrees")
    walks = steps.join(degrees.select(F.col("src").alias("dst"), "n"), "dst")
    bounds = stored(walks.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("bound")), "seed_bounds")
    covered_dir = new_output_dir(spark, "seed_reach")

    def reach(candidates: DataFrame) -> DataFrame:
        near = steps.join(candidates.select(F.col("id").alias("src")), "src").select(F.col("src").alias("id"), F.col("dst").alias("via"))
        return near.join(steps.select(F.col("src").alias("via"), F.col("dst").alias("reached")), "via").select("id", "reached").distinct()

    def counts(candidates: DataFrame) -> DataFrame:
        found = reach(candidates)
        if chosen:
            found = found.join(spark.read.schema("reached bigint").parquet(covered_dir).select("reached"), "reached", "left_anti")
        new = found.groupBy("id").agg(F.count(F.lit(1)).alias("n_new"))
        # A candidate that adds nothing keeps a row, and so gets a bound of 0.
        return stored(candidates.select("id").join(new, "id", "left").select("id", F.coalesce("n_new", F.lit(0)).alias("n_new")), "seed_counts")

    best_first = [F.col("n_new").desc(), F.col("id")]
    chosen: list[tuple[int, int, int, int]] = []
    total = 0
    while len(chosen) < k:
        highest = bounds.orderBy(F.col("bound").desc(), "id").take(first + 1)
        if not highest or highest[0].bound == 0:
            break
        top = spark.createDataFrame(highest[:first], bounds.schema)
        counted = counts(top)
        best = counted.orderBy(*best_first).first()
        if len(highest) > first and highest[first].bound >= max(best.n_new, 1):
            rivals = bounds.where(F.col("bound") >= max(best.n_new, 1)).join(top, "id", "left_anti")
            counted = counted.unionByName(counts(rivals))
            best = counted.orderBy(*best_first).first()
        if best.n_new == 0:
            break
        winner = spark.createDataFrame([(best.id,)], "id bigint")
        reach(winner).select("reached").write.parquet(f"{covered_dir}/place={len(chosen)}")
        total += best.n_new
        chosen.append((len(chosen) + 1, best.id, best.n_new, total))
        left = bounds.join(counted, "id", "left")
        bounds = stored(left.select("id", F.coalesce("n_new", "bound").alias("bound")), "seed_bounds")
    seeds = spark.createDataFrame(chosen, "rank int, id bigint, n_new long, n_total long")
    return names.join(F.broadcast(seeds), "id").select("rank", F.col("name").alias("id"), "n_new", "n_total")
