"""Contradictions: subjects with several values where only one can be true."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def values_disagree(values: Column) -> Column:
    """Whether an array of strings holds two that can't mean the same value.

    ``#`` stands for an unknown digit.  Two values agree if they are equal with
    all digits unknown, and no place has two different digits.  So all pairs
    are judged at once, by the digits that each place has.
    """
    shapes = F.array_distinct(F.transform(values, lambda v: F.regexp_replace(v, "[0-9]", "#")))

    def digits_differ(place: Column) -> Column:
        found = F.filter(F.transform(values, lambda v: F.substr(v, place, F.lit(1))), lambda c: c.between("0", "9"))
        return F.array_min(found) != F.array_max(found)

    # A sequence from 1 to 0 would count down, and empty values have no place.
    places = F.sequence(F.lit(1), F.greatest(F.char_length(F.get(values, 0)), F.lit(1)))
    return (F.size(shapes) > 1) | F.exists(places, lambda place: F.coalesce(digits_differ(place), F.lit(False)))


def contradictory_facts(facts: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """``subject, predicate, objects, fact_ids`` where a predicate of ``predicates`` has values that disagree.

    ``objects`` holds all distinct values, also those that agree, and
    ``fact_ids`` the distinct ids of their facts without the empty one, both in
    binary order.
    """
    groups = facts.where(F.col("predicate").isin(*predicates)).groupBy("subject", "predicate")
    found = groups.agg(
        F.sort_array(F.collect_set("object")).alias("objects"),
        F.sort_array(F.collect_set(F.when(F.col("rdf_id") != "", F.col("rdf_id")))).alias("fact_ids"),
    )
    return found.where((F.size("objects") > 1) & values_disagree(F.col("objects")))
