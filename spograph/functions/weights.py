"""Triad weights and the balance score, in exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact integers wide enough for sums of degree products.
EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """Cast to the exact 38-digit integer type used for weights."""
    return _col(c).cast(EXACT)


def triad_weight(d1: Column | str, d2: Column | str, d3: Column | str) -> Column:
    """Product of three out-degrees, exact past the 64-bit range."""
    return (exact(d1) * exact(d2) * exact(d3)).cast(EXACT)


def balance_score(ac: Column | str, pc: Column | str) -> Column:
    """``ac * pc / (ac + pc)`` in double precision: half the harmonic mean."""
    a = _col(ac).cast("double")
    p = _col(pc).cast("double")
    return a * p / (a + p)
