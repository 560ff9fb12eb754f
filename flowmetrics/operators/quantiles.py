"""Exact quantiles of integer columns whose distinct values fit no single task.

A quantile sketch gives a value a little below and a little above each
quantile. Counting the rows on either side of these values either settles a
quantile, as with heavily repeated values, or leaves a narrow range that holds
it; only that range is then sorted, by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.ordering import running_total_before

#: Items that a sketch keeps; its ranks are then off by less than `RANK_MARGIN` in nearly all cases.
#: A rank further off makes a range wider, and the result stays exact.
SKETCH_SIZE = 1000
RANK_MARGIN = 0.005


class Cut(NamedTuple):
    """A value, and how many rows lie below it and up to it."""

    value: int
    below: int
    upto: int


class Gap(NamedTuple):
    """A position among the values of a column between two cuts."""

    column: str
    low: Cut
    high: Cut


def sketched_quantiles(value: Column, shares: Sequence[float]) -> Column:
    """Values of an integer column near the given shares of its rows; null without values."""
    sketch = F.kll_sketch_agg_bigint(value.cast("bigint"), SKETCH_SIZE)
    ranks = F.array(*[F.lit(min(max(float(s), 0.0), 1.0)) for s in shares])
    return F.when(F.count(value) > 0, F.kll_sketch_get_quantile_bigint(sketch, ranks))


def _cuts(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[Cut]]:
    """Values around each quantile, and the least and greatest, with their exact ranks."""
    around = [s + margin for s in shares for margin in (-RANK_MARGIN, RANK_MARGIN)]
    near = df.agg(*[f(F.col(f"`{c}`")).alias(f"{name}_{i}") for i, c in enumerate(columns) for name, f in (
        ("near", lambda v: sketched_quantiles(v, around)), ("min", F.min), ("max", F.max))]).first()
    values = [sorted({*(near[f"near_{i}"] or ()), near[f"min_{i}"], near[f"max_{i}"]} - {None}) for i in range(len(columns))]
    counts = [f.alias(f"{name}_{i}_{j}") for i, c in enumerate(columns) for j, v in enumerate(values[i]) for name, f in (
        ("below", F.count_if(F.col(f"`{c}`") < v)), ("upto", F.count_if(F.col(f"`{c}`") <= v)))]
    ranks = df.agg(*counts).first() if counts else None
    return {c: [Cut(v, ranks[f"below_{i}_{j}"], ranks[f"upto_{i}_{j}"]) for j, v in enumerate(values[i])] for i, c in enumerate(columns)}


def _values_in_gaps(df: DataFrame, gaps: dict[Gap, set[int]]) -> dict[tuple[str, int], int]:
    """The values at the given positions of each gap's column."""
    held = F.array(*[
        F.when((F.col(f"`{g.column}`") > g.low.value) & (F.col(f"`{g.column}`") < g.high.value),
               F.struct(F.lit(i).alias("gap"), F.col(f"`{g.column}`").cast("bigint").alias("value")))
        for i, g in enumerate(gaps)])
    counts = df.select(F.inline(F.filter(held, lambda x: x.isNotNull()))).groupBy("gap", "value").agg(F.count(F.lit(1)).alias("n"))
    # All gaps stand in one order, each after the rows of those before it.
    wanted, before = {}, 0
    for gap, positions in gaps.items():
        wanted |= {before + p - gap.low.upto: (gap.column, p) for p in positions}
        before += gap.high.below - gap.low.upto
    totals = running_total_before(counts, [F.col("gap"), F.col("value")], "n", "before")
    at = F.explode(F.filter(F.lit(sorted(wanted)), lambda p: (p >= F.col("before")) & (p < F.col("before") + F.col("n"))))
    return {wanted[r["at"]]: r["value"] for r in totals.select(at.alias("at"), "value").collect()}


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float] | None]:
    """Quantiles of integer columns by linear interpolation at position (n - 1) * share.

    Nulls are left out; a column without values has None. Runs two passes over
    the columns, and a third if a quantile isn't among the repeated values.
    """
    cuts = _cuts(df, columns, shares) if columns else {}
    found: dict[tuple[str, int], int] = {}
    gaps: dict[Gap, set[int]] = {}
    places = {c: [(cuts[c][-1].upto - 1) * s for s in shares] if cuts[c] else [] for c in columns}
    for c in columns:
        for position in {edge(p) for p in places[c] for edge in (floor, ceil)}:
            for cut in cuts[c]:
                if cut.below <= position < cut.upto:
                    found[c, position] = cut.value
            for low, high in pairwise(cuts[c]):
                if low.upto <= position < high.below:
                    gaps.setdefault(Gap(c, low, high), set()).add(position)
    if gaps:
        found |= _values_in_gaps(df, gaps)
    between = lambda c, p: found[c, floor(p)] + (p - floor(p)) * (found[c, ceil(p)] - found[c, floor(p)])
    return {c: [float(between(c, p)) for p in places[c]] or None for c in columns}
