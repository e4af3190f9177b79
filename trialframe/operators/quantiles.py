"""Exact quantiles of columns with any number of distinct values.

A value is found by its position in sorted order without sorting the column.
Every pass estimates values on both sides of the position with a sketch, then
counts how many rows really lie before, between and after them.  The search
goes on inside the one range that holds the position, which shrinks about a
thousandfold with each pass, until its rows fit into one small list.  Sketches only
choose where to look: the counts decide, so the result is exact.  Tasks send
counts, sketches and at most ``LAST_ROWS`` values for each position, however long
the column is.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_ROWS = 20_000
ACCURACY = 10_000


@dataclass
class _Search:
    """Looks for the ``place``-th of the ``rows`` values strictly between ``low`` and ``high``."""

    place: int
    rows: int
    low: float | None = None
    high: float | None = None

    def holds(self, value: Column) -> Column:
        inside = F.lit(True)
        if self.low is not None:
            inside = inside & (value > F.lit(self.low))
        if self.high is not None:
            inside = inside & (value < F.lit(self.high))
        return inside

    def around(self, value: Column) -> Column:
        """Two estimates, most likely before and after the value at ``place``."""
        share, slack = self.place / max(1, self.rows - 1), 3 / ACCURACY
        both = [max(0.0, share - slack), min(1.0, share + slack)]
        return F.percentile_approx(F.when(self.holds(value), value), both, ACCURACY)

    def counts(self, value: Column, near: Sequence[float]) -> Column:
        """Rows of the range below and up to each estimate."""
        inside = self.holds(value)
        return F.array(*[F.count_if(inside & c) for x in near for c in (value < F.lit(x), value <= F.lit(x))])

    def narrow(self, near: Sequence[float], counts: Sequence[int]) -> float | None:
        """Go on in the part that holds ``place``; returns the value if an estimate is right."""
        passed = 0
        for x, (below, upto) in zip(near, (counts[:2], counts[2:]), strict=True):
            if self.place < below:
                self.high, self.rows, self.place = x, below - passed, self.place - passed
                return None
            if self.place < upto:
                return x
            self.low, passed = x, upto
        self.rows, self.place = self.rows - passed, self.place - passed
        return None


def values_at(df: DataFrame, value: Column, places: Iterable[int], rows: int, last_rows: int = LAST_ROWS) -> dict[int, float]:
    """The values at the given 0-based places of the sorted non-null ``value``, a double.

    ``rows`` is the number of non-null values.  NaN sorts after every number.  Reads
    the column twice for each pass, and once more at the end.
    """
    column = df.select(value.alias("v")).where("v IS NOT NULL")
    v, found = F.col("v"), {}
    searches = {p: _Search(p, rows) for p in set(places)}
    while wide := {p: s for p, s in searches.items() if s.rows > last_rows}:
        near = column.agg(*[s.around(v) for s in wide.values()]).first()
        counts = column.agg(*[s.counts(v, n) for s, n in zip(wide.values(), near, strict=True)]).first()
        for (p, s), n, c in zip(wide.items(), near, counts, strict=True):
            hit = s.narrow(n, c)
            if hit is not None:
                found[p] = hit
                del searches[p]
    if searches:
        # Neighbouring places mostly end in the same range, which is gathered once.
        ranges = {(s.low, s.high): s for s in searches.values()}
        names = {r: f"range{i}" for i, r in enumerate(ranges)}
        lists = column.agg(*[F.sort_array(F.collect_list(F.when(s.holds(v), v))).alias(names[r]) for r, s in ranges.items()])
        picked = lists.select(*[F.col(names[s.low, s.high])[s.place] for s in searches.values()]).first()
        found |= dict(zip(searches, picked, strict=True))
    return found


def exact_quantiles(
    df: DataFrame, value: Column, shares: Sequence[float], last_rows: int = LAST_ROWS
) -> list[float | None]:
    """Quantiles interpolated between the two values around position ``(n - 1) * share``.

    Nulls do not count; without any value every quantile is ``None``.
    """
    rows = df.agg(F.count(value)).first()[0]
    if not rows:
        return [None] * len(shares)
    positions = [(rows - 1) * share for share in shares]
    found = values_at(df, value, {f(p) for p in positions for f in (math.floor, math.ceil)}, rows, last_rows)
    out = []
    for p in positions:
        low, high = found[math.floor(p)], found[math.ceil(p)]
        out.append(low if low == high else low + (p - math.floor(p)) * (high - low))
    return out
