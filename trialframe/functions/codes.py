"""Code lists, conditional values, flags and bins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: Mapping) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.create_map(*pairs)


def map_codes(c: Column | str, mapping: Mapping) -> Column:
    """Exact code-list lookup; an unmapped or null value gives null."""
    return F.try_element_at(_literal_map(mapping), _col(c))


def map_codes_default(c: Column | str, mapping: Mapping, default) -> Column:
    """Code-list lookup with a catch-all that also catches null input."""
    return F.coalesce(map_codes(c, mapping), F.lit(default))


def case_select(conditions: Sequence[tuple[Column, object]], default) -> Column:
    """The value of the first true condition, else ``default``.

    A null condition counts as false, as in a SQL ``CASE``.
    """
    expr = None
    for cond, value in conditions:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)


def yn_flag(cond: Column) -> Column:
    """``'Y'`` where the condition holds, otherwise ``'N'``; never null."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def bin_values(
    c: Column | str,
    edges: Sequence[float],
    labels: Sequence[str],
    closed: str = "right",
) -> Column:
    """Label values by the interval of ``edges`` they fall in.

    ``closed='right'`` gives intervals ``(e[i], e[i+1]]`` with the lowest edge
    included; ``closed='left'`` gives ``[e[i], e[i+1])`` with the highest edge
    included.  Values outside the edges, null and NaN give null.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need exactly one label per interval")
    if closed not in ("right", "left"):
        raise ValueError("closed must be 'right' or 'left'")
    v = _col(c)
    lo, hi = float(edges[0]), float(edges[-1])
    expr = None
    for i, label in enumerate(labels):
        upper = float(edges[i + 1])
        if closed == "right":
            cond = v <= F.lit(upper)
        elif i == len(labels) - 1:
            cond = v <= F.lit(upper)
        else:
            cond = v < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    in_range = v.isNotNull() & ~F.isnan(v) & (v >= F.lit(lo)) & (v <= F.lit(hi))
    return F.when(in_range, expr)
