"""Long-to-wide pivot keeping the first recorded value per name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.operators.names import qcol


def distinct_names(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of ``column``, sorted by code point.

    Runs one small job.  The result becomes a list of output columns; pass
    names explicitly to the pivot functions to skip it.
    """
    rows = df.where(qcol(column).isNotNull()).select(qcol(column).alias("name")).distinct().collect()
    return sorted(r["name"] for r in rows)


def pivot_first(
    df: DataFrame,
    index: Sequence[str],
    names_col: str = "QNAM",
    values_col: str = "QVAL",
    order_col: str | None = "_row_id",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct non-null ``index``, one column per name.

    Each cell is the value of the row with the lowest ``order_col`` among
    rows with that name and a non-null value (``''`` is a value).  Without an
    order column the smallest value is taken.  Names with no value at all do
    not become columns.  Columns are ``index`` then the names sorted.

    Each name is one ``min_by`` over a filtered argument, so the whole pivot is
    a single aggregation with map-side partial results: a subject with very
    many rows is reduced before the shuffle.
    """
    index = list(index)
    if order_col is not None and order_col not in df.columns:
        order_col = None
    rows = df.where(qcol(names_col).isNotNull() & qcol(values_col).isNotNull())
    for k in index:
        rows = rows.where(qcol(k).isNotNull())
    if names is None:
        names = distinct_names(rows, names_col)
    names = sorted(set(names))
    aggs = []
    for name in names:
        hit = qcol(names_col) == F.lit(name)
        value = F.when(hit, qcol(values_col))
        if order_col is None:
            aggs.append(F.min(value).alias(name))
        else:
            aggs.append(F.min_by(value, F.when(hit, qcol(order_col))).alias(name))
    if not aggs:
        return rows.select(*[qcol(k) for k in index]).distinct()
    return rows.groupBy(*[qcol(k) for k in index]).agg(*aggs)
