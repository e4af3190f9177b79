"""Latest row per key, top-k values and first rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.operators.names import qcol


def sort_desc(df: DataFrame, column: str, tie_col: str | None = "_row_id") -> DataFrame:
    """Sort by ``column`` descending with nulls last, ties by ``tie_col`` ascending.

    A total order is needed wherever the first row is taken; a global sort is
    a range-partitioned shuffle, so prefer :func:`latest_per_key` for
    per-key firsts.
    """
    order = [F.desc_nulls_last(qcol(column))]
    if tie_col and tie_col in df.columns:
        order.append(F.asc_nulls_last(qcol(tie_col)))
    return df.orderBy(*order)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    order_col: str,
    tie_col: str = "_row_id",
) -> DataFrame:
    """Keep one row per key: the latest ``order_col``, nulls only if nothing is dated.

    Ties go to the lowest ``tie_col``.  Planned as ``row_number() == 1`` over
    a window partitioned by the key; Spark adds a partial group limit before
    the shuffle, so each map task forwards at most one row per key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*[qcol(k) for k in keys]).orderBy(
        F.desc_nulls_last(qcol(order_col)), F.asc_nulls_last(qcol(tie_col))
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add 1-based positions in ``order`` to a small, bounded table."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column``: ``column, count``."""
    return df.where(qcol(column).isNotNull()).groupBy(qcol(column)).count()


def top_k_values(df: DataFrame, column: str, k: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values with their counts and ``rank``.

    Ties in count go to the smaller value.  Never more than ``k`` rows.
    ``counts`` may supply precomputed ``column, count`` rows.
    """
    counts = value_counts(df, column) if counts is None else counts
    order = [F.desc("count"), F.asc(qcol(column))]
    top = counts.orderBy(*order).limit(k)
    return number_rows(top, order, "rank")


def head(df: DataFrame, n: int = 5, order_col: str = "_row_id", position: str = "position") -> DataFrame:
    """The ``n`` first rows by ``order_col``, numbered from 1 in column ``position``."""
    order = [F.asc(qcol(order_col))]
    top = df.orderBy(*order).limit(n)
    numbered = number_rows(top, order, position)
    return numbered.select(position, *[qcol(c) for c in df.columns])
