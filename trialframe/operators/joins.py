"""Joins with the study-table conventions.

``merge_left`` keeps every left row, matches keys by plain equality (null
keys never match) and suffixes clashing non-key names with ``_x`` (left) and
``_y`` (right).  Names are compared case-insensitively, as Spark resolves
them.  The join algorithm is left to Catalyst and adaptive execution: a
small side is broadcast at run time from its measured size, a large one is
shuffled, and skewed partitions are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.operators.names import qcol


def merge_left(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    how: str = "left",
) -> DataFrame:
    """Left-join ``right`` onto ``left`` on the ``on`` columns.

    Output columns: the left columns in order (keys where they stand), then
    the right non-key columns in order.  A left row matching k right rows
    appears k times.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_set = {k.lower() for k in keys}
    left_other = [c for c in left.columns if c.lower() not in key_set]
    right_other = [c for c in right.columns if c.lower() not in key_set]
    clash = {c.lower() for c in left_other} & {c.lower() for c in right_other}
    # The right side gets names of its own, so names that differ only in case stay apart.
    private = {c: f"_r{i}" for i, c in enumerate(right.columns)}
    place = {c.lower(): p for c, p in private.items()}
    lx, rx = left.alias("_l"), right.toDF(*private.values())
    cond = [qcol(k, "_l") == F.col(place[k.lower()]) for k in keys]
    joined = lx.join(rx, cond, how)
    out = []
    for c in left.columns:
        name = c + suffixes[0] if c.lower() in clash else c
        out.append(qcol(c, "_l").alias(name))
    for c in right_other:
        name = c + suffixes[1] if c.lower() in clash else c
        out.append(F.col(private[c]).alias(name))
    return joined.select(*out)


def filter_in_set(df: DataFrame, keys: DataFrame, column: str, bounded: bool = False) -> DataFrame:
    """Keep rows of ``df`` whose ``column`` value occurs in ``keys[column]``.

    A semi-join, so ``df`` rows are never multiplied.  ``bounded=True``
    declares that ``keys`` has a small fixed size (such as a top-k result),
    which makes broadcasting it safe at any scale.
    """
    k = keys.select(qcol(column)).where(qcol(column).isNotNull())
    if bounded:
        k = F.broadcast(k)
    return df.join(k, on=column, how="left_semi")
