"""Column-name helpers.

Study variable names may contain characters Spark treats specially (dots),
so every reference to a data-dependent name goes through :func:`qcol`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name for use in Spark expressions."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str, table: str | None = None) -> Column:
    """A column reference that is safe for any name, optionally table-qualified."""
    return F.col(f"{table}.{quote(name)}" if table else quote(name))


def storable(df: DataFrame) -> DataFrame:
    """``df`` with names that stay apart without regard to case, as stored tables need.

    Of names that differ only in case, the second gets the suffix ``_2``, and so on.
    """
    taken: set[str] = set()
    names = []
    for name in df.columns:
        stored, turn = name, 1
        while stored.lower() in taken:
            turn += 1
            stored = f"{name}_{turn}"
        taken.add(stored.lower())
        names.append(stored)
    return df.toDF(*names)
