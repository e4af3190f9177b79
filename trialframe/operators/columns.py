"""Column selection, renaming and filling with the study semantics.

Renames are simultaneous (``a->b, b->c`` gives ``b, c``, never ``c, c``) and
filling touches only the columns it names that exist, with text ``''`` left
alone: blank and null are different values in study data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.operators.names import qcol


def select_vars(df: DataFrame, names: Sequence[str], missing: str = "error") -> DataFrame:
    """Keep ``names`` in the given order.

    ``missing='error'`` raises for a name the table lacks; ``missing='null'``
    adds it as a null string column instead.
    """
    present = set(df.columns)
    absent = [n for n in names if n not in present]
    if absent and missing == "error":
        raise KeyError(f"columns not in table: {absent}")
    return df.select(
        *[qcol(n) if n in present else F.lit(None).cast("string").alias(n) for n in names]
    )


def rename_vars(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all mapped columns at once; names not in the table are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def fill_missing(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Replace null by ``value`` in the listed columns that exist."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: F.coalesce(qcol(c), F.lit(value)) for c in present})


def rename_and_fill(df: DataFrame, mapping: Mapping[str, str], fill_value=None) -> DataFrame:
    """Rename simultaneously, then fill null in every target name that exists.

    ``fill_value=None`` turns filling off; ``0`` and ``''`` do fill.  A target
    name that exists without having been produced by the rename is filled too.
    """
    renamed = rename_vars(df, mapping)
    if fill_value is None:
        return renamed
    return fill_missing(renamed, list(dict.fromkeys(mapping.values())), fill_value)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and blanks count); null never matches.

    A plain comparison with a literal, so Spark pushes it into the Parquet scan.
    """
    return df.where(qcol(column) == F.lit(value))


def conditional_assign(mask: Column, source: Column | str, default="") -> Column:
    """A column that is ``source`` where ``mask`` holds and ``default`` elsewhere."""
    src = qcol(source) if isinstance(source, str) else source
    return F.when(mask, src).otherwise(F.lit(default))
