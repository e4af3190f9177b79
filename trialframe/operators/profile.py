"""Profiles and checks of a table.

Each profile is an aggregation that Spark runs with map-side partial
results, so a frequent value or a large group never lands whole in one task.
Statistics that need a threshold (the histogram's range) read it through a
scalar subquery instead of collecting it on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trialframe.functions.dates import days_to_timestamp
from trialframe.operators.names import qcol
from trialframe.operators.quantiles import exact_quantiles
from trialframe.operators.ranking import number_rows, value_counts

QUARTILES = [0.25, 0.5, 0.75]


class DuplicateKeyError(AssertionError):
    """Raised when a key that must be unique repeats."""


def level_counts(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Rows per level of an ordered category, listing empty levels with 0.

    Adds ``rank``: count descending, ties by level order.
    """
    spark = df.sparkSession
    level_df = spark.createDataFrame(
        [(lv, i) for i, lv in enumerate(levels)],
        StructType([StructField(column, StringType()), StructField("_level", LongType())]),
    )
    counts = value_counts(df, column)
    joined = level_df.join(counts, on=column, how="left").select(
        column, F.coalesce("count", F.lit(0)).cast("long").alias("count"), "_level"
    )
    ranked = number_rows(joined, [F.desc("count"), F.asc("_level")], "rank")
    return ranked.select(column, "count", "rank")


def frequency_table(
    df: DataFrame, column: str, value_name: str, count_name: str = "Count", counts: DataFrame | None = None
) -> DataFrame:
    """Counts of each non-null level, ordered by level (code point order).

    ``counts`` may supply precomputed ``column, count`` rows.
    """
    return (
        (value_counts(df, column) if counts is None else counts)
        .select(qcol(column).alias(value_name), F.col("count").alias(count_name))
        .orderBy(value_name)
    )


def two_way_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Rows per ``(row, col)`` pair, leaving out nulls in either."""
    return df.where(qcol(row).isNotNull() & qcol(col).isNotNull()).groupBy(qcol(row), qcol(col)).count()


def distinct_values(df: DataFrame, column: str, order_col: str | None = None) -> DataFrame:
    """Distinct values of ``column``; null is a value of its own.

    With ``order_col`` (such as ``_row_id``) the values also get ``first_seen``,
    the ``order_col`` value of their first appearance; sorting by it gives the
    order of first appearance without gathering the values into one task.
    """
    if order_col is None:
        return df.select(qcol(column)).distinct()
    return df.groupBy(qcol(column)).agg(F.min(qcol(order_col)).alias("first_seen"))


def group_min_max(
    df: DataFrame,
    keys: Sequence[str] | str,
    minimums: Mapping[str, object] | None = None,
    maximums: Mapping[str, object] | None = None,
) -> DataFrame:
    """Named minimums and maximums per key, skipping nulls; null keys are dropped.

    ``minimums`` and ``maximums`` map output names to columns or expressions.
    One hash aggregation with map-side partial results.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = df
    for k in keys:
        rows = rows.where(qcol(k).isNotNull())
    aggs = [F.min(qcol(c) if isinstance(c, str) else c).alias(n) for n, c in (minimums or {}).items()]
    aggs += [F.max(qcol(c) if isinstance(c, str) else c).alias(n) for n, c in (maximums or {}).items()]
    return rows.groupBy(*[qcol(k) for k in keys]).agg(*aggs)


def count_distinct(df: DataFrame, column: str, approx: bool = False, rsd: float = 0.005) -> DataFrame:
    """Number of distinct non-null values as ``n_subjects``-style one-row table.

    ``approx=True`` uses a HyperLogLog++ sketch with relative standard
    deviation ``rsd``: fixed memory per task and a merge of sketches instead
    of a shuffle of all distinct values.
    """
    if approx:
        agg = F.approx_count_distinct(qcol(column), rsd=rsd)
    else:
        agg = F.count_distinct(qcol(column))
    return df.agg(agg.cast("long").alias("n"))


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns and emptiness of each table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"),
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
            (F.col("n_rows") == 0).alias("is_empty"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and null count of every column.

    One aggregation pass computes all null counts; the per-column rows are
    then unfolded from that single row.  ``''`` and NaN are not null.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(qcol(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"_n{i}").alias("n_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def _literals(values: Sequence[float | None]) -> Column:
    return F.array(*[F.lit(x).cast("double") for x in values])


def describe(df: DataFrame, column: str, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of a numeric column.

    ``exact=True`` interpolates quartiles between order statistics (position
    ``(n - 1) p``), which small jobs find right away, in fixed memory however many
    distinct values there are.  ``exact=False`` uses the streaming
    approximate percentile, which returns observed values in the same single pass.
    """
    v = qcol(column).cast("double")
    if exact:
        q = _literals(exact_quantiles(df, v, QUARTILES))
    else:
        q = F.percentile_approx(v, QUARTILES, accuracy)
    stats = df.where(v.isNotNull()).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    )
    return stats.select(
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
    )


def describe_dates(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, min, interpolated quartiles and max of a date column.

    Mean and quartiles are computed on days since 1970-01-01 and returned as
    UTC timestamps rounded to the second; min and max stay dates.
    """
    d = qcol(column)
    days = F.unix_date(d).cast("double")
    stats = df.where(d.isNotNull()).agg(
        F.count(d).alias("count"),
        F.avg(days).alias("_mean"),
        F.min(d).alias("min"),
        _literals(exact_quantiles(df, days, QUARTILES)).alias("_q"),
        F.max(d).alias("max"),
    )
    return stats.select(
        "count",
        days_to_timestamp(F.col("_mean")).alias("mean"),
        "min",
        days_to_timestamp(F.col("_q")[0]).alias("q25"),
        days_to_timestamp(F.col("_q")[1]).alias("q50"),
        days_to_timestamp(F.col("_q")[2]).alias("q75"),
        "max",
    )


def unique_key_violations(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Key values on more than one row, with their row count."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*[qcol(k) for k in keys]).count().where(F.col("count") > 1)


def assert_unique_key(df: DataFrame, key: Sequence[str] | str, what: str = "table") -> None:
    """Raise :class:`DuplicateKeyError` if the key repeats; reads only the key columns."""
    keys = [key] if isinstance(key, str) else list(key)
    bad = unique_key_violations(df.select(*[qcol(k) for k in keys]), keys).limit(5).collect()
    if bad:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise DuplicateKeyError(f"{what}: key {keys} repeats, for example {shown}")


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    The last bin is closed, empty bins are kept, and a constant column is
    widened by 0.5 on each side.  No rows when every value is null.
    """
    spark: SparkSession = df.sparkSession
    v = qcol(column).cast("double")
    values = df.where(v.isNotNull()).select(v.alias("v"))
    bounds = values.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    lo_hi = bounds.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    lo = lo_hi.select("lo").scalar()
    hi = lo_hi.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    counts = (
        values.select(F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .count()
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .where(lo.isNotNull())
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lower"),
            (lo + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )
