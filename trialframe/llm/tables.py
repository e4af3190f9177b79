"""Table helpers of the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.sources.paths import new_run_dir, scratch_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_WORKSPACES: ContextVar[tuple[str, ...]] = ContextVar("workspaces", default=())


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[None]:
    """Tables that are :func:`stored` inside the ``with`` block are removed at its end.

    Store what must outlast it with ``keep=True``; in a workspace within another one
    such a table goes with the outer one.
    """
    with scratch_dir(spark, name) as path:
        outer = _WORKSPACES.set((*_WORKSPACES.get(), path))
        try:
            yield
        finally:
            _WORKSPACES.reset(outer)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new folder of its own in the shared output folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read, not a recomputation,
    and several consumers share one computation.  The shuffle files behind the
    table are dropped as soon as it is written.  Inside a :func:`workspace` the table
    goes with it, unless ``keep`` is set.
    """
    spark = df.sparkSession
    work = _WORKSPACES.get()[: -1 if keep else None]
    path = f"{work[-1]}/{name}-{uuid.uuid4().hex[:12]}" if work else new_run_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def one_row_per_id(df: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """``id_col`` and ``columns``, one row for each non-null id.

    Ids are expected to be unique, which one cheap pass over the id column
    checks.  Only if some id repeats are the rows grouped, keeping the
    greatest values (nulls last) of each id.
    """
    rows = df.select(id_col, *columns).where(F.col(id_col).isNotNull())
    ids = rows.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    if not ids.where("n > 1").limit(1).collect():
        return rows
    best = rows.groupBy(id_col).agg(F.max(F.struct(*columns)).alias("_best"))
    return best.select(id_col, *[F.col("_best")[c].alias(c) for c in columns])


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcasting if it has at most ``most_rows`` rows; leave the join
    strategy to Spark otherwise.  Meant for narrow tables, whose rows take a few dozen bytes."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def fold(id_col: str, parts: int) -> Column:
    """A stable split of rows into ``parts`` folds by their id, for held-out checks."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))
