"""A profile-and-check report of a built ADSL.

The report is one long table, ``section, item, value, count``, so every
check is a Spark aggregation and nothing is printed or collected:

* ``head``: the first five subjects by ``USUBJID`` as JSON rows;
* ``column``: each column's type (``value``) and null count (``count``);
* ``distinct SEX`` / ``distinct RACE``: the values recorded;
* ``describe AGE``: count, mean, std, min, quartiles and max;
* ``counts SEX``: subjects per sex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators.profile import column_profile, describe, distinct_values
from trialframe.operators.ranking import head, value_counts
from trialframe.plans.adsl import build_adsl, write_table
from trialframe.sources.paths import new_run_dir
from trialframe.sources.study import StudyFolder

REPORT_COLUMNS = ["section", "item", "value", "count"]


def _rows(df: DataFrame, section: str, item, value, count) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        value.cast("string").alias("value"),
        count.cast("long").alias("count"),
    )


def table_checks(table: DataFrame, key: str = "USUBJID") -> DataFrame:
    """The check report of a subject-level table (see the module docstring)."""
    first = head(table, 5, key)
    parts = [
        _rows(first, "head", F.col("position"), F.to_json(F.struct(*[F.col(c) for c in table.columns])), F.lit(None)),
        _rows(column_profile(table), "column", F.col("column"), F.col("type"), F.col("n_null")),
    ]
    for c in ("SEX", "RACE"):
        if c in table.columns:
            parts.append(_rows(distinct_values(table, c), f"distinct {c}", F.col(c), F.lit(None), F.lit(None)))
    if "AGE" in table.columns:
        stats = describe(table, "AGE")
        unfolded = stats.select(
            F.inline(F.array(*[F.struct(F.lit(s).alias("k"), F.col(s).cast("double").alias("v")) for s in stats.columns]))
        )
        parts.append(_rows(unfolded, "describe AGE", F.col("k"), F.col("v"), F.lit(None)))
    if "SEX" in table.columns:
        parts.append(_rows(value_counts(table, "SEX"), "counts SEX", F.col("SEX"), F.lit(None), F.col("count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build ADSL, write it, and return the check report of the written table."""
    study = StudyFolder(spark, folder)
    built = build_adsl(study.table("dm"), study.optional("suppdm"), study.table("ex"), study.table("ds"))
    table = write_table(built, new_run_dir(spark, "table_checks") + "/adsl")
    return table_checks(table)
