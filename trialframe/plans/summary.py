"""Baseline and disposition tables: the safety population summarized by actual arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.plans.adsl import ADSL_SQL, DEFAULT, adsl
from trialframe.plans.settings import StudySettings
from trialframe.sources.study import StudyFolder

ARM = "TRT01A"
TOTAL = "Total"
CATEGORIES = ["AGEGRP1", "SEX", "RACE", "EOSSTT", "DCSREAS"]


def _by_arm(rows: DataFrame, *keys: str):
    """Group by arm and ``keys``, and by ``keys`` alone for all arms together."""
    return rows.groupingSets([[F.col(c) for c in (ARM, *keys)], [F.col(c) for c in keys]], ARM, *keys)


# The arm of a group, as :func:`_by_arm` makes them.
def _arm():
    return F.when(F.grouping(ARM) == 1, TOTAL).otherwise(F.col(ARM)).alias("arm")


def adsl_summary(subjects: DataFrame, settings: StudySettings = DEFAULT) -> DataFrame:
    """``arm, variable, level, value, pct`` for the subjects of ADSL with ``SAFFL`` ``'Y'``.

    For ``AGE`` the levels are the statistics n, mean, sd, min, median and max.  For a
    category, ``value`` counts the subjects of a level and ``pct`` is their share of the
    arm.  Every arm, and ``Total``, lists every level found in any arm and every age
    group, with 0 where it has no subject.  A missing category is the level ``''``.

    Subjects are counted inside the map tasks; the levels are completed on the counts,
    which are as many as there are arms and levels.
    """
    safe = subjects.where("SAFFL = 'Y'").select(ARM, "AGE", *CATEGORIES)

    age = F.col("AGE")
    numbers = {
        "n": F.count(age).cast("double"), "mean": F.avg(age), "sd": F.stddev_samp(age),
        "min": F.min(age), "median": F.median(age), "max": F.max(age),
    }
    ages = _by_arm(safe).agg(_arm(), *[v.alias(k) for k, v in numbers.items()])
    stats = F.array(*[F.struct(F.lit(k).alias("level"), F.col(k).alias("value")) for k in numbers])
    ages = ages.select("arm", F.lit("AGE").alias("variable"), F.inline(stats)).withColumn("pct", F.lit(None).cast("double"))

    levels = F.array(*[F.struct(F.lit(c).alias("variable"), F.coalesce(c, F.lit("")).alias("level")) for c in CATEGORIES])
    counted = _by_arm(safe.select(ARM, F.inline(levels)), "variable", "level").agg(_arm(), F.count(F.lit(1)).alias("n"))
    always = safe.sparkSession.createDataFrame(
        [("AGEGRP1", label) for label in settings.age_labels], "variable string, level string"
    ).select("variable", "level", F.lit(None).cast("string").alias("arm"), F.lit(None).cast("long").alias("n"))
    found = F.collect_list(F.when(F.col("arm").isNotNull(), F.struct("arm", "n")))
    by_level = (
        counted.select("variable", "level", "arm", "n").unionByName(always)
        .groupBy("variable", "level").agg(F.map_from_entries(found).alias("found"))
    )
    sizes = _by_arm(safe).agg(_arm(), F.count(F.lit(1)).alias("size"))
    arms = sizes.agg(F.collect_list(F.struct("arm", "size"))).scalar()
    complete = by_level.select("variable", "level", "found", F.inline(arms)).withColumn(
        "value", F.coalesce(F.col("found")[F.col("arm")], F.lit(0)).cast("double")
    )
    return ages.unionByName(
        complete.select("arm", "variable", "level", "value", (100 * F.col("value") / F.col("size")).alias("pct"))
    )


def adsl_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the study's safety population; fails if a subject repeats in DM."""
    study = StudyFolder(spark, folder)
    return adsl_summary(adsl(study.table("dm"), study.table("suppdm"), study.table("ex"), study.table("ds")))


# --- reference SQL (DuckDB, over views named after the study tables) --------

_NUMBERS_SQL = {
    "n": "CAST(count(AGE) AS DOUBLE)", "mean": "avg(AGE)", "sd": "stddev_samp(AGE)",
    "min": "min(AGE)", "median": "median(AGE)", "max": "max(AGE)",
}

ADSL_SUMMARY_SQL = (
    f"WITH s AS (SELECT * FROM ({ADSL_SQL}) WHERE SAFFL = 'Y'), "
    "t AS (SELECT TRT01A AS arm, * FROM s UNION ALL SELECT 'Total', * FROM s), "
    "a AS (SELECT arm, count(*) AS size FROM t GROUP BY arm), "
    "c AS (" + " UNION ALL ".join(f"SELECT arm, '{c}' AS variable, coalesce({c}, '') AS level FROM t" for c in CATEGORIES) + "), "
    "l AS (SELECT DISTINCT variable, level FROM c UNION SELECT 'AGEGRP1', unnest(['<65', '65-74', '75+'])), "
    "n AS (SELECT arm, variable, level, count(*) AS n FROM c GROUP BY ALL) "
    "SELECT a.arm, l.variable, l.level, CAST(coalesce(n.n, 0) AS DOUBLE) AS value, 100.0 * coalesce(n.n, 0) / a.size AS pct "
    "FROM a CROSS JOIN l LEFT JOIN n ON n.arm = a.arm AND n.variable = l.variable AND n.level = l.level UNION ALL "
    + " UNION ALL ".join(f"SELECT arm, 'AGE', '{k}', {v}, NULL FROM t GROUP BY arm" for k, v in _NUMBERS_SQL.items())
)
