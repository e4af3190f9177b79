"""Profiles and checks of the study tables: shapes, columns, statistics, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions.dates import iso_date_sql, parse_iso_date
from trialframe.operators.profile import (
    column_profile,
    describe,
    describe_dates,
    distinct_values,
    histogram,
    level_counts,
    table_shape,
    unique_key_violations,
)
from trialframe.operators.ranking import latest_per_key
from trialframe.plans.adsl import (
    DEFAULT,
    EXPOSURE_DATES_SQL,
    TREATMENT_DATES_SQL,
    age_group_sql,
    age_group,
    exposure_dates,
    treatment_dates,
)
from trialframe.sources.study import StudyFolder

STUDY_TABLES = ["dm", "ex", "ds", "ae", "suppdm", "suppds", "suppae", "xport_files"]


def table_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return table_shape({t: study.table(t) for t in STUDY_TABLES})


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_profile(StudyFolder(spark, folder).table("dm"))


def describe_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe(StudyFolder(spark, folder).table("dm"), "AGE")


def describe_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe(StudyFolder(spark, folder).table("dm"), "AGE", exact=False)


def describe_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    dates = treatment_dates(study.table("dm").select("USUBJID"), study.table("ex"))
    return describe_dates(dates, "TRTSDT")


def histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return histogram(StudyFolder(spark, folder).table("dm"), "AGE", 20)


def value_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects per age band, all bands listed."""
    dm = StudyFolder(spark, folder).table("dm")
    return level_counts(age_group(dm), "AGEGRP1", list(DEFAULT.age_labels))


def distinct_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(StudyFolder(spark, folder).table("dm"), "RACE")


def unique_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return unique_key_violations(StudyFolder(spark, folder).table("dm"), "USUBJID")


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's latest DS record of any category, undated records last."""
    ds = StudyFolder(spark, folder).table("ds").withColumn("DSSTDT", parse_iso_date("DSSTDTC"))
    latest = latest_per_key(ds.where(F.col("USUBJID").isNotNull()), "USUBJID", "DSSTDT", "_row_id")
    return latest.select("USUBJID", "_row_id", "DSCAT", "DSDECOD", "DSSTDT")


def group_min_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return exposure_dates(StudyFolder(spark, folder).table("ex"))


def parse_iso_date_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = StudyFolder(spark, folder).table("ex")
    return ex.select("_row_id", "EXSTDTC", parse_iso_date("EXSTDTC").alias("EXSTDT"))


# --- reference SQL (DuckDB, over views named after the study tables) --------

DESCRIBE_SQL = (
    "SELECT count(AGE) AS count, avg(AGE) AS mean, stddev_samp(AGE) AS std, min(AGE) AS min, "
    "quantile_cont(AGE, 0.25) AS q25, quantile_cont(AGE, 0.5) AS q50, quantile_cont(AGE, 0.75) AS q75, "
    "max(AGE) AS max FROM dm WHERE AGE IS NOT NULL"
)


def _seconds_sql(days: str) -> str:
    return f"epoch_ms(CAST(round({days} * 86400) AS BIGINT) * 1000)"


DESCRIBE_DATES_SQL = (
    f"WITH t AS ({TREATMENT_DATES_SQL}), d AS (SELECT TRTSDT, CAST(TRTSDT - DATE '1970-01-01' AS DOUBLE) AS days "
    "FROM t WHERE TRTSDT IS NOT NULL) "
    f"SELECT count(*) AS count, {_seconds_sql('avg(days)')} AS mean, min(TRTSDT) AS min, "
    f"{_seconds_sql('quantile_cont(days, 0.25)')} AS q25, {_seconds_sql('quantile_cont(days, 0.5)')} AS q50, "
    f"{_seconds_sql('quantile_cont(days, 0.75)')} AS q75, max(TRTSDT) AS max FROM d"
)

HISTOGRAM_SQL = (
    "WITH v AS (SELECT AGE AS v FROM dm WHERE AGE IS NOT NULL), "
    "b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo, "
    "CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v), "
    "w AS (SELECT lo, (hi - lo) / 20.0 AS w FROM b), "
    "c AS (SELECT CAST(least(floor((v.v - w.lo) / w.w), 19) AS INTEGER) AS bin, count(*) AS n FROM v, w GROUP BY 1), "
    "g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)) "
    "SELECT g.bin, w.lo + g.bin * w.w AS lower, w.lo + (g.bin + 1) * w.w AS upper, "
    "CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM g CROSS JOIN w LEFT JOIN c ON g.bin = c.bin WHERE w.lo IS NOT NULL"
)

VALUE_COUNTS_SQL = (
    f"WITH g AS (SELECT {age_group_sql('right')} AS AGEGRP1 FROM dm), "
    "lv AS (SELECT * FROM (VALUES ('<65', 0), ('65-74', 1), ('75+', 2)) t(AGEGRP1, o)), "
    "c AS (SELECT lv.AGEGRP1, lv.o, count(g.AGEGRP1) AS count FROM lv LEFT JOIN g ON lv.AGEGRP1 = g.AGEGRP1 "
    "GROUP BY lv.AGEGRP1, lv.o) "
    "SELECT AGEGRP1, count, CAST(row_number() OVER (ORDER BY count DESC, o) AS INTEGER) AS rank FROM c"
)

DISTINCT_VALUES_SQL = "SELECT DISTINCT RACE FROM dm"

UNIQUE_KEY_CHECK_SQL = "SELECT USUBJID, count(*) AS count FROM dm GROUP BY USUBJID HAVING count(*) > 1"

LATEST_PER_KEY_SQL = (
    "SELECT USUBJID, _row_id, DSCAT, DSDECOD, DSSTDT FROM (SELECT *, row_number() OVER "
    "(PARTITION BY USUBJID ORDER BY DSSTDT DESC NULLS LAST, _row_id) AS rn FROM "
    f"(SELECT *, {iso_date_sql('DSSTDTC')} AS DSSTDT FROM ds WHERE USUBJID IS NOT NULL)) WHERE rn = 1"
)

GROUP_MIN_MAX_SQL = EXPOSURE_DATES_SQL

PARSE_ISO_DATE_SQL = f"SELECT _row_id, EXSTDTC, {iso_date_sql('EXSTDTC')} AS EXSTDT FROM ex"
