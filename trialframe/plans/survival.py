"""Time to the first adverse event: the share of treated subjects still free of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.functions.dates import iso_date_sql, parse_iso_date
from trialframe.operators.names import qcol
from trialframe.plans.adsl import ADSL_SQL, KEY, adsl
from trialframe.sources.study import StudyFolder


def survival(times: DataFrame, arm: str, day: str, event: Column) -> DataFrame:
    """The Kaplan-Meier estimate per ``arm``, one row per day on which follow-up of a subject ends.

    ``times`` has one row per subject; ``event`` is true if it had the event on ``day`` and
    false if it was only followed until then.  Returns ``arm, day, n_risk, n_event,
    n_censored, survival``.  Subjects are counted per day before the windows run, so a
    window holds as many rows as there are days.
    """
    daily = times.groupBy(qcol(arm), qcol(day)).agg(
        F.count_if(event).alias("n_event"), F.count_if(~event).alias("n_censored")
    )
    line = Window.partitionBy(arm).orderBy(day)
    onwards = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = daily.withColumn("n_risk", F.sum(F.col("n_event") + F.col("n_censored")).over(onwards))
    stays_free = 1 - F.col("n_event") / F.col("n_risk")
    return at_risk.select(arm, day, "n_risk", "n_event", "n_censored", F.product(stays_free).over(upto).alias("survival"))


def first_event_times(subjects: DataFrame, ae: DataFrame) -> DataFrame:
    """``USUBJID, TRT01A, day, event`` for every treated subject of ADSL.

    The event is the earliest dated adverse event on or after the first dose, unless
    follow-up ended before it.  Follow-up ends on ``EOSDT``; for subjects still on study it
    ends on the latest ``EOSDT`` of the whole study.  The first dose is day 1.
    """
    last = subjects.agg(F.max("EOSDT")).scalar()
    treated = subjects.where("FASFL = 'Y'").select(KEY, "TRT01A", "TRTSDT", F.coalesce("EOSDT", last).alias("_end"))
    # One row per subject and date: repeated events are combined before they are shuffled.
    events = ae.select(F.col(KEY).alias("_subject"), parse_iso_date("AESTDTC").alias("_date")).where("_date IS NOT NULL").distinct()
    first = (
        events.join(treated.select(KEY, "TRTSDT"), (F.col("_subject") == F.col(KEY)) & (F.col("_date") >= F.col("TRTSDT")))
        .groupBy("_subject").agg(F.min("_date").alias("_first"))
    )
    event = F.coalesce(F.col("_first") <= F.col("_end"), F.lit(False))
    until = F.when(event, F.col("_first")).otherwise(F.col("_end"))
    return treated.join(first, F.col(KEY) == F.col("_subject"), "left").select(
        KEY, "TRT01A", F.greatest(F.datediff(until, "TRTSDT") + 1, F.lit(1)).alias("day"), event.alias("event")
    )


def time_to_first_ae(subjects: DataFrame, ae: DataFrame) -> DataFrame:
    """Per actual arm and day since first dose, the share of subjects without an adverse event so far."""
    return survival(first_event_times(subjects, ae), "TRT01A", "day", F.col("event"))


def time_to_first_ae_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the time to the first adverse event; fails if a subject repeats in DM."""
    study = StudyFolder(spark, folder)
    subjects = adsl(study.table("dm"), study.table("suppdm"), study.table("ex"), study.table("ds"))
    return time_to_first_ae(subjects, study.table("ae"))


# --- reference SQL (DuckDB, over views named after the study tables) --------

TIME_TO_FIRST_AE_SQL = (
    f"WITH s AS ({ADSL_SQL}), t AS (SELECT USUBJID, TRT01A, TRTSDT, coalesce(EOSDT, (SELECT max(EOSDT) FROM s)) AS e "
    f"FROM s WHERE FASFL = 'Y'), a AS (SELECT USUBJID, {iso_date_sql('AESTDTC')} AS d FROM ae), "
    "f AS (SELECT t.USUBJID, t.TRT01A, t.TRTSDT, t.e, min(a.d) AS d FROM t LEFT JOIN a ON a.USUBJID = t.USUBJID "
    "AND a.d >= t.TRTSDT GROUP BY ALL), "
    "x AS (SELECT TRT01A, coalesce(d <= e, false) AS ev, greatest(1, CASE WHEN d <= e THEN d ELSE e END - TRTSDT + 1) AS day FROM f), "
    "g AS (SELECT TRT01A, CAST(day AS INTEGER) AS day, count(*) FILTER (WHERE ev) AS n_event, "
    "count(*) FILTER (WHERE NOT ev) AS n_censored FROM x GROUP BY ALL), "
    "r AS (SELECT *, CAST(sum(n_event + n_censored) OVER (PARTITION BY TRT01A ORDER BY day DESC) AS BIGINT) AS n_risk FROM g) "
    "SELECT TRT01A, day, n_risk, n_event, n_censored, "
    "product(1 - n_event / n_risk) OVER (PARTITION BY TRT01A ORDER BY day) AS survival FROM r"
)
