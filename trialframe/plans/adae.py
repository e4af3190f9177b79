"""The adverse-event analysis table (ADAE): each event with its subject's treatment.

Adds analysis dates, the study day, the duration, and flags for treatment-emergent
events and for their first occurrence per subject and per coded term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.functions.codes import yn_flag
from trialframe.functions.dates import iso_date_sql, parse_iso_date
from trialframe.operators.joins import merge_left
from trialframe.plans.adsl import ADSL_SQL, KEY, adsl
from trialframe.sources.study import StudyFolder

EVENT_COLUMNS = ["_row_id", "STUDYID", KEY, "AESEQ", "AETERM", "AEDECOD", "AEBODSYS", "AESEV", "AESER", "AEREL"]


def _first_emergent(*keys: str) -> Column:
    """``'Y'`` on the earliest treatment-emergent event of each key, ties to the lowest record id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("TRTEMFL"), "ASTDT", "_row_id")
    return yn_flag((F.col("TRTEMFL") == "Y") & (F.row_number().over(order) == 1))


def adae(ae: DataFrame, subjects: DataFrame) -> DataFrame:
    """One row per event record (``_row_id``); re-sent copies count once.

    ``subjects`` is ADSL.  Events of subjects that it lacks keep null treatment
    columns and are not treatment-emergent.  Study days have no day 0: the first
    dose is day 1 and the day before it is -1.
    """
    events = ae.dropDuplicates(["_row_id"]).select(
        *EVENT_COLUMNS, parse_iso_date("AESTDTC").alias("ASTDT"), parse_iso_date("AEENDTC").alias("AENDT")
    )
    treatment = subjects.select(KEY, F.col("TRT01A").alias("TRTA"), "SAFFL", "TRTSDT", "TRTEDT")
    emergent = F.col("ASTDT") >= F.col("TRTSDT")
    dated = merge_left(events, treatment, KEY).withColumns(
        {
            "ASTDY": F.datediff("ASTDT", "TRTSDT") + F.when(emergent, 1).otherwise(0),
            "ADURN": F.datediff("AENDT", "ASTDT") + 1,
            "TRTEMFL": yn_flag(emergent),
        }
    )
    return dated.select(
        *EVENT_COLUMNS, "TRTA", "SAFFL", "TRTSDT", "TRTEDT", "ASTDT", "AENDT", "ASTDY", "ADURN", "TRTEMFL",
        _first_emergent(KEY).alias("AOCCFL"),
        _first_emergent(KEY, "AEDECOD").alias("AOCCPFL"),
    )


def adae_job(spark: SparkSession, folder: str) -> DataFrame:
    """Derive ADAE from the study tables; fails if a subject repeats in DM."""
    study = StudyFolder(spark, folder)
    subjects = adsl(study.table("dm"), study.table("suppdm"), study.table("ex"), study.table("ds"))
    return adae(study.table("ae"), subjects)


# --- reference SQL (DuckDB, over views named after the study tables) --------

ADAE_SQL = (
    f"WITH s AS ({ADSL_SQL}), a AS (SELECT DISTINCT {', '.join(EVENT_COLUMNS)}, "
    f"{iso_date_sql('AESTDTC')} AS ASTDT, {iso_date_sql('AEENDTC')} AS AENDT FROM ae), "
    "j AS (SELECT a.*, s.TRT01A AS TRTA, s.SAFFL, s.TRTSDT, s.TRTEDT, coalesce(a.ASTDT >= s.TRTSDT, false) AS em "
    "FROM a LEFT JOIN s ON a.USUBJID = s.USUBJID), "
    "f AS (SELECT arg_min(_row_id, (ASTDT, _row_id)) AS r FROM j WHERE em GROUP BY USUBJID), "
    "p AS (SELECT arg_min(_row_id, (ASTDT, _row_id)) AS r FROM j WHERE em GROUP BY USUBJID, AEDECOD) "
    f"SELECT {', '.join(EVENT_COLUMNS)}, TRTA, SAFFL, TRTSDT, TRTEDT, ASTDT, AENDT, "
    "CAST(ASTDT - TRTSDT + CASE WHEN em THEN 1 ELSE 0 END AS INTEGER) AS ASTDY, "
    "CAST(AENDT - ASTDT + 1 AS INTEGER) AS ADURN, CASE WHEN em THEN 'Y' ELSE 'N' END AS TRTEMFL, "
    "CASE WHEN _row_id IN (SELECT r FROM f) THEN 'Y' ELSE 'N' END AS AOCCFL, "
    "CASE WHEN _row_id IN (SELECT r FROM p) THEN 'Y' ELSE 'N' END AS AOCCPFL FROM j"
)
