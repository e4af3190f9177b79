"""Adverse-event summaries: severity counts and the most frequent terms by arm.

Counts are of event rows of the AE listing (AE left-joined to DM), not of
subjects, unless a function says otherwise.  Rather than join every event to
DM, events are first counted per ``(USUBJID, category)`` with map-side
partial aggregation, and only those counts meet DM's per-subject row counts.
That shrinks the shuffle to one row per subject and category, and a subject
or a term holding a large share of all events is reduced inside the map
tasks instead of skewing one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions.codes import map_codes, yn_flag
from trialframe.functions.dates import iso_date_sql, parse_iso_date
from trialframe.operators.joins import filter_in_set, merge_left
from trialframe.operators.names import qcol
from trialframe.operators.profile import count_distinct, frequency_table
from trialframe.operators.ranking import head, top_k_values
from trialframe.plans.adsl import EXPOSURE_DATES_SQL, exposure_dates
from trialframe.sources.study import StudyFolder

KEY = "USUBJID"


def ae_listing(ae: DataFrame, dm: DataFrame) -> DataFrame:
    """Every AE row with all DM columns; shared names get ``_x`` (AE) and ``_y`` (DM)."""
    return merge_left(ae, dm, KEY)


def listing_counts(
    ae: DataFrame,
    dm: DataFrame,
    by: Sequence[str],
    dm_columns: Sequence[str] = (),
) -> DataFrame:
    """Row counts of the AE listing per ``by`` (AE columns) and ``dm_columns``.

    Equal to grouping :func:`ae_listing` directly: an event whose subject has
    k DM rows counts k times, once per DM row, and an event with no DM row
    counts once with null DM columns.
    """
    by, dm_columns = list(by), list(dm_columns)
    events = ae.groupBy(qcol(KEY), *[qcol(c) for c in by]).agg(F.count(F.lit(1)).alias("_n"))
    subjects = dm.groupBy(qcol(KEY), *[qcol(c) for c in dm_columns]).agg(F.count(F.lit(1)).alias("_k"))
    joined = events.join(subjects, on=KEY, how="left")
    weight = F.col("_n") * F.coalesce(F.col("_k"), F.lit(1))
    return joined.groupBy(*[qcol(c) for c in by + dm_columns]).agg(F.sum(weight).cast("long").alias("count"))


def ae_severity(ae: DataFrame, dm: DataFrame) -> DataFrame:
    """Listing rows per non-null ``AESEV`` (``''`` and case variants are their own rows)."""
    return listing_counts(ae, dm, ["AESEV"]).where(F.col("AESEV").isNotNull())


def ae_severity_subjects(ae: DataFrame) -> DataFrame:
    """Distinct subjects per non-null ``AESEV``, including subjects missing from DM."""
    return (
        ae.where(qcol("AESEV").isNotNull())
        .groupBy("AESEV")
        .agg(F.count_distinct(qcol(KEY)).alias("n_subjects"))
    )


def top_terms(ae: DataFrame, dm: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` coded terms with most listing rows: ``AEDECOD, count, rank``.

    Ties go to the smaller term; events with no DM row count too.
    """
    counts = listing_counts(ae, dm, ["AEDECOD"]).where(F.col("AEDECOD").isNotNull())
    return top_k_values(counts, "AEDECOD", k, counts=counts)


def _arms_of_top_terms(pairs: DataFrame, weight, k: int) -> DataFrame:
    """``AEDECOD, ACTARM, count`` of the ``k`` terms with the largest summed ``weight``.

    Each term keeps its few arms as a list while the terms are ranked, so the
    counts are computed once.
    """
    terms = pairs.where(F.col("AEDECOD").isNotNull()).groupBy("AEDECOD")
    totals = terms.agg(F.sum(weight).alias("total"), F.collect_list(F.struct("ACTARM", "count")).alias("arms"))
    top = totals.orderBy(F.desc("total"), "AEDECOD").limit(k)
    return top.select("AEDECOD", F.inline("arms")).where(F.col("ACTARM").isNotNull())


def top_ae_by_arm(ae: DataFrame, dm: DataFrame, k: int = 5) -> DataFrame:
    """Listing rows per ``(AEDECOD, ACTARM)`` for the ``k`` most frequent terms.

    Events without a DM row count toward the ranking but belong to no arm.
    """
    pairs = listing_counts(ae, dm, ["AEDECOD"], ["ACTARM"])
    return _arms_of_top_terms(pairs, F.col("count"), k).select("AEDECOD", "ACTARM", "count")


def top_ae_rows(ae: DataFrame, dm: DataFrame, k: int = 5) -> DataFrame:
    """Listing rows whose ``AEDECOD`` is one of the ``k`` most frequent terms."""
    top = top_terms(ae, dm, k)
    events = filter_in_set(ae.select(KEY, "AEDECOD", "AESEV", "_row_id"), top, "AEDECOD", bounded=True)
    listing = merge_left(events, dm.select(KEY, "ACTARM"), KEY)
    return listing.select(KEY, "AEDECOD", "AESEV", "ACTARM", "_row_id")


def top_ae_by_arm_subjects(ae: DataFrame, dm: DataFrame, k: int = 5) -> DataFrame:
    """Distinct subjects per ``(AEDECOD, ACTARM)`` for the ``k`` terms with most subjects."""
    term_subjects = ae.where(qcol("AEDECOD").isNotNull() & qcol(KEY).isNotNull()).select(KEY, "AEDECOD").distinct()
    arms = dm.where(qcol(KEY).isNotNull()).groupBy(KEY).agg(F.collect_set("ACTARM").alias("arms"))
    # A subject counts in each of its arms, but once toward the ranking.
    pairs = (
        term_subjects.join(arms, on=KEY, how="left")
        .select("AEDECOD", F.posexplode_outer("arms").alias("nth", "ACTARM"))
        .groupBy("AEDECOD", "ACTARM")
        .agg(F.count(F.lit(1)).alias("count"), F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("subjects"))
    )
    top = _arms_of_top_terms(pairs, F.col("subjects"), k)
    return top.select("AEDECOD", "ACTARM", F.col("count").alias("n_subjects"))


def severity_by_arm(ae: DataFrame, dm: DataFrame) -> DataFrame:
    """Listing rows per ``(AESEV, ACTARM)``, leaving out nulls in either."""
    counts = listing_counts(ae, dm, ["AESEV"], ["ACTARM"])
    return counts.where(F.col("AESEV").isNotNull() & F.col("ACTARM").isNotNull())


def ae_treatment_emergent(ae: DataFrame, ex: DataFrame) -> DataFrame:
    """Each AE row with its start date ``ASTDT``, the subject's first dose ``TRTSDT`` and ``TRTEMFL``.

    ``TRTEMFL`` is ``'Y'`` when the event starts on or after the first dose,
    else ``'N'`` (also when either date is unknown).  The first dose comes from
    EX per subject, so the join is many-to-one and every AE row appears once.
    """
    first_dose = exposure_dates(ex).select(KEY, F.col("first_start").alias("TRTSDT"))
    events = ae.select("_row_id", KEY, "AEDECOD", "AESEV", parse_iso_date("AESTDTC").alias("ASTDT"))
    joined = merge_left(events, first_dose, KEY)
    return joined.withColumn("TRTEMFL", yn_flag(F.col("ASTDT") >= F.col("TRTSDT")))


def ae_summary_by_arm(ae: DataFrame, dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Subjects with a treatment-emergent event per actual arm and body system.

    ``n_subjects`` counts distinct subjects of the arm with at least one event
    in ``AEBODSYS`` starting on or after their first dose; ``n_arm`` is the
    number of distinct DM subjects in the arm, the denominator of the usual
    percentage.  Only subjects present in DM with a non-null arm count.
    Events are reduced to the latest start per subject and body system before
    the join to EX: if any event starts on or after the first dose, that one does.
    """
    first_dose = exposure_dates(ex).select(KEY, F.col("first_start").alias("TRTSDT"))
    latest = (
        ae.where(qcol(KEY).isNotNull() & qcol("AEBODSYS").isNotNull())
        .select(KEY, "AEBODSYS", parse_iso_date("AESTDTC").alias("ASTDT"))
        .groupBy(KEY, "AEBODSYS")
        .agg(F.max("ASTDT").alias("ASTDT"))
    )
    emergent = latest.join(first_dose, KEY, "inner").where(F.col("ASTDT") >= F.col("TRTSDT")).select(KEY, "AEBODSYS")
    arms = dm.where(qcol(KEY).isNotNull() & qcol("ACTARM").isNotNull()).select(KEY, "ACTARM").distinct()
    counts = (
        emergent.join(arms, KEY, "inner")
        .groupBy("ACTARM", "AEBODSYS")
        .agg(F.count_distinct(qcol(KEY)).alias("n_subjects"))
    )
    sizes = arms.groupBy("ACTARM").agg(F.count_distinct(qcol(KEY)).alias("n_arm"))
    return counts.join(sizes, "ACTARM", "inner").select("ACTARM", "AEBODSYS", "n_subjects", "n_arm")


# Severity grades from mildest to most severe; other values are not graded.
SEVERITY_ORDER = ["MILD", "MODERATE", "SEVERE"]


def ae_max_severity(ae: DataFrame) -> DataFrame:
    """Per subject and coded term, the most severe grade recorded (``AESEV``).

    Grades are the values of :data:`SEVERITY_ORDER` in any case; a pair with no
    graded event has a null grade.  A hash aggregation of a small grade number.
    """
    known = ae.where(qcol(KEY).isNotNull() & qcol("AEDECOD").isNotNull()).withColumn("_s", F.upper(F.trim("AESEV")))
    grade = map_codes("_s", {g: i + 1 for i, g in enumerate(SEVERITY_ORDER)})
    worst = known.withColumn("_g", grade).groupBy(KEY, "AEDECOD").agg(F.max("_g").alias("_g"))
    names = {i + 1: g for i, g in enumerate(SEVERITY_ORDER)}
    return worst.select(KEY, "AEDECOD", map_codes("_g", names).alias("AESEV"))


# --- jobs -------------------------------------------------------------------

def _ae_dm(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    study = StudyFolder(spark, folder)
    return study.table("ae"), study.table("dm")


def ae_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    return ae_listing(*_ae_dm(spark, folder))


def ae_severity_job(spark: SparkSession, folder: str) -> DataFrame:
    return ae_severity(*_ae_dm(spark, folder))


def ae_severity_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    counts = ae_severity(*_ae_dm(spark, folder))
    return frequency_table(counts, "AESEV", "Severity", "Count", counts=counts)


def ae_severity_subjects_job(spark: SparkSession, folder: str) -> DataFrame:
    return ae_severity_subjects(StudyFolder(spark, folder).table("ae"))


def top_ae_by_arm_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_ae_by_arm(*_ae_dm(spark, folder))


def top_ae_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_ae_rows(*_ae_dm(spark, folder))


def top_ae_by_arm_subjects_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_ae_by_arm_subjects(*_ae_dm(spark, folder))


def two_way_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return severity_by_arm(*_ae_dm(spark, folder))


def top_k_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_k_values(StudyFolder(spark, folder).table("ae"), "AEDECOD", 5)


def count_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    ae = StudyFolder(spark, folder).table("ae")
    return count_distinct(ae, KEY).withColumnRenamed("n", "n_subjects")


def count_distinct_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    ae = StudyFolder(spark, folder).table("ae")
    return count_distinct(ae, KEY, approx=True).withColumnRenamed("n", "n_subjects")


def ae_treatment_emergent_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return ae_treatment_emergent(study.table("ae"), study.table("ex"))


def ae_summary_by_arm_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return ae_summary_by_arm(study.table("ae"), study.table("dm"), study.table("ex"))


def ae_max_severity_job(spark: SparkSession, folder: str) -> DataFrame:
    return ae_max_severity(StudyFolder(spark, folder).table("ae"))


def head_job(spark: SparkSession, folder: str) -> DataFrame:
    return head(StudyFolder(spark, folder).table("ae"), 5, "_row_id")


# --- reference SQL (DuckDB, over views named after the study tables) --------

AE_COLUMNS = [
    "USUBJID", "AESEQ", "AETERM", "AEDECOD", "AEBODSYS", "AESEV", "AESER", "AEREL",
    "AEOUT", "AESTDTC", "AEENDTC", "AESTDY", "_row_id", "_extracted_at",
]
DM_OTHER_COLUMNS = [
    "SUBJID", "RFSTDTC", "RFENDTC", "SITEID", "AGE", "AGEU", "SEX", "RACE", "ETHNIC",
    "ARMCD", "ARM", "ACTARMCD", "ACTARM", "COUNTRY", "DMDTC",
]

AE_LISTING_SQL = (
    "SELECT ae.STUDYID AS STUDYID_x, ae.DOMAIN AS DOMAIN_x, "
    + ", ".join(f"ae.{c}" for c in AE_COLUMNS)
    + ", dm.STUDYID AS STUDYID_y, dm.DOMAIN AS DOMAIN_y, "
    + ", ".join(f"dm.{c}" for c in DM_OTHER_COLUMNS)
    + " FROM ae LEFT JOIN dm ON ae.USUBJID = dm.USUBJID"
)

_LISTING = "SELECT ae.USUBJID, ae.AEDECOD, ae.AESEV, ae._row_id, dm.ACTARM FROM ae LEFT JOIN dm ON ae.USUBJID = dm.USUBJID"

AE_SEVERITY_SQL = (
    f"SELECT AESEV, count(*) AS count FROM ({_LISTING}) WHERE AESEV IS NOT NULL GROUP BY AESEV"
)

AE_SEVERITY_FREQUENCY_SQL = (
    f"SELECT AESEV AS Severity, count(*) AS Count FROM ({_LISTING}) WHERE AESEV IS NOT NULL "
    "GROUP BY AESEV ORDER BY Severity"
)

AE_SEVERITY_SUBJECTS_SQL = (
    "SELECT AESEV, count(DISTINCT USUBJID) AS n_subjects FROM ae WHERE AESEV IS NOT NULL GROUP BY AESEV"
)

_TOP_TERMS = (
    f"SELECT AEDECOD FROM ({_LISTING}) WHERE AEDECOD IS NOT NULL GROUP BY AEDECOD "
    "ORDER BY count(*) DESC, AEDECOD LIMIT 5"
)

TOP_AE_BY_ARM_SQL = (
    f"SELECT AEDECOD, ACTARM, count(*) AS count FROM ({_LISTING}) "
    f"WHERE AEDECOD IN ({_TOP_TERMS}) AND ACTARM IS NOT NULL GROUP BY AEDECOD, ACTARM"
)

TOP_AE_ROWS_SQL = (
    f"SELECT USUBJID, AEDECOD, AESEV, ACTARM, _row_id FROM ({_LISTING}) WHERE AEDECOD IN ({_TOP_TERMS})"
)

TOP_AE_BY_ARM_SUBJECTS_SQL = (
    "WITH t AS (SELECT AEDECOD FROM ae WHERE AEDECOD IS NOT NULL AND USUBJID IS NOT NULL GROUP BY AEDECOD "
    "ORDER BY count(DISTINCT USUBJID) DESC, AEDECOD LIMIT 5) "
    "SELECT ae.AEDECOD, dm.ACTARM, count(DISTINCT ae.USUBJID) AS n_subjects FROM ae JOIN dm "
    "ON ae.USUBJID = dm.USUBJID WHERE ae.AEDECOD IN (SELECT AEDECOD FROM t) AND dm.ACTARM IS NOT NULL "
    "GROUP BY ae.AEDECOD, dm.ACTARM"
)

TWO_WAY_COUNTS_SQL = (
    f"SELECT AESEV, ACTARM, count(*) AS count FROM ({_LISTING}) "
    "WHERE AESEV IS NOT NULL AND ACTARM IS NOT NULL GROUP BY AESEV, ACTARM"
)

TOP_K_VALUES_SQL = (
    "SELECT AEDECOD, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, AEDECOD) AS INTEGER) AS rank "
    "FROM ae WHERE AEDECOD IS NOT NULL GROUP BY AEDECOD ORDER BY count(*) DESC, AEDECOD LIMIT 5"
)

COUNT_DISTINCT_SQL = "SELECT count(DISTINCT USUBJID) AS n_subjects FROM ae"

HEAD_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY _row_id) AS INTEGER) AS position, * FROM ae ORDER BY _row_id LIMIT 5"
)

AE_TREATMENT_EMERGENT_SQL = (
    f"WITH e AS ({EXPOSURE_DATES_SQL}), a AS (SELECT _row_id, USUBJID, AEDECOD, AESEV, "
    f"{iso_date_sql('AESTDTC')} AS ASTDT FROM ae) "
    "SELECT a._row_id, a.USUBJID, a.AEDECOD, a.AESEV, a.ASTDT, e.first_start AS TRTSDT, "
    "CASE WHEN a.ASTDT >= e.first_start THEN 'Y' ELSE 'N' END AS TRTEMFL "
    "FROM a LEFT JOIN e ON a.USUBJID = e.USUBJID"
)

AE_MAX_SEVERITY_SQL = (
    "SELECT USUBJID, AEDECOD, CASE max(CASE upper(trim(AESEV)) WHEN 'MILD' THEN 1 WHEN 'MODERATE' THEN 2 WHEN 'SEVERE' THEN 3 END) "
    "WHEN 1 THEN 'MILD' WHEN 2 THEN 'MODERATE' WHEN 3 THEN 'SEVERE' END AS AESEV FROM ae "
    "WHERE USUBJID IS NOT NULL AND AEDECOD IS NOT NULL "
    "GROUP BY USUBJID, AEDECOD"
)

AE_SUMMARY_BY_ARM_SQL = (
    f"WITH e AS ({EXPOSURE_DATES_SQL}), "
    f"a AS (SELECT DISTINCT ae.USUBJID, ae.AEBODSYS FROM ae JOIN e ON ae.USUBJID = e.USUBJID "
    f"WHERE ae.AEBODSYS IS NOT NULL AND {iso_date_sql('ae.AESTDTC')} >= e.first_start), "
    "arms AS (SELECT DISTINCT USUBJID, ACTARM FROM dm WHERE USUBJID IS NOT NULL AND ACTARM IS NOT NULL), "
    "sizes AS (SELECT ACTARM, count(DISTINCT USUBJID) AS n_arm FROM arms GROUP BY ACTARM) "
    "SELECT arms.ACTARM, a.AEBODSYS, count(DISTINCT a.USUBJID) AS n_subjects, sizes.n_arm "
    "FROM a JOIN arms ON a.USUBJID = arms.USUBJID JOIN sizes ON arms.ACTARM = sizes.ACTARM "
    "GROUP BY arms.ACTARM, a.AEBODSYS, sizes.n_arm"
)
