"""The subject-level analysis table (ADSL) and its derivations.

ADSL has one row per demographics (DM) row.  Every per-subject input is
reduced to one row per ``USUBJID`` before it is joined (exposure by a
grouped min/max, disposition by a latest-per-subject window, qualifiers by a
pivot), so each join is many-to-one on the same key and the shuffles of DM
and of the reduced inputs are shared by all joins.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions.codes import bin_values, case_select, map_codes, map_codes_default, yn_flag
from trialframe.functions.dates import iso_date_sql, parse_iso_date
from trialframe.functions.text import is_missing_text
from trialframe.operators.columns import conditional_assign, filter_equals, rename_and_fill, rename_vars, select_vars
from trialframe.operators.joins import merge_left
from trialframe.operators.names import qcol
from trialframe.operators.pivot import pivot_first
from trialframe.operators.profile import assert_unique_key, group_min_max
from trialframe.operators.ranking import latest_per_key
from trialframe.operators.supp import domain_rows
from trialframe.plans.settings import StudySettings
from trialframe.sources.paths import new_run_dir
from trialframe.sources.study import MissingTableError, StudyFolder

KEY = "USUBJID"
DEFAULT = StudySettings()

ADSL_COLUMNS = [
    "STUDYID", "USUBJID", "SUBJID", "AGE", "AGEU", "AGEGRP1", "SEX", "RACE",
    "TRTSDT", "TRTEDT", "TRT01P", "TRT01PN", "TRT01A", "TRT01AN", "FASFL",
    "SAFFL", "ITTFL", "EFFFL", "COMPFL8", "COMPFL16", "COMPFL24",
    "EOSSTT", "EOSDT", "DCSREAS", "EOTSTT", "DCTREAS",
]
ADSL_BASIC_COLUMNS = [
    "STUDYID", "USUBJID", "SUBJID", "AGEU", "AGE", "AGEGRP1", "SEX", "RACE",
    "TRTSDT", "TRTEDT", "TRT01P", "TRT01A", "FASFL",
]
ADSL_MINIMAL_COLUMNS = ["STUDYID", "USUBJID", "SUBJID", "AGEU", "AGE", "SEX", "RACE", "TRTSDT", "TRTEDT"]


# --- exposure ---------------------------------------------------------------

def exposure_dates(ex: DataFrame) -> DataFrame:
    """Per ``USUBJID`` in EX: earliest parsed ``EXSTDTC`` and latest parsed ``EXENDTC``.

    Unparseable dates are skipped; a null subject is dropped.  A grouped
    aggregate, so map tasks combine their rows before the shuffle.
    """
    return group_min_max(
        ex,
        KEY,
        minimums={"first_start": parse_iso_date("EXSTDTC")},
        maximums={"last_end": parse_iso_date("EXENDTC")},
    )


def treatment_dates(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """DM with ``TRTSDT`` (first dose start) and ``TRTEDT`` (last dose end) added."""
    dates = exposure_dates(ex).select(
        KEY, F.col("first_start").alias("TRTSDT"), F.col("last_end").alias("TRTEDT")
    )
    return merge_left(dm, dates, KEY)


# --- disposition ------------------------------------------------------------

def disposition_status(ds: DataFrame, settings: StudySettings = DEFAULT) -> DataFrame:
    """Disposition-event rows with ``EOSDT``, ``EOSSTT`` and ``DCSREAS`` added.

    ``DCSREAS`` is the decode for a discontinuation and ``''`` otherwise.
    """
    status = map_codes_default("DSDECOD", settings.disposition_status, settings.discontinued)
    return (
        filter_equals(ds, "DSCAT", settings.disposition_category)
        .withColumn("EOSDT", parse_iso_date("DSSTDTC"))
        .withColumn("EOSSTT", status)
        .withColumn(
            "DCSREAS",
            conditional_assign(F.col("EOSSTT") == F.lit(settings.discontinued), qcol("DSDECOD"), ""),
        )
    )


def _tie_column(df: DataFrame) -> str:
    return "_row_id" if "_row_id" in df.columns else "DSSEQ"


def latest_disposition(ds: DataFrame, settings: StudySettings = DEFAULT) -> DataFrame:
    """Each subject's latest disposition event: ``USUBJID, EOSSTT, EOSDT, DCSREAS``.

    Undated events count only when no event is dated; ties go to the lowest
    record id.
    """
    events = disposition_status(ds, settings).where(qcol(KEY).isNotNull())
    latest = latest_per_key(events, KEY, "EOSDT", _tie_column(ds))
    return latest.select(KEY, "EOSSTT", "EOSDT", "DCSREAS")


def end_of_study(dm: DataFrame, ds: DataFrame, settings: StudySettings = DEFAULT) -> DataFrame:
    """DM with ``EOSSTT``, ``EOSDT``, ``DCSREAS``; subjects with no event are ongoing.

    For those subjects date and reason stay null.
    """
    merged = merge_left(dm, latest_disposition(ds, settings), KEY)
    return merged.withColumn("EOSSTT", F.coalesce("EOSSTT", F.lit(settings.ongoing)))


def end_of_treatment(df: DataFrame, settings: StudySettings = DEFAULT, require_reason: bool | None = None) -> DataFrame:
    """Add ``EOTSTT`` and ``DCTREAS`` from the completer qualifier and ``DCSREAS``.

    Completed if the completer qualifier is ``'Y'``; else discontinued if a
    reason is present; else ongoing.  By default a present reason means not
    null, so ``''`` counts (a subject with any disposition event);
    ``require_reason=True`` also requires it to be non-empty.
    """
    require = settings.require_reason if require_reason is None else require_reason
    completer = qcol(settings.completer_qualifier) if settings.completer_qualifier in df.columns else F.lit(None)
    reason = F.col("DCSREAS")
    has_reason = reason.isNotNull() & (reason != F.lit("")) if require else reason.isNotNull()
    status = case_select(
        [(completer == F.lit("Y"), settings.completed), (has_reason, settings.discontinued)],
        settings.ongoing,
    )
    return df.withColumn("EOTSTT", status).withColumn(
        "DCTREAS",
        F.coalesce(conditional_assign(F.col("EOTSTT") == F.lit(settings.discontinued), reason, ""), F.lit("")),
    )


# --- demographics -----------------------------------------------------------

def treatment_arms(df: DataFrame, settings: StudySettings = DEFAULT) -> DataFrame:
    """Rename ``ARM``/``ACTARM`` to ``TRT01P``/``TRT01A`` and add their codes."""
    renamed = rename_vars(df, {"ARM": "TRT01P", "ACTARM": "TRT01A"})
    return renamed.withColumns(
        {
            "TRT01PN": map_codes("TRT01P", settings.arm_codes).cast("int"),
            "TRT01AN": map_codes("TRT01A", settings.arm_codes).cast("int"),
        }
    )


def age_group(df: DataFrame, settings: StudySettings = DEFAULT, closed: str | None = None) -> DataFrame:
    """Add ``AGEGRP1``, the age band of ``AGE``; null for null, NaN or negative ages."""
    return df.withColumn(
        "AGEGRP1",
        bin_values("AGE", settings.age_edges, settings.age_labels, closed or settings.age_closed),
    )


def full_analysis_flag(df: DataFrame) -> DataFrame:
    """Add ``FASFL``: ``'Y'`` when treatment started (``TRTSDT`` not null)."""
    return df.withColumn("FASFL", yn_flag(F.col("TRTSDT").isNotNull()))


def population_flags(df: DataFrame, settings: StudySettings = DEFAULT) -> DataFrame:
    """Rename the population qualifiers to flags and fill missing flags with ``'N'``.

    A flag whose qualifier never occurs is all ``'N'``.
    """
    renamed = rename_and_fill(df, settings.flag_names, settings.flag_fill)
    absent = [t for t in settings.flag_names.values() if t not in renamed.columns]
    return renamed.withColumns({t: F.lit(settings.flag_fill) for t in absent}) if absent else renamed


def exposure_duration(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Per DM row: ``TRTSDT``, ``TRTEDT`` and ``TRTDURD``, the days from first to last dose inclusive.

    ``TRTDURD`` is null when either date is missing.
    """
    dates = treatment_dates(dm.select(KEY), ex)
    days = F.datediff(F.col("TRTEDT"), F.col("TRTSDT")) + 1
    return dates.withColumn("TRTDURD", F.when(F.col("TRTSDT").isNotNull() & F.col("TRTEDT").isNotNull(), days))


# --- whole tables -----------------------------------------------------------

def subject_flags(dm: DataFrame, suppdm: DataFrame | None, settings: StudySettings = DEFAULT):
    """DM with the subject-level qualifiers that ADSL needs, and settings that name them.

    Only the named qualifiers are read, and they get private column names, so other
    qualifiers, record-level rows and clashing names cannot change the result.  A
    qualifier that never occurs is null.
    """
    if suppdm is None:
        raise MissingTableError("study table 'suppdm' not found: it holds the population and completer qualifiers")
    names = sorted({settings.completer_qualifier, *settings.flag_names})
    rows = domain_rows(suppdm, "DM")
    if "IDVAR" in rows.columns:
        rows = rows.where(is_missing_text(F.col("IDVAR")))
    private = {n: f"_qualifier_{n}" for n in names}
    wide = pivot_first(rows, [KEY], names=names).toDF(KEY, *private.values())
    named = replace(
        settings,
        completer_qualifier=private[settings.completer_qualifier],
        flag_names={private[n]: flag for n, flag in settings.flag_names.items()},
    )
    return merge_left(dm, wide, KEY), named


def build_adsl(
    dm: DataFrame,
    suppdm: DataFrame | None,
    ex: DataFrame,
    ds: DataFrame,
    settings: StudySettings = DEFAULT,
) -> DataFrame:
    """The 26-column ADSL, one row per DM row (no key check; see :func:`adsl`)."""
    subjects, settings = subject_flags(dm, suppdm, settings)
    with_dates = treatment_dates(subjects, ex)
    with_eos = merge_left(with_dates, latest_disposition(ds, settings), KEY).withColumn(
        "EOSSTT", F.coalesce("EOSSTT", F.lit(settings.ongoing))
    )
    derived = (
        with_eos.transform(lambda d: end_of_treatment(d, settings))
        .transform(lambda d: treatment_arms(d, settings))
        .transform(lambda d: age_group(d, settings))
        .transform(full_analysis_flag)
        .transform(lambda d: population_flags(d, settings))
    )
    return select_vars(derived, ADSL_COLUMNS)


def adsl(dm, suppdm, ex, ds, settings: StudySettings = DEFAULT) -> DataFrame:
    """:func:`build_adsl` after checking that ``USUBJID`` is unique in DM.

    The check reads only the key column and raises before anything is built.
    """
    assert_unique_key(dm, KEY, "DM")
    return build_adsl(dm, suppdm, ex, ds, settings)


def adsl_basic(dm: DataFrame, ex: DataFrame, settings: StudySettings = DEFAULT) -> DataFrame:
    """13-column ADSL: dates, age band, arms (no codes) and the full-analysis flag."""
    assert_unique_key(dm, KEY, "DM")
    out = (
        treatment_dates(dm, ex)
        .transform(lambda d: age_group(d, settings))
        .transform(lambda d: rename_vars(d, {"ARM": "TRT01P", "ACTARM": "TRT01A"}))
        .transform(full_analysis_flag)
    )
    return select_vars(out, ADSL_BASIC_COLUMNS)


def adsl_minimal(dm: DataFrame, ex: DataFrame) -> DataFrame:
    """Demographics with first and last treatment date; no qualifiers, no key check."""
    return select_vars(treatment_dates(dm, ex), ADSL_MINIMAL_COLUMNS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- jobs -------------------------------------------------------------------

def adsl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build ADSL from DM, SUPPDM, EX and DS, check its key and write it as Parquet."""
    study = StudyFolder(spark, folder)
    dm, ex, ds = study.table("dm"), study.table("ex"), study.table("ds")
    table = adsl(dm, study.table("suppdm"), ex, ds)
    return write_table(table, new_run_dir(spark, "adsl") + "/adsl")


def adsl_basic_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return adsl_basic(study.table("dm"), study.table("ex"))


def adsl_minimal_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return adsl_minimal(study.table("dm"), study.table("ex"))


def treatment_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return treatment_dates(study.table("dm").select(KEY), study.table("ex"))


def disposition_status_job(spark: SparkSession, folder: str) -> DataFrame:
    ds = StudyFolder(spark, folder).table("ds")
    return disposition_status(ds).select("_row_id", KEY, "EOSDT", "EOSSTT", "DCSREAS")


def end_of_study_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return end_of_study(study.table("dm").select(KEY), study.table("ds")).select(
        KEY, "EOSSTT", "EOSDT", "DCSREAS"
    )


def _end_of_treatment(spark: SparkSession, folder: str, require_reason: bool) -> DataFrame:
    study = StudyFolder(spark, folder)
    dm = study.table("dm").select(KEY)
    subjects, settings = subject_flags(dm, study.table("suppdm"))
    eos = merge_left(subjects, latest_disposition(study.table("ds")), KEY)
    return end_of_treatment(eos, settings, require_reason=require_reason).select(KEY, "EOTSTT", "DCTREAS")


def end_of_treatment_job(spark: SparkSession, folder: str) -> DataFrame:
    return _end_of_treatment(spark, folder, require_reason=False)


def end_of_treatment_with_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    return _end_of_treatment(spark, folder, require_reason=True)


def treatment_arms_job(spark: SparkSession, folder: str) -> DataFrame:
    dm = StudyFolder(spark, folder).table("dm")
    return treatment_arms(dm).select(KEY, "TRT01P", "TRT01PN", "TRT01A", "TRT01AN")


def age_group_job(spark: SparkSession, folder: str) -> DataFrame:
    dm = StudyFolder(spark, folder).table("dm")
    return age_group(dm).select(KEY, "AGE", "AGEGRP1")


def age_group_left_closed_job(spark: SparkSession, folder: str) -> DataFrame:
    dm = StudyFolder(spark, folder).table("dm")
    return age_group(dm, closed="left").select(KEY, "AGE", "AGEGRP1")


def full_analysis_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    dates = treatment_dates(study.table("dm").select(KEY), study.table("ex"))
    return full_analysis_flag(dates).select(KEY, "FASFL")


def exposure_duration_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return exposure_duration(study.table("dm"), study.table("ex"))


def population_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    subjects, settings = subject_flags(study.table("dm").select(KEY), study.table("suppdm"))
    return population_flags(subjects, settings).select(KEY, *DEFAULT.flag_names.values())


# --- reference SQL (DuckDB, over views named after the study tables) --------

def age_group_sql(closed: str = "right") -> str:
    op = "<=" if closed == "right" else "<"
    return (
        "CASE WHEN AGE IS NULL OR isnan(AGE) OR AGE < 0 THEN NULL "
        f"WHEN AGE {op} 65 THEN '<65' WHEN AGE {op} 75 THEN '65-74' ELSE '75+' END"
    )


def arm_code_sql(column: str) -> str:
    return (
        f"CAST(CASE {column} WHEN 'Xanomeline High Dose' THEN 1 WHEN 'Xanomeline Low Dose' THEN 2 "
        f"WHEN 'Placebo' THEN 3 WHEN 'Screen Failure' THEN 99 END AS INTEGER)"
    )


def subject_qualifiers_sql(names) -> str:
    cols = ", ".join(f"arg_min(QVAL, _row_id) FILTER (WHERE QNAM = '{n}') AS {n}" for n in names)
    return (
        f"SELECT USUBJID, {cols} FROM suppdm WHERE RDOMAIN = 'DM' AND USUBJID IS NOT NULL "
        "AND QNAM IS NOT NULL AND QVAL IS NOT NULL GROUP BY USUBJID"
    )


EXPOSURE_DATES_SQL = (
    f"SELECT USUBJID, min({iso_date_sql('EXSTDTC')}) AS first_start, max({iso_date_sql('EXENDTC')}) AS last_end "
    "FROM ex WHERE USUBJID IS NOT NULL GROUP BY USUBJID"
)

DISPOSITION_STATUS_SQL = (
    f"SELECT _row_id, USUBJID, {iso_date_sql('DSSTDTC')} AS EOSDT, "
    "CASE DSDECOD WHEN 'COMPLETED' THEN 'COMPLETED' WHEN 'ONGOING' THEN 'ONGOING' "
    "WHEN 'SCREEN FAILURE' THEN 'NOT STARTED' ELSE 'DISCONTINUED' END AS EOSSTT, "
    "CASE WHEN DSDECOD IN ('COMPLETED', 'ONGOING', 'SCREEN FAILURE') THEN '' ELSE DSDECOD END AS DCSREAS "
    "FROM ds WHERE DSCAT = 'DISPOSITION EVENT'"
)

LATEST_DISPOSITION_SQL = (
    "SELECT USUBJID, EOSSTT, EOSDT, DCSREAS FROM (SELECT *, row_number() OVER "
    "(PARTITION BY USUBJID ORDER BY EOSDT DESC NULLS LAST, _row_id) AS rn "
    f"FROM ({DISPOSITION_STATUS_SQL}) WHERE USUBJID IS NOT NULL) WHERE rn = 1"
)

FLAG_QUALIFIERS = ["SAFETY", "ITT", "EFFICACY", "COMPLT8", "COMPLT16", "COMPLT24"]
FLAG_TARGETS = ["SAFFL", "ITTFL", "EFFFL", "COMPFL8", "COMPFL16", "COMPFL24"]

TREATMENT_DATES_SQL = (
    f"WITH e AS ({EXPOSURE_DATES_SQL}) SELECT dm.USUBJID, e.first_start AS TRTSDT, e.last_end AS TRTEDT "
    "FROM dm LEFT JOIN e ON dm.USUBJID = e.USUBJID"
)

END_OF_STUDY_SQL = (
    f"WITH l AS ({LATEST_DISPOSITION_SQL}) SELECT dm.USUBJID, coalesce(l.EOSSTT, 'ONGOING') AS EOSSTT, "
    "l.EOSDT, l.DCSREAS FROM dm LEFT JOIN l ON dm.USUBJID = l.USUBJID"
)


def _end_of_treatment_sql(require_reason: bool) -> str:
    reason = "e.DCSREAS IS NOT NULL AND e.DCSREAS <> ''" if require_reason else "e.DCSREAS IS NOT NULL"
    status = f"CASE WHEN q.COMPLT24 = 'Y' THEN 'COMPLETED' WHEN {reason} THEN 'DISCONTINUED' ELSE 'ONGOING' END"
    return (
        f"WITH l AS ({LATEST_DISPOSITION_SQL}), q AS ({subject_qualifiers_sql(['COMPLT24'])}), "
        "e AS (SELECT dm.USUBJID, l.DCSREAS FROM dm LEFT JOIN l ON dm.USUBJID = l.USUBJID) "
        f"SELECT e.USUBJID, {status} AS EOTSTT, "
        f"CASE WHEN {status} = 'DISCONTINUED' THEN e.DCSREAS ELSE '' END AS DCTREAS "
        "FROM e LEFT JOIN q ON e.USUBJID = q.USUBJID"
    )


END_OF_TREATMENT_SQL = _end_of_treatment_sql(False)
END_OF_TREATMENT_WITH_REASON_SQL = _end_of_treatment_sql(True)

TREATMENT_ARMS_SQL = (
    f"SELECT USUBJID, ARM AS TRT01P, {arm_code_sql('ARM')} AS TRT01PN, "
    f"ACTARM AS TRT01A, {arm_code_sql('ACTARM')} AS TRT01AN FROM dm"
)

AGE_GROUP_SQL = f"SELECT USUBJID, AGE, {age_group_sql('right')} AS AGEGRP1 FROM dm"
AGE_GROUP_LEFT_CLOSED_SQL = f"SELECT USUBJID, AGE, {age_group_sql('left')} AS AGEGRP1 FROM dm"

FULL_ANALYSIS_FLAG_SQL = (
    f"WITH t AS ({TREATMENT_DATES_SQL}) SELECT USUBJID, CASE WHEN TRTSDT IS NOT NULL THEN 'Y' ELSE 'N' END AS FASFL FROM t"
)

POPULATION_FLAGS_SQL = (
    f"WITH q AS ({subject_qualifiers_sql(FLAG_QUALIFIERS)}) SELECT dm.USUBJID, "
    + ", ".join(f"coalesce(q.{s}, 'N') AS {t}" for s, t in zip(FLAG_QUALIFIERS, FLAG_TARGETS))
    + " FROM dm LEFT JOIN q ON dm.USUBJID = q.USUBJID"
)

ADSL_SQL = (
    f"WITH e AS ({EXPOSURE_DATES_SQL}), l AS ({LATEST_DISPOSITION_SQL}), "
    f"q AS ({subject_qualifiers_sql(FLAG_QUALIFIERS)}), "
    "b AS (SELECT dm.*, e.first_start AS TRTSDT, e.last_end AS TRTEDT, coalesce(l.EOSSTT, 'ONGOING') AS EOSSTT, "
    "l.EOSDT, l.DCSREAS, " + ", ".join(f"q.{s} AS Q_{s}" for s in FLAG_QUALIFIERS) + " "
    "FROM dm LEFT JOIN e ON dm.USUBJID = e.USUBJID LEFT JOIN l ON dm.USUBJID = l.USUBJID "
    "LEFT JOIN q ON dm.USUBJID = q.USUBJID), "
    "d AS (SELECT *, CASE WHEN Q_COMPLT24 = 'Y' THEN 'COMPLETED' WHEN DCSREAS IS NOT NULL THEN 'DISCONTINUED' "
    "ELSE 'ONGOING' END AS EOTSTT FROM b) "
    f"SELECT STUDYID, USUBJID, SUBJID, AGE, AGEU, {age_group_sql('right')} AS AGEGRP1, SEX, RACE, TRTSDT, TRTEDT, "
    f"ARM AS TRT01P, {arm_code_sql('ARM')} AS TRT01PN, ACTARM AS TRT01A, {arm_code_sql('ACTARM')} AS TRT01AN, "
    "CASE WHEN TRTSDT IS NOT NULL THEN 'Y' ELSE 'N' END AS FASFL, "
    + ", ".join(f"coalesce(Q_{s}, 'N') AS {t}" for s, t in zip(FLAG_QUALIFIERS, FLAG_TARGETS))
    + ", EOSSTT, EOSDT, DCSREAS, EOTSTT, CASE WHEN EOTSTT = 'DISCONTINUED' THEN DCSREAS ELSE '' END AS DCTREAS FROM d"
)

ADSL_BASIC_SQL = (
    f"WITH e AS ({EXPOSURE_DATES_SQL}) SELECT STUDYID, dm.USUBJID, SUBJID, AGEU, AGE, "
    f"{age_group_sql('right')} AS AGEGRP1, SEX, RACE, e.first_start AS TRTSDT, e.last_end AS TRTEDT, "
    "ARM AS TRT01P, ACTARM AS TRT01A, CASE WHEN e.first_start IS NOT NULL THEN 'Y' ELSE 'N' END AS FASFL "
    "FROM dm LEFT JOIN e ON dm.USUBJID = e.USUBJID"
)

ADSL_MINIMAL_SQL = (
    f"WITH e AS ({EXPOSURE_DATES_SQL}) SELECT STUDYID, dm.USUBJID, SUBJID, AGEU, AGE, SEX, RACE, "
    "e.first_start AS TRTSDT, e.last_end AS TRTEDT FROM dm LEFT JOIN e ON dm.USUBJID = e.USUBJID"
)

EXPOSURE_DURATION_SQL = (
    f"WITH t AS ({TREATMENT_DATES_SQL}) SELECT USUBJID, TRTSDT, TRTEDT, "
    "CAST(TRTEDT - TRTSDT + 1 AS INTEGER) AS TRTDURD FROM t"
)
