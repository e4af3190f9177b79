"""Jobs over the supplemental qualifier tables and the domain loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions.text import cast_like
from trialframe.operators.columns import rename_and_fill, select_vars
from trialframe.operators.names import qcol, storable
from trialframe.operators.pivot import pivot_first
from trialframe.operators.supp import (
    domain_rows,
    missing_predicates,
    supp_merge,
    supp_merge_record,
    supp_merge_subject,
)
from trialframe.plans.adsl import FLAG_QUALIFIERS, FLAG_TARGETS, subject_qualifiers_sql
from trialframe.sources.paths import new_run_dir
from trialframe.sources.study import StudyFolder, load_domains

STUDY_DOMAINS = ["DM", "EX", "DS", "AE"]
QUALIFIER_TABLES = ["suppdm", "suppds", "suppae"]

# Renames of subject-level qualifiers to analysis flag names.
FLAG_RENAMES = {
    "SAFETY": "SAFFL",
    "ITT": "ITTFL",
    "EFFICACY": "EFFFL",
    "COMPLT8": "COMPFL8",
    "COMPLT16": "COMPFL16",
    "COMPLT24": "COMPFL24",
    "RANDFL": "RANDFL2",
}


def pivot_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subject qualifiers of DM, one wide row per subject."""
    supp = StudyFolder(spark, folder).table("suppdm")
    return pivot_first(domain_rows(supp, "DM"), ["USUBJID"])


def supp_merge_subject_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return supp_merge_subject(study.table("dm"), study.table("suppdm"), "DM")


def supp_merge_record_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return supp_merge_record(study.table("ds"), study.table("suppds"), "DS")


def supp_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return supp_merge(study.table("ae"), study.optional("suppae"), "AE")


def cast_like_job(spark: SparkSession, folder: str) -> DataFrame:
    """``IDVARVAL`` of the ``DSSEQ`` qualifiers converted to the type of ``ds.DSSEQ``."""
    study = StudyFolder(spark, folder)
    key_type = study.table("ds").schema["DSSEQ"].dataType
    supp = study.table("suppds")
    return supp.where(qcol("IDVAR") == F.lit("DSSEQ")).select(
        "_row_id", "IDVARVAL", cast_like(qcol("IDVARVAL"), key_type, "IDVARVAL for DSSEQ").alias("DSSEQ")
    )


def missing_predicates_job(spark: SparkSession, folder: str) -> DataFrame:
    study = StudyFolder(spark, folder)
    return missing_predicates({t: study.table(t) for t in QUALIFIER_TABLES})


def rename_and_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subject qualifiers renamed to flag names, missing flags filled with ``'N'``."""
    study = StudyFolder(spark, folder)
    merged = supp_merge_subject(study.table("dm"), study.table("suppdm"), "DM")
    filled = rename_and_fill(merged, FLAG_RENAMES, "N")
    flags = [t for t in FLAG_RENAMES.values() if t in filled.columns]
    return select_vars(filled, ["USUBJID", *flags, "RACEOTH"], missing="null")


def load_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load DM, EX, DS and AE with their qualifiers, write each, and report the shapes.

    One row per domain: ``domain, n_rows, n_columns, qualifier_columns``.
    """
    study = StudyFolder(spark, folder)
    merged = load_domains(study, STUDY_DOMAINS)
    out = new_run_dir(spark, "load_domains")
    parts = []
    for code, df in merged.items():
        added = sorted(df.columns[len(study.table(code.lower()).columns) :])
        path = f"{out}/{code.lower()}"
        storable(df).write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        parts.append(
            written.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(code).alias("domain"),
                "n_rows",
                F.lit(len(written.columns)).alias("n_columns"),
                F.array(*[F.lit(c) for c in added]).cast("array<string>").alias("qualifier_columns"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- reference SQL (DuckDB, over views named after the study tables) --------

DM_QUALIFIERS = ["COMPLT16", "COMPLT24", "COMPLT8", "EFFICACY", "ITT", "RACEOTH", "SAFETY"]

PIVOT_FIRST_SQL = subject_qualifiers_sql(DM_QUALIFIERS)

SUPP_MERGE_SUBJECT_SQL = (
    f"WITH q AS ({PIVOT_FIRST_SQL}) SELECT dm.*, "
    + ", ".join(f"q.{n}" for n in DM_QUALIFIERS)
    + " FROM dm LEFT JOIN q ON dm.USUBJID = q.USUBJID"
)


def _record_merge_sql(parent: str, supp: str, domain: str, key: str, names) -> str:
    pivots = ", ".join(f"arg_min(QVAL, _row_id) FILTER (WHERE QNAM = '{n}') AS {n}" for n in names)
    return (
        f"WITH r AS (SELECT USUBJID, CAST(trim(IDVARVAL) AS DOUBLE) AS {key}, QNAM, QVAL, _row_id FROM {supp} "
        f"WHERE RDOMAIN = '{domain}' AND IDVAR = '{key}'), "
        f"q AS (SELECT USUBJID, {key}, {pivots} FROM r WHERE USUBJID IS NOT NULL AND {key} IS NOT NULL "
        f"AND QNAM IS NOT NULL AND QVAL IS NOT NULL GROUP BY USUBJID, {key}) "
        f"SELECT {parent}.*, " + ", ".join(f"q.{n}" for n in names)
        + f" FROM {parent} LEFT JOIN q ON {parent}.USUBJID = q.USUBJID AND {parent}.{key} = q.{key}"
    )


SUPP_MERGE_RECORD_SQL = _record_merge_sql("ds", "suppds", "DS", "DSSEQ", ["DSCMNT", "ENTCRIT"])
SUPP_MERGE_SQL = _record_merge_sql("ae", "suppae", "AE", "AESEQ", ["AESOSP", "AETRTEM"])

CAST_LIKE_SQL = "SELECT _row_id, IDVARVAL, CAST(trim(IDVARVAL) AS DOUBLE) AS DSSEQ FROM suppds WHERE IDVAR = 'DSSEQ'"

# White space removed by a strip: Unicode white space and U+001C..U+001F.
_BLANK_RE = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*"
)

MISSING_PREDICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", RDOMAIN, count(*) AS n_rows, count(*) FILTER (WHERE IDVAR IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE IDVAR IS NOT NULL AND regexp_full_match(IDVAR, '{_BLANK_RE}')) AS n_blank, "
    f"count(*) FILTER (WHERE IDVAR IS NULL OR regexp_full_match(IDVAR, '{_BLANK_RE}')) = count(*) AS all_blank "
    f"FROM {t} GROUP BY RDOMAIN"
    for t in QUALIFIER_TABLES
)

RENAME_AND_FILL_SQL = (
    f"WITH q AS ({PIVOT_FIRST_SQL}) SELECT dm.USUBJID, "
    + ", ".join(f"coalesce(q.{s}, 'N') AS {t}" for s, t in zip(FLAG_QUALIFIERS, FLAG_TARGETS))
    + ", q.RACEOTH FROM dm LEFT JOIN q ON dm.USUBJID = q.USUBJID"
)
