"""Deliveries of the study outputs: CSV tables and ADSL as a SAS transport file.

Each job publishes to a folder that stays the same from run to run: new output is
written aside and swapped in when it is complete, so a failed run leaves the earlier
delivery whole.  What a run replaces is kept beside it under a dated name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions.dates import parse_iso_date
from trialframe.operators.supp import supp_merge
from trialframe.plans.adsl import ADSL_SQL, adsl
from trialframe.sources.csv import read_csv_text, write_csv
from trialframe.sources.paths import output_root, publish
from trialframe.sources.study import StudyFolder
from trialframe.sources.xpt import scan_file
from trialframe.sources.xpt_writer import write_transport_file


def csv_sink_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write DM as CSV, replacing earlier output, and return the written rows read back as text.

    ``target`` is the folder to publish to, ``csv_sink/dm`` in the output folder by default.
    """
    dm = StudyFolder(spark, folder).table("dm")
    target = target or f"{output_root(spark)}/csv_sink/dm"
    write_csv(dm, target)
    return read_csv_text(spark, target, dm.columns)


def study_export(study: StudyFolder, target: str) -> dict[str, tuple[str, list[str]]]:
    """Write ADSL, DS (with qualifiers and ``EOSDT``) and DM (with qualifiers) as CSV to ``target``.

    The three replace earlier output together.  The ADSL key check runs before anything
    is written, so a repeated subject changes nothing.  Returns name -> (path, columns).
    """
    dm, ex, ds = study.table("dm"), study.table("ex"), study.table("ds")
    suppdm, suppds = study.optional("suppdm"), study.optional("suppds")
    tables = {
        "adsl": adsl(dm, suppdm, ex, ds),
        "ds": supp_merge(ds, suppds, "DS").withColumn("EOSDT", parse_iso_date("DSSTDTC")),
        "dm": supp_merge(dm, suppdm, "DM"),
    }

    def write(path: str) -> None:
        for name, df in tables.items():
            write_csv(df, f"{path}/{name}")

    publish(study.spark, target, write)
    return {name: (f"{target}/{name}", df.columns) for name, df in tables.items()}


def study_export_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the three tables and report the data rows written to each.

    ``target`` is the folder to publish to, ``study_export`` in the output folder by default.
    """
    written = study_export(StudyFolder(spark, folder), target or f"{output_root(spark)}/study_export")
    parts = [
        read_csv_text(spark, path, cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("name"), "n_rows")
        for name, (path, cols) in written.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def adsl_to_transport(subjects: DataFrame, target: str) -> DataFrame:
    """Deliver ADSL as the transport file ``target``, replacing an earlier one.

    Returns the observations read back from the file: dates and codes are numbers there,
    and null text is ``''``.  A text value of more than 200 bytes fails the job and leaves
    the earlier file as it was.
    """
    spark = subjects.sparkSession
    publish(spark, target, lambda path: write_transport_file(subjects, path, "ADSL"))
    variables = [(name, "char" if kind == "string" else "num") for name, kind in subjects.dtypes]
    return scan_file(spark, target, variables).select(*subjects.columns)


def adsl_to_transport_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Derive ADSL and deliver it as a transport file; fails if a subject repeats in DM.

    ``target`` is the file to publish, ``adsl_to_transport/adsl.xpt`` in the output folder by default.
    """
    study = StudyFolder(spark, folder)
    subjects = adsl(study.table("dm"), study.table("suppdm"), study.table("ex"), study.table("ds"))
    return adsl_to_transport(subjects, target or f"{output_root(spark)}/adsl_to_transport/adsl.xpt")


# --- reference SQL (DuckDB, over views named after the study tables) --------

_TEXT = ["STUDYID", "USUBJID", "SUBJID", "AGEU", "AGEGRP1", "SEX", "RACE", "TRT01P", "TRT01A", "FASFL", "SAFFL", "ITTFL",
         "EFFFL", "COMPFL8", "COMPFL16", "COMPFL24", "EOSSTT", "DCSREAS", "EOTSTT", "DCTREAS"]
ADSL_TO_TRANSPORT_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(f"rtrim(coalesce({c}, ''), ' ') AS {c}" for c in _TEXT)
    + ", " + ", ".join(f"CAST({c} - DATE '1960-01-01' AS DOUBLE) AS {c}" for c in ("TRTSDT", "TRTEDT", "EOSDT"))
    + ", " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in ("TRT01PN", "TRT01AN"))
    + f") FROM ({ADSL_SQL})"
)

DM_COLUMNS = [
    "STUDYID", "DOMAIN", "USUBJID", "SUBJID", "RFSTDTC", "RFENDTC", "SITEID", "AGE", "AGEU", "SEX",
    "RACE", "ETHNIC", "ARMCD", "ARM", "ACTARMCD", "ACTARM", "COUNTRY", "DMDTC",
]

CSV_SINK_SQL = "SELECT " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in DM_COLUMNS) + " FROM dm"

STUDY_EXPORT_SQL = (
    "SELECT 'adsl' AS name, count(*) AS n_rows FROM dm UNION ALL "
    "SELECT 'ds' AS name, count(*) AS n_rows FROM ds UNION ALL "
    "SELECT 'dm' AS name, count(*) AS n_rows FROM dm"
)
