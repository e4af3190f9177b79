"""Transport-file transfers: scans of known data set shapes and whole-transfer loads.

A load reads every file once, cuts it into blocks of observations and keeps these in
a scratch folder, one sub-folder per data set.  The tables are decoded from there,
so a transfer of many data sets is not read again for each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from trialframe.operators.names import qcol, storable
from trialframe.plans.adsl import adsl, write_table
from trialframe.plans.adverse import ae_severity, top_ae_by_arm
from trialframe.sources import xpt
from trialframe.plans.settings import StudySettings
from trialframe.sources.paths import new_run_dir, scratch_dir
from trialframe.sources.study import MissingTableError, StudyFolder, load_domains

# Data sets that the subject-level table is derived from.
ADSL_MEMBERS = ["DM", "SUPPDM", "EX", "DS"]

# Variables of the adverse-event and demographics transport data sets.
AE_VARIABLES = [
    ("USUBJID", "char"), ("AESEQ", "num"), ("AETERM", "char"),
    ("AESEV", "char"), ("AESTDY", "num"), ("AEDUR", "num"),
]
DM_VARIABLES = [
    ("STUDYID", "char"), ("USUBJID", "char"), ("AGE", "num"),
    ("SEX", "char"), ("ARM", "char"), ("WEIGHTBL", "num"),
]


def decode_binary(df: DataFrame) -> DataFrame:
    """Decode every binary column as UTF-8; other columns pass unchanged.

    Decoding is exact, and a value that is not valid UTF-8 fails the query.
    """
    return df.select(
        *[
            F.decode(qcol(f.name), "UTF-8").alias(f.name) if isinstance(f.dataType, BinaryType) else qcol(f.name)
            for f in df.schema.fields
        ]
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return StudyFolder(spark, folder).table("xport_files")


def xpt_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return xpt.scan(_files(spark, folder), AE_VARIABLES)


def xpt_scan_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    return xpt.scan(_files(spark, folder), AE_VARIABLES, text="bytes")


def xpt_scan_dm_job(spark: SparkSession, folder: str) -> DataFrame:
    return xpt.scan(_files(spark, folder), DM_VARIABLES)


def first_valid_file(files: DataFrame, variables) -> str | None:
    """Name of the first readable file, by name, of the given shape with valid UTF-8 text."""
    laid = xpt.with_layout(files.select("file_name", "content"))
    ok = laid.where(F.col("xpt.valid") & (xpt.file_signature() == F.lit(xpt.signature(variables))))
    checked = xpt.in_blocks(ok).groupBy("file_name").agg(F.bool_and(xpt.text_is_valid()).alias("ok"))
    return checked.where("ok").agg(F.min("file_name").alias("f")).first()["f"]


def decode_binary_job(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Byte-valued scan of one adverse-event file, decoded as UTF-8."""
    files = _files(spark, folder)
    if file_name is None:
        file_name = first_valid_file(files, AE_VARIABLES)
    raw = xpt.scan(files.where(F.col("file_name") == F.lit(file_name)), AE_VARIABLES, text="bytes")
    return decode_binary(raw)


@dataclass(frozen=True)
class Transfer:
    """A transfer cut into blocks (see :func:`stage_transfer`), ready to be decoded by data set.

    ``report`` has one row per file: ``file_name, member, status`` (``loaded`` or
    ``rejected``)``, n_obs, n_vars, reason``.
    """

    blocks: DataFrame
    report: DataFrame
    text: str

    def loaded(self, member: str | None = None) -> DataFrame:
        """Blocks of the accepted files, of one data set or of all."""
        accepted = self.report.where("status = 'loaded'").select("file_name")
        blocks = self.blocks if member is None else self.blocks.where(F.col("member") == F.lit(member))
        return blocks.join(accepted, "file_name", "left_semi")

    def variables(self) -> dict[str, list[tuple[str, str]]]:
        """Each data set's variables in stored order, from one job over the files' layouts.

        Names are upper case, as SAS does not tell cases apart.  A variable stored as a
        number in one file and as text in another becomes text.  The result has one
        entry per distinct data set and variable.
        """
        rows = (
            self.loaded().where("first = 0")
            .select("member", F.explode("xpt.vars").alias("v"))
            .groupBy("member", xpt.upper(F.col("v.name")).alias("name"))
            .agg(F.min("v.varnum").alias("varnum"), F.collect_set("v.type").alias("types"))
            .collect()
        )
        members: dict[str, list] = {}
        for r in sorted(rows, key=lambda r: (r["member"], r["varnum"], r["name"])):
            types = set(r["types"])
            kind = "num" if types == {xpt.NUMERIC} else "char" if types == {xpt.CHARACTER} else "any"
            members.setdefault(r["member"], []).append((r["name"], kind))
        return members

    def table(self, member: str, variables: list[tuple[str, str]]) -> DataFrame:
        """All rows of a data set: ``file_name, row_in_file``, then its variables.

        The first two names are longer than a transport file allows, so no variable
        can have them.
        """
        return xpt.observations(self.loaded(member), variables, self.text, row_col="row_in_file")


def stage_transfer(files: DataFrame, path: str, text: str = "utf-8") -> Transfer:
    """Cut all files into blocks, check their text and write both to ``path``.

    Text is UTF-8 by default, and a file holding invalid UTF-8 is rejected; ``text`` may
    name another character set Spark's ``decode`` supports.
    """
    spark = files.sparkSession
    text_ok = xpt.text_is_valid() if xpt.is_utf8(text) else F.lit(True)
    blocks = xpt.in_blocks(xpt.with_layout(files.select("file_name", "content"))).select(
        "*", text_ok.alias("text_ok"), F.col("xpt.member").alias("member")
    )
    blocks.write.partitionBy("member").parquet(f"{path}/blocks")
    blocks = spark.read.schema(blocks.schema).parquet(f"{path}/blocks")
    checked = blocks.groupBy("file_name").agg(
        *[F.any_value(c).alias(c) for c in ("member", "xpt.reason", "xpt.valid", "xpt.n_obs", "xpt.n_vars")],
        F.bool_and("text_ok").alias("text_ok"),
    )
    loaded = F.col("`xpt.valid`") & F.col("text_ok")
    report = checked.select(
        "file_name",
        "member",
        F.when(loaded, "loaded").otherwise("rejected").alias("status"),
        F.when(loaded, F.col("`xpt.n_obs`").cast("long")).alias("n_obs"),
        F.when(loaded, F.col("`xpt.n_vars`").cast("int")).alias("n_vars"),
        F.coalesce("`xpt.reason`", F.when(~F.col("text_ok"), F.lit(xpt.REASON_TEXT))).alias("reason"),
    )
    return Transfer(blocks, write_table(report, f"{path}/report"), text)


def write_rejected(files: DataFrame, transfer: Transfer, path: str) -> None:
    """Set the rejected files aside, whole and with the reason."""
    rejected = transfer.report.where("status = 'rejected'").select("file_name", "member", "reason")
    files.select("file_name", "size_bytes", "content").join(rejected, "file_name").select(
        "file_name", "member", "reason", "size_bytes", "content"
    ).write.mode("errorifexists").parquet(path)


def load_transfer(files: DataFrame, out_dir: str, text: str = "utf-8") -> DataFrame:
    """Load a transfer: one Parquet table per data set, rejected files quarantined.

    Writes ``<out_dir>/report``, ``<out_dir>/rejected_files`` (with the raw
    bytes and the reason) and ``<out_dir>/tables/<lower(member)>`` for each data set,
    its rows numbered by ``file_name`` and ``row_in_file``.  ``text`` is as in
    :func:`stage_transfer`.  Returns the report as written.
    """
    with scratch_dir(files.sparkSession, "transfer") as work:
        transfer = stage_transfer(files, work, text)
        report = write_table(transfer.report, f"{out_dir}/report")
        write_rejected(files, transfer, f"{out_dir}/rejected_files")
        for member, variables in transfer.variables().items():
            write_table(transfer.table(member, variables), f"{out_dir}/tables/{member.lower()}")
    return report.select("file_name", "member", "status", "n_obs", "n_vars")


def in_record_order(table: DataFrame) -> DataFrame:
    """Add ``_row_id``, which puts the rows of a loaded data set in order of file name and position."""
    return table.withColumn("_row_id", F.struct("file_name", "row_in_file"))


class LoadedTables(StudyFolder):
    """The tables that :func:`load_transfer` wrote to ``out_dir``, with a ``_row_id``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, f"{out_dir}/tables", suffix="")

    def optional(self, name: str) -> DataFrame | None:
        found = super().optional(name)
        return None if found is None else in_record_order(found)


def adsl_from_transfer(
    files: DataFrame, out_dir: str, text: str = "utf-8", settings: StudySettings = StudySettings()
) -> DataFrame:
    """Derive ADSL from a study's transport files and write it to ``<out_dir>/adsl``.

    The data sets DM, SUPPDM, EX and DS each hold the rows of all their readable files;
    others are not decoded.  Where the first value of a subject counts, rows go by file
    name and position.  Rejected files go to ``<out_dir>/rejected_files``.  Fails before
    it writes either if one of the four has no readable file, which the error names, or if
    a subject repeats in DM.
    """
    with scratch_dir(files.sparkSession, "transfer") as work:
        transfer = stage_transfer(files, work, text)
        variables = transfer.variables()
        missing = [m for m in ADSL_MEMBERS if m not in variables]
        if missing:
            raise MissingTableError(f"no readable transport file holds the data set {', '.join(missing)}")
        tables = [in_record_order(transfer.table(m, variables[m])) for m in ADSL_MEMBERS]
        subjects = adsl(*tables, settings)
        write_rejected(files, transfer, f"{out_dir}/rejected_files")
        return write_table(subjects, f"{out_dir}/adsl")


def adsl_from_transfer_job(spark: SparkSession, folder: str) -> DataFrame:
    """The subject-level analysis table, straight from the study's transport files."""
    files = StudyFolder(spark, folder).table("study_transfer")
    return adsl_from_transfer(files, new_run_dir(spark, "adsl_from_transfer"))


def load_transfer_domains(spark: SparkSession, files: DataFrame, out_dir: str, domains=None) -> DataFrame:
    """Load a transfer, then merge each domain's qualifiers from the loaded tables.

    Members are loaded as in :func:`load_transfer`; every loaded member that
    has a ``SUPP`` partner (or is listed in ``domains``) is merged as
    :func:`trialframe.sources.study.load_domains` does.  Of a repeated qualifier
    the first value counts, in the order of file names and of rows in a file.
    Returns one row per domain: ``domain, n_rows, n_columns, qualifier_columns``.
    """
    report = load_transfer(files, out_dir)
    members = sorted(
        r["member"]
        for r in report.where("status = 'loaded'").select("member").distinct().collect()
    )
    if domains is None:
        domains = [m for m in members if not m.startswith("SUPP")]
    study = LoadedTables(spark, out_dir)
    merged = load_domains(study, domains)
    parts = []
    for code, df in merged.items():
        added = sorted(df.columns[len(study.table(code.lower()).columns) :])
        path = f"{out_dir}/merged/{code.lower()}"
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


def xpt_load_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transport-file transfer and merge SUPPDM into DM from the loaded tables."""
    return load_transfer_domains(spark, _files(spark, folder), new_run_dir(spark, "xpt_load_domains"))


def ae_by_arm_from_transfer(files: DataFrame, out_dir: str) -> DataFrame:
    """Load a study's transport files and count its adverse events.

    Writes the loaded tables and rejected files as :func:`load_transfer` does and the
    events per severity to ``<out_dir>/ae_severity``.  Returns the events per actual
    arm of the five most frequent coded terms.  Fails, naming the data set, if no
    readable file holds AE or DM.
    """
    load_transfer(files, out_dir)
    study = LoadedTables(files.sparkSession, out_dir)
    ae, dm = study.table("ae"), study.table("dm")
    ae_severity(ae, dm).write.mode("errorifexists").parquet(f"{out_dir}/ae_severity")
    return top_ae_by_arm(ae, dm)


def ae_by_arm_from_transfer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Adverse events by arm, straight from the study's transport files."""
    files = StudyFolder(spark, folder).table("study_transfer")
    return ae_by_arm_from_transfer(files, new_run_dir(spark, "ae_by_arm_from_transfer"))


def xpt_transfer_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_transfer(_files(spark, folder), new_run_dir(spark, "xpt_transfer_load"))
