"""Checks that the study tables hold together, run before analysis tables are built.

Every table is read once.  A row gets the list of the checks that it fails; rows with a
failure are written next to the counts, so that data managers can go through them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions.dates import iso_date_sql, parse_iso_date
from trialframe.functions.text import convert, is_missing_text
from trialframe.operators.names import qcol
from trialframe.operators.pivot import distinct_names
from trialframe.sources.paths import new_run_dir
from trialframe.sources.study import StudyFolder

KEY = "USUBJID"
DATES = {"ex": ["EXSTDTC", "EXENDTC"], "ds": ["DSSTDTC"], "ae": ["AESTDTC", "AEENDTC"]}
# Qualifier tables with the domain they describe; the last two name single records of it.
QUALIFIERS = {"suppdm": "DM", "suppds": "DS", "suppae": "AE"}
RECORD_LEVEL = {"suppds": "ds", "suppae": "ae"}
SUBJECT_QUALIFIERS = ["SAFETY", "ITT", "EFFICACY", "COMPLT8", "COMPLT16", "COMPLT24"]

CHECKS = [
    *[("unknown subject", t, KEY) for t in [*DATES, *QUALIFIERS]],
    *[("bad date", t, c) for t, columns in DATES.items() for c in columns],
    *[("wrong domain", t, "RDOMAIN") for t in QUALIFIERS],
    *[("unknown record", t, "IDVARVAL") for t in RECORD_LEVEL],
    *[("missing qualifier", "suppdm", name) for name in SUBJECT_QUALIFIERS],
]


def with_record_found(supp: DataFrame, parent: DataFrame, domain: str) -> DataFrame:
    """Add ``_found``: whether a parent row of the subject has the value that the row refers to.

    ``IDVAR`` names the parent's column, and ``IDVARVAL`` is compared in that column's
    type, so ``'2'`` refers to 2.0.  An unknown column or a value that does not convert
    refers to nothing.  Rows of another domain and rows without ``IDVAR`` refer to no
    record and pass.
    """
    refers = (F.col("RDOMAIN") == domain) & ~is_missing_text("IDVAR")
    named = distinct_names(supp.where(refers), "IDVAR")
    columns = {f.name: f.dataType for f in parent.schema.fields if f.name in named}
    value = F.lit(None).cast("string")
    for name, kind in columns.items():
        value = F.when(F.col("IDVAR") == name, convert(F.col("IDVARVAL"), kind).cast("string")).otherwise(value)
    entries = [F.struct(F.lit(c).alias("_name"), qcol(c).cast("string").alias("_value")) for c in columns]
    if not entries:
        return supp.withColumn("_found", F.coalesce(~refers, F.lit(True)))
    records = parent.select(F.col(KEY).alias("_subject"), F.inline(F.array(*entries))).distinct()
    rows = supp.withColumn("_wanted", F.when(refers, value))
    found = (F.col(KEY) == F.col("_subject")) & (F.col("IDVAR") == F.col("_name")) & (F.col("_wanted") == F.col("_value"))
    return rows.join(records, found, "left").select(
        *supp.columns, (F.col("_name").isNotNull() | ~F.coalesce(refers, F.lit(False))).alias("_found")
    )


def failures(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Rows of a table that fail a check, with ``failed``: the ``check`` and ``item`` of each failure."""
    rows = tables[name]
    fails: list[tuple[str, str, Column]] = [("unknown subject", KEY, F.col("_subject").isNull())]
    fails += [("bad date", c, (F.col(c) != "") & parse_iso_date(c).isNull()) for c in DATES.get(name, [])]
    if name in QUALIFIERS:
        fails.append(("wrong domain", "RDOMAIN", ~F.col("RDOMAIN").eqNullSafe(QUALIFIERS[name])))
    if name in RECORD_LEVEL:
        rows = with_record_found(rows, tables[RECORD_LEVEL[name]], QUALIFIERS[name])
        fails.append(("unknown record", "IDVARVAL", ~F.col("_found")))
    subjects = tables["dm"].select(F.col(KEY).alias("_subject")).distinct()
    failed = F.array_compact(
        F.array(*[F.when(bad, F.struct(F.lit(check).alias("check"), F.lit(item).alias("item"))) for check, item, bad in fails])
    )
    return (
        rows.join(subjects, F.col(KEY) == F.col("_subject"), "left")
        .select(*tables[name].columns, failed.alias("failed"))
        .where(F.size("failed") > 0)
    )


def missing_qualifiers(dm: DataFrame, suppdm: DataFrame) -> DataFrame:
    """Subjects without a row for a population qualifier, with ``failed`` as in :func:`failures`."""
    known = F.col("QNAM").isin(SUBJECT_QUALIFIERS) & (F.col("RDOMAIN") == "DM")
    present = suppdm.where(known).groupBy(KEY).agg(F.collect_set("QNAM").alias("present"))
    absent = F.array_except(F.array(*map(F.lit, SUBJECT_QUALIFIERS)), F.coalesce("present", F.array().cast("array<string>")))
    failed = F.transform(absent, lambda item: F.struct(F.lit("missing qualifier").alias("check"), item.alias("item")))
    return dm.select(KEY).distinct().join(present, KEY, "left").select(KEY, failed.alias("failed")).where(F.size("failed") > 0)


def study_integrity(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Rows that fail each check: ``check, table, item, n_rows``, also where there are none.

    ``tables`` holds dm, ex, ds, ae and their qualifiers suppdm, suppds and suppae.  The
    failing rows are written to ``<out_dir>/<table>`` with their columns and ``failed``,
    subjects without a qualifier to ``<out_dir>/subjects``.  Repeated rows count each time.
    """
    spark = tables["dm"].sparkSession
    parts = {name: failures(tables, name) for name in [*DATES, *QUALIFIERS]}
    parts["subjects"] = missing_qualifiers(tables["dm"], tables["suppdm"])
    counts = spark.createDataFrame([(*c, 0) for c in CHECKS], "check string, table string, item string, n long")
    for name, rows in parts.items():
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written = spark.read.parquet(f"{out_dir}/{name}").select(F.inline("failed"))
        table = "suppdm" if name == "subjects" else name
        counts = counts.unionByName(written.select("check", F.lit(table).alias("table"), "item", F.lit(1).cast("long").alias("n")))
    return counts.groupBy("check", "table", "item").agg(F.sum("n").alias("n_rows"))


def study_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check the study tables; fails, naming the table, if one is absent."""
    tables = StudyFolder(spark, folder).tables(["dm", *DATES, *QUALIFIERS])
    return study_integrity(tables, new_run_dir(spark, "study_integrity"))


# --- reference SQL (DuckDB, over views named after the study tables) --------

_RECORD_SQL = (
    "SELECT 'unknown record', '{supp}', 'IDVARVAL', count(*) FILTER (WHERE RDOMAIN = '{domain}' AND trim(IDVAR) <> '' "
    "AND NOT (IDVAR = '{column}' AND EXISTS (SELECT 1 FROM {parent} p WHERE p.USUBJID = s.USUBJID "
    "AND p.{column} = TRY_CAST(trim(s.IDVARVAL) AS DOUBLE)))) FROM {supp} s"
)

STUDY_INTEGRITY_SQL = 'SELECT "check", "table", item, n_rows FROM (' + " UNION ALL ".join(
    [
        f"SELECT 'unknown subject' AS \"check\", '{t}' AS \"table\", 'USUBJID' AS item, count(*) FILTER (WHERE NOT EXISTS "
        f"(SELECT 1 FROM dm WHERE dm.USUBJID = s.USUBJID)) AS n_rows FROM {t} s"
        for t in [*DATES, *QUALIFIERS]
    ]
    + [
        f"SELECT 'bad date', '{t}', '{c}', count(*) FILTER (WHERE {c} <> '' AND {iso_date_sql(c)} IS NULL) FROM {t}"
        for t, columns in DATES.items()
        for c in columns
    ]
    + [
        f"SELECT 'wrong domain', '{t}', 'RDOMAIN', count(*) FILTER (WHERE RDOMAIN IS DISTINCT FROM '{d}') FROM {t}"
        for t, d in QUALIFIERS.items()
    ]
    + [
        _RECORD_SQL.format(supp="suppds", domain="DS", column="DSSEQ", parent="ds"),
        _RECORD_SQL.format(supp="suppae", domain="AE", column="AESEQ", parent="ae"),
    ]
    + [
        f"SELECT 'missing qualifier', 'suppdm', '{q}', count(DISTINCT USUBJID) FROM dm WHERE NOT EXISTS (SELECT 1 FROM "
        f"suppdm q WHERE q.USUBJID = dm.USUBJID AND q.RDOMAIN = 'DM' AND q.QNAM = '{q}')"
        for q in SUBJECT_QUALIFIERS
    ]
) + ")"
