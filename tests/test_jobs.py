"""Jobs that write: outputs, key checks that stop a run, and the check report."""

import os

import pytest
from pyspark.sql import functions as F

from trialframe.operators.profile import DuplicateKeyError
from trialframe.plans.adverse import ae_listing, listing_counts, top_ae_by_arm
from trialframe.plans.checks import table_checks
from trialframe.plans.export import study_export
from trialframe.plans.qualifiers import load_domains_job
from trialframe.sources.study import StudyFolder


def test_load_domains_reports_merged_shapes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r["domain"]: r for r in load_domains_job(spark, folder).collect()}
    study = StudyFolder(spark, folder)
    assert set(got) == {"DM", "EX", "DS", "AE"}
    for code, row in got.items():
        parent = study.table(code.lower())
        assert row["n_rows"] == parent.count()
        assert row["n_columns"] == len(parent.columns) + len(row["qualifier_columns"])
        assert row["qualifier_columns"] == sorted(row["qualifier_columns"])
    assert got["EX"]["qualifier_columns"] == []
    assert "COMPLT24" in got["DM"]["qualifier_columns"]


def test_export_writes_nothing_when_a_subject_repeats(spark, data_dir, tmp_path):
    out = tmp_path / "export"
    with pytest.raises(DuplicateKeyError):
        study_export(StudyFolder(spark, os.path.join(data_dir, "odd")), str(out))
    assert not out.exists()


def test_check_report_sections(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    dm = StudyFolder(spark, folder).table("dm")
    report = table_checks(dm)
    sections = {r["section"] for r in report.collect()}
    assert sections == {"head", "column", "distinct SEX", "distinct RACE", "describe AGE", "counts SEX"}
    n_sex = report.where("section = 'counts SEX'").agg(F.sum("count")).first()[0]
    assert n_sex == dm.where("SEX IS NOT NULL").count()
    assert report.where("section = 'head'").count() == 5


def test_results_survive_repartitioning(spark, data_dir):
    study = StudyFolder(spark, os.path.join(data_dir, "sf0.001"))
    ae, dm = study.table("ae"), study.table("dm")
    a = sorted(tuple(r) for r in top_ae_by_arm(ae, dm).collect())
    b = sorted(tuple(r) for r in top_ae_by_arm(ae.repartition(7, "AESEV"), dm.repartition(3)).collect())
    assert a == b


def test_hot_subject_counts_match_brute_force(spark):
    # made-up events: one subject holds a third of all rows, one term a tenth
    rows = [("HOT", "TERM-1" if i % 2 else "RED", "MILD", i) for i in range(300)]
    rows += [(f"S{i % 50}", "RED" if i % 10 == 0 else f"TERM-{i % 7}", "SEVERE" if i % 3 else "", 1000 + i)
             for i in range(600)]
    ae = spark.createDataFrame(rows, "USUBJID string, AEDECOD string, AESEV string, _row_id long")
    dm = spark.createDataFrame([("HOT", "Placebo"), ("HOT", "Placebo")] + [(f"S{i}", f"ARM{i % 3}") for i in range(40)],
                               "USUBJID string, ACTARM string")
    fast = {tuple(r[:-1]): r[-1] for r in listing_counts(ae, dm, ["AEDECOD"], ["ACTARM"]).collect()}
    slow = {tuple(r[:-1]): r[-1] for r in ae_listing(ae, dm).groupBy("AEDECOD", "ACTARM").count().collect()}
    assert fast == slow


def test_load_domains_missing_tables(spark, tmp_path):
    from trialframe.sources.study import MissingTableError, load_domains

    root = tmp_path / "study"
    spark.createDataFrame([("S1", "F")], "USUBJID string, SEX string").write.parquet(str(root / "DM.parquet"))
    study = StudyFolder(spark, str(root))
    merged = load_domains(study, ["dm"])
    assert merged["DM"].columns == ["USUBJID", "SEX"]
    with pytest.raises(MissingTableError):
        load_domains(study, ["DM", "EX"])


def test_domains_with_qualifiers_that_differ_in_case_are_written(spark, tmp_path):
    ds = "USUBJID string, DSSEQ double"
    supp = "RDOMAIN string, USUBJID string, IDVAR string, IDVARVAL string, QNAM string, QVAL string, _row_id long"
    rows = [("DS", "S1", "DSSEQ", "1", "Note", "a", 1), ("DS", "S1", "DSSEQ", "1", "NOTE", "b", 2)]
    for name, table in {
        "ds": spark.createDataFrame([("S1", 1.0)], ds), "suppds": spark.createDataFrame(rows, supp),
        **{t: spark.createDataFrame([("S1",)], "USUBJID string") for t in ("dm", "ex", "ae")},
    }.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r["domain"]: r for r in load_domains_job(spark, str(tmp_path)).collect()}
    assert got["DS"]["qualifier_columns"] == ["NOTE", "Note"] and got["DS"]["n_columns"] == 4
