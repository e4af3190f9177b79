"""Hand-worked cases of the survival estimate, the summary table and the integrity checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialframe.plans.integrity import CHECKS, study_integrity
from trialframe.plans.summary import adsl_summary
from trialframe.plans.survival import survival, time_to_first_ae


def test_survival_with_ties_and_censoring(spark):
    # Events on days 2 (twice) and 5; follow-up ends without one on days 2, 3 and 5.
    times = [("A", 2, True), ("A", 2, True), ("A", 2, False), ("A", 3, False), ("A", 5, True), ("A", 5, False), ("B", 1, True)]
    df = spark.createDataFrame(times, "arm string, day int, event boolean")
    got = {tuple(r)[:5]: r["survival"] for r in survival(df, "arm", "day", F.col("event")).collect()}
    assert got == {
        ("A", 2, 6, 2, 1): pytest.approx(4 / 6),
        ("A", 3, 3, 0, 1): pytest.approx(4 / 6),
        ("A", 5, 2, 1, 1): pytest.approx(4 / 6 * 1 / 2),
        ("B", 1, 1, 1, 0): 0.0,
    }


def test_first_event_counts_only_within_follow_up(spark):
    day = lambda n: dt.date(2020, 1, n)
    subjects = spark.createDataFrame(
        [("S1", "A", "Y", day(1), day(10)), ("S2", "A", "Y", day(1), None), ("S3", "A", "Y", day(5), day(3)),
         ("S4", "A", "N", None, day(20))],
        "USUBJID string, TRT01A string, FASFL string, TRTSDT date, EOSDT date",
    )
    # made-up events: before the first dose, on it, after the end of follow-up, undated
    ae = spark.createDataFrame(
        [("S1", "2019-12-31"), ("S1", "2020-01-12"), ("S2", "2020-01-01T10:00"), ("S2", "2020-01"), ("S9", "2020-01-02")],
        "USUBJID string, AESTDTC string",
    )
    got = sorted(tuple(r)[:5] for r in time_to_first_ae(subjects, ae).collect())
    # S3 left before its first dose: day 1, censored
    assert got == [("A", 1, 3, 1, 1), ("A", 10, 1, 0, 1)]


def test_every_arm_lists_the_same_levels(spark):
    subjects = spark.createDataFrame(
        [("A", "Y", 60.0, "<65", "F", "X", "ONGOING", None), ("A", "Y", 70.0, "65-74", "M", "X", "ONGOING", None),
         ("B", "Y", None, None, "F", "X", "DISCONTINUED", "DEATH"), ("C", "N", 1.0, "<65", "U", "Z", "ONGOING", "")],
        "TRT01A string, SAFFL string, AGE double, AGEGRP1 string, SEX string, RACE string, EOSSTT string, DCSREAS string",
    )
    got = {tuple(r)[:3]: tuple(r)[3:] for r in adsl_summary(subjects).collect()}
    arms = {"A", "B", "Total"}
    assert {k[0] for k in got} == arms
    assert len({frozenset(k[1:] for k in got if k[0] == a) for a in arms}) == 1
    assert {k[2] for k in got if k[1] == "AGEGRP1"} == {"<65", "65-74", "75+", ""}
    assert got["A", "AGEGRP1", "75+"] == (0.0, 0.0) and got["B", "SEX", "F"] == (1.0, 100.0)
    assert got["Total", "AGE", "median"] == (65.0, None) and got["B", "AGE", "n"] == (0.0, None)
    assert got["B", "AGE", "mean"] == (None, None) and got["Total", "DCSREAS", ""][0] == 2.0


def test_offending_rows_are_set_aside_with_their_check(spark, tmp_path):
    supp = "RDOMAIN string, USUBJID string, IDVAR string, IDVARVAL string, QNAM string, QVAL string"
    # made-up study: S9 is unknown, one date is impossible, two references lead nowhere
    tables = {
        "dm": spark.createDataFrame([("S1",), ("S2",)], "USUBJID string"),
        "ex": spark.createDataFrame([("S1", "2020-02-30", ""), ("S9", "2020", "UNKNOWN")], "USUBJID string, EXSTDTC string, EXENDTC string"),
        "ds": spark.createDataFrame([("S1", 2.0, "2020-01-01")], "USUBJID string, DSSEQ double, DSSTDTC string"),
        "ae": spark.createDataFrame([], "USUBJID string, AESEQ double, AESTDTC string, AEENDTC string"),
        "suppdm": spark.createDataFrame([("DM", "S1", "", "", "ITT", "Y"), ("AE", "S2", "", "", "ITT", "Y")], supp),
        "suppds": spark.createDataFrame(
            [("DS", "S1", "DSSEQ", "2", "N", "x"), ("DS", "S1", "DSSEQ", "2d", "N", "x"), ("DS", "S1", "NONE", "2", "N", "x"),
             ("AE", "S1", "DSSEQ", "7", "N", "x"), ("DS", "S1", " ", "7", "N", "x")], supp),
        "suppae": spark.createDataFrame([], supp),
    }
    out = str(tmp_path / "out")
    got = {tuple(r)[:3]: r["n_rows"] for r in study_integrity(tables, out).collect()}
    assert set(got) == set(CHECKS)
    found = {k: n for k, n in got.items() if n}
    assert found == {
        ("unknown subject", "ex", "USUBJID"): 1, ("bad date", "ex", "EXSTDTC"): 2, ("bad date", "ex", "EXENDTC"): 1,
        ("wrong domain", "suppdm", "RDOMAIN"): 1, ("wrong domain", "suppds", "RDOMAIN"): 1,
        ("unknown record", "suppds", "IDVARVAL"): 2, ("missing qualifier", "suppdm", "ITT"): 1,
        **{("missing qualifier", "suppdm", q): 2 for q in ("SAFETY", "EFFICACY", "COMPLT8", "COMPLT16", "COMPLT24")},
    }
    rows = spark.read.parquet(f"{out}/suppds").where("exists(failed, x -> x.check = 'unknown record')").collect()
    assert sorted((r["IDVAR"], r["IDVARVAL"]) for r in rows) == [("DSSEQ", "2d"), ("NONE", "2")]
