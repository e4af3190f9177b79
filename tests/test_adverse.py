from pyspark.sql import functions as F

from trialframe.plans.adverse import (
    ae_listing,
    ae_severity,
    listing_counts,
    severity_by_arm,
    top_ae_by_arm,
    top_ae_by_arm_subjects,
    top_ae_rows,
)

AE = "USUBJID string, AEDECOD string, AESEV string, _row_id long"
DM = "USUBJID string, ACTARM string"


def tables(spark):
    ae = spark.createDataFrame(
        [
            ("S1", "HEADACHE", "MILD", 1), ("S1", "HEADACHE", "MILD", 1), ("S1", "NAUSEA", "", 2),
            ("S2", "HEADACHE", "Mild", 3), ("S2", "", "SEVERE", 4), ("S2", None, None, 5),
            ("S9", "RASH", "MILD", 6), ("S9", "RASH", "MILD", 7), ("S9", "RASH", "MODERATE", 8),
            ("S3 ", "RASH", "MILD", 9), (None, "RASH", "MILD", 10),
        ],
        AE,
    )
    # S2 is recorded twice in dm (a repeated key); S9 and 'S3 ' have no dm row
    dm = spark.createDataFrame([("S1", "Placebo"), ("S2", ""), ("S2", "Placebo"), ("S3", "Placebo"), ("S4", None)], DM)
    return ae, dm


def brute(ae, dm, by):
    listing = ae_listing(ae, dm)
    return {tuple(r[:-1]): r[-1] for r in listing.groupBy(*by).count().collect()}


def test_listing_counts_equal_grouping_the_listing(spark):
    ae, dm = tables(spark)
    for by, dm_cols in [(["AESEV"], []), (["AEDECOD"], ["ACTARM"]), (["AESEV", "AEDECOD"], ["ACTARM"])]:
        fast = {tuple(r[:-1]): r[-1] for r in listing_counts(ae, dm, by, dm_cols).collect()}
        assert fast == brute(ae, dm, by + dm_cols)


def test_severity_counts_rows_not_subjects(spark):
    ae, dm = tables(spark)
    got = {r["AESEV"]: r["count"] for r in ae_severity(ae, dm).collect()}
    assert got == {"MILD": 6, "": 1, "Mild": 2, "SEVERE": 2, "MODERATE": 1}


def test_two_way_counts_leave_out_missing_arm(spark):
    ae, dm = tables(spark)
    got = {(r["AESEV"], r["ACTARM"]): r["count"] for r in severity_by_arm(ae, dm).collect()}
    assert got == {("MILD", "Placebo"): 2, ("", "Placebo"): 1, ("Mild", ""): 1, ("Mild", "Placebo"): 1,
                   ("SEVERE", ""): 1, ("SEVERE", "Placebo"): 1}


def test_top_terms_by_arm(spark):
    ae, dm = tables(spark)
    got = {(r["AEDECOD"], r["ACTARM"]): r["count"] for r in top_ae_by_arm(ae, dm, k=2).collect()}
    # RASH has 5 listing rows (none matched to dm), HEADACHE 4; NAUSEA and '' fall outside the top two
    assert got == {("HEADACHE", "Placebo"): 3, ("HEADACHE", ""): 1}


def test_top_rows_and_subject_counts(spark):
    ae, dm = tables(spark)
    rows = top_ae_rows(ae, dm, k=1)
    assert rows.count() == 5 and rows.where(F.col("ACTARM").isNull()).count() == 5
    subjects = {(r["AEDECOD"], r["ACTARM"]): r["n_subjects"] for r in top_ae_by_arm_subjects(ae, dm, k=1).collect()}
    # RASH and HEADACHE both have two subjects; the tie goes to HEADACHE
    assert subjects == {("HEADACHE", "Placebo"): 2, ("HEADACHE", ""): 1}


def test_treatment_emergent_flag(spark):
    import datetime as dt

    from trialframe.plans.adverse import ae_treatment_emergent

    ae = spark.createDataFrame(
        [(1, "S1", "A", "MILD", "2014-01-01"), (2, "S1", "B", "MILD", "2014-01-05"), (3, "S1", "C", "MILD", "2014-01"),
         (4, "S2", "D", "MILD", "2014-01-09"), (5, "S9", "E", "MILD", "2014-02-01")],
        "_row_id long, USUBJID string, AEDECOD string, AESEV string, AESTDTC string",
    )
    ex = spark.createDataFrame([("S1", "2014-01-05", ""), ("S2", "UNKNOWN", "2014-02-01")],
                               "USUBJID string, EXSTDTC string, EXENDTC string")
    got = {r["_row_id"]: (r["TRTSDT"], r["TRTEMFL"]) for r in ae_treatment_emergent(ae, ex).collect()}
    first = dt.date(2014, 1, 5)
    assert got == {1: (first, "N"), 2: (first, "Y"), 3: (first, "N"), 4: (None, "N"), 5: (None, "N")}


def test_max_severity_folds_case_and_keeps_ungraded_pairs(spark):
    from trialframe.plans.adverse import ae_max_severity

    ae = spark.createDataFrame(
        [("S1", "A", "MILD"), ("S1", "A", "SEVERE"), ("S1", "A", "MODERATE"), ("S1", "B", "Mild"),
         ("S1", "C", "MILD"), ("S1", "C", ""), ("S2", "A", "MODERATE"), ("S2", "B", "")],
        "USUBJID string, AEDECOD string, AESEV string",
    )
    got = sorted(tuple(r) for r in ae_max_severity(ae).collect())
    assert got == [("S1", "A", "SEVERE"), ("S1", "B", "MILD"), ("S1", "C", "MILD"), ("S2", "A", "MODERATE"), ("S2", "B", None)]


def test_exposure_duration_counts_both_ends(spark):
    from trialframe.plans.adsl import exposure_duration

    dm = spark.createDataFrame([("S1",), ("S2",), ("S3",)], "USUBJID string")
    ex = spark.createDataFrame([("S1", "2014-01-01", "2014-01-10"), ("S2", "2014-01-01", "")],
                               "USUBJID string, EXSTDTC string, EXENDTC string")
    got = {r["USUBJID"]: r["TRTDURD"] for r in exposure_duration(dm, ex).collect()}
    assert got == {"S1": 10, "S2": None, "S3": None}


def test_summary_by_arm_counts_subjects_once(spark):
    from trialframe.plans.adverse import ae_summary_by_arm

    ae = spark.createDataFrame(
        [("S1", "CARDIAC", "2014-02-01"), ("S1", "CARDIAC", "2014-03-01"), ("S1", "SKIN", "2013-12-01"),
         ("S2", "CARDIAC", "2014-02-01"), ("S9", "CARDIAC", "2014-02-01"), ("S3", "SKIN", "")],
        "USUBJID string, AEBODSYS string, AESTDTC string",
    )
    dm = spark.createDataFrame([("S1", "Placebo"), ("S2", "Placebo"), ("S3", "Placebo"), ("S4", "High")],
                               "USUBJID string, ACTARM string")
    ex = spark.createDataFrame([(s, "2014-01-01", "2014-06-01") for s in ["S1", "S2", "S3", "S9"]],
                               "USUBJID string, EXSTDTC string, EXENDTC string")
    got = sorted(tuple(r) for r in ae_summary_by_arm(ae, dm, ex).collect())
    assert got == [("Placebo", "CARDIAC", 2, 3)]
