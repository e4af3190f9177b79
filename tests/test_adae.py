from datetime import date

from trialframe.plans.adae import adae


def test_days_and_first_occurrence_flags(spark):
    # Events made up for the test; S9 is not in the subject table.
    events = [
        (1, "S1", "RASH", "2020-01-09", "2020-01-09"), (2, "S1", "RASH", "2020-01-10", ""),
        (2, "S1", "RASH", "2020-01-10", ""), (3, "S1", "RASH", "2020-01-10", "2020-01-12"),
        (4, "S1", "COUGH", "2020-01-11", "2020-01-11"), (5, "S1", "COUGH", "2020-01", ""),
        (6, "S9", "RASH", "2020-01-10", ""),
    ]
    ae = spark.createDataFrame(
        [(r, "T", s, 1.0, "", term, "", "", "", "", a, b) for r, s, term, a, b in events],
        "_row_id long, STUDYID string, USUBJID string, AESEQ double, AETERM string, AEDECOD string, AEBODSYS string, "
        "AESEV string, AESER string, AEREL string, AESTDTC string, AEENDTC string",
    )
    subjects = spark.createDataFrame(
        [("S1", "Placebo", "Y", date(2020, 1, 10), None)],
        "USUBJID string, TRT01A string, SAFFL string, TRTSDT date, TRTEDT date",
    )
    found = adae(ae, subjects).select("_row_id", "TRTA", "ASTDY", "ADURN", "TRTEMFL", "AOCCFL", "AOCCPFL")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "Placebo", -1, 1, "N", "N", "N"),
        (2, "Placebo", 1, None, "Y", "Y", "Y"),
        (3, "Placebo", 1, 3, "Y", "N", "N"),
        (4, "Placebo", 2, 1, "Y", "N", "Y"),
        (5, "Placebo", None, None, "N", "N", "N"),
        (6, None, None, None, "N", "N", "N"),
    ]
