"""The hand-worked ADSL case: six subjects covering the edge rules."""

import datetime as dt

import pytest

from trialframe.operators.profile import DuplicateKeyError
from trialframe.plans.adsl import ADSL_COLUMNS, adsl, adsl_basic, adsl_minimal

DM = "STUDYID string, USUBJID string, SUBJID string, AGE double, AGEU string, SEX string, RACE string, ARM string, ACTARM string"
SUPP = "RDOMAIN string, USUBJID string, IDVAR string, IDVARVAL string, QNAM string, QVAL string, _row_id long"
EX = "USUBJID string, EXSTDTC string, EXENDTC string"
DS = "USUBJID string, DSSEQ double, DSCAT string, DSDECOD string, DSSTDTC string, _row_id long"


def tables(spark):
    dm = spark.createDataFrame(
        [
            ("ST", "U1", "1", 64.0, "YEARS", "F", "WHITE", "Placebo", "Placebo"),
            ("ST", "U2", "2", 65.0, "YEARS", "M", "WHITE", "Xanomeline High Dose", "Xanomeline Low Dose"),
            ("ST", "U3", "3", 75.0, "YEARS", "F", "", "Screen Failure", "Screen Failure"),
            ("ST", "U4", "4", 76.0, "YEARS", "M", "ASIAN", "Xanomeline Low Dose", "Xanomeline Low Dose"),
            ("ST", "U5", "5", None, "", "U", "", "Unassigned", "Unassigned"),
            ("ST", "U6", "6", 0.0, "YEARS", "F", "WHITE", "Placebo", "Placebo"),
        ],
        DM,
    )
    q = [("U1", n) for n in ["ITT", "SAFETY", "EFFICACY", "COMPLT8", "COMPLT16", "COMPLT24"]]
    supp = spark.createDataFrame(
        [("DM", u, "", "", n, "Y", i) for i, (u, n) in enumerate(q)]
        + [("DM", "U2", "", "", "ITT", "Y", 10), ("DM", "U6", "", "", "ITT", "", 11)],
        SUPP,
    )
    ex = spark.createDataFrame(
        [
            ("U1", "2014-01-02", "2014-01-16"),
            ("U1", "2014-01-17", "2014-07-02"),
            ("U2", "2014-02-01", "2014-02-14"),
            ("U2", "2014-02-15", ""),
            ("U4", "2014-03-01", ""),
            ("U6", "2014-04", "2014-04-20"),
            ("NOT-IN-DM", "2010-01-01", "2010-01-02"),
        ],
        EX,
    )
    ds = spark.createDataFrame(
        [
            ("U1", 1.0, "DISPOSITION EVENT", "COMPLETED", "2014-07-02", 1),
            ("U1", 2.0, "OTHER EVENT", "FINAL LAB VISIT", "2014-07-09", 2),
            ("U2", 1.0, "DISPOSITION EVENT", "ADVERSE EVENT", "2014-03-01", 3),
            ("U2", 2.0, "DISPOSITION EVENT", "DEATH", "2014-03-05", 4),
            ("U2", 3.0, "DISPOSITION EVENT", "LOST TO FOLLOW-UP", "", 5),
            ("U3", 1.0, "DISPOSITION EVENT", "SCREEN FAILURE", "2013-12-20", 6),
            ("U5", 1.0, "DISPOSITION EVENT", "ONGOING", "", 7),
            ("U6", 1.0, "DISPOSITION EVENT", "COMPLETED", "2014-05-01", 8),
        ],
        DS,
    )
    return dm, supp, ex, ds


D = dt.date
EXPECTED = {
    # USUBJID: AGEGRP1, TRTSDT, TRTEDT, TRT01PN, TRT01AN, FASFL, ITTFL, COMPFL24, EOSSTT, EOSDT, DCSREAS, EOTSTT, DCTREAS
    "U1": ("<65", D(2014, 1, 2), D(2014, 7, 2), 3, 3, "Y", "Y", "Y", "COMPLETED", D(2014, 7, 2), "", "COMPLETED", ""),
    "U2": ("<65", D(2014, 2, 1), D(2014, 2, 14), 1, 2, "Y", "Y", "N", "DISCONTINUED", D(2014, 3, 5), "DEATH", "DISCONTINUED", "DEATH"),
    "U3": ("65-74", None, None, 99, 99, "N", "N", "N", "NOT STARTED", D(2013, 12, 20), "", "DISCONTINUED", ""),
    "U4": ("75+", D(2014, 3, 1), None, 2, 2, "Y", "N", "N", "ONGOING", None, None, "ONGOING", ""),
    "U5": (None, None, None, None, None, "N", "N", "N", "ONGOING", None, "", "DISCONTINUED", ""),
    "U6": ("<65", None, D(2014, 4, 20), 3, 3, "N", "", "N", "COMPLETED", D(2014, 5, 1), "", "DISCONTINUED", ""),
}
CHECKED = ["AGEGRP1", "TRTSDT", "TRTEDT", "TRT01PN", "TRT01AN", "FASFL", "ITTFL", "COMPFL24",
           "EOSSTT", "EOSDT", "DCSREAS", "EOTSTT", "DCTREAS"]


def test_hand_worked_adsl(spark):
    out = adsl(*tables(spark))
    assert out.columns == ADSL_COLUMNS
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["TRT01PN"] == "int" and types["EOSDT"] == "date" and types["AGE"] == "double"
    rows = {r["USUBJID"]: r for r in out.collect()}
    assert set(rows) == set(EXPECTED)
    for u, expected in EXPECTED.items():
        assert tuple(rows[u][c] for c in CHECKED) == expected, u
    for u in EXPECTED:
        flags = tuple(rows[u][c] for c in ["SAFFL", "EFFFL", "COMPFL8", "COMPFL16"])
        assert flags == (("Y",) * 4 if u == "U1" else ("N",) * 4)


def test_repeated_subject_fails(spark):
    dm, supp, ex, ds = tables(spark)
    with pytest.raises(DuplicateKeyError):
        adsl(dm.unionByName(dm.where("USUBJID = 'U3'")), supp, ex, ds)
    with pytest.raises(DuplicateKeyError):
        adsl_basic(dm.unionByName(dm.where("USUBJID = 'U3'")), ex)


def test_minimal_keeps_repeated_rows(spark):
    dm, _, ex, _ = tables(spark)
    out = adsl_minimal(dm.unionByName(dm.where("USUBJID = 'U1'")), ex)
    assert out.count() == 7
    assert out.where("USUBJID = 'U1'").select("TRTSDT").distinct().first()[0] == D(2014, 1, 2)


def test_basic_column_order(spark):
    dm, _, ex, _ = tables(spark)
    out = adsl_basic(dm, ex)
    assert out.columns == ["STUDYID", "USUBJID", "SUBJID", "AGEU", "AGE", "AGEGRP1", "SEX", "RACE",
                           "TRTSDT", "TRTEDT", "TRT01P", "TRT01A", "FASFL"]
    assert out.where("USUBJID = 'U2'").first()["TRT01A"] == "Xanomeline Low Dose"


def test_stray_qualifiers_do_not_change_adsl(spark):
    dm, supp, ex, ds = tables(spark)
    stray = spark.createDataFrame(
        [("DM", "U1", "DSSEQ", "1", "NOTE", "x", 90), ("DM", "U1", "", "", "AGE", "99", 91), ("DM", "U1", "", "", "age", "98", 92)],
        SUPP,
    )
    plain = sorted(map(str, adsl(dm, supp, ex, ds).collect()))
    assert sorted(map(str, adsl(dm, supp.unionByName(stray), ex, ds).collect())) == plain


def test_absent_qualifier_table_is_an_error(spark):
    from trialframe.sources.study import MissingTableError

    dm, _, ex, ds = tables(spark)
    with pytest.raises(MissingTableError, match="suppdm"):
        adsl(dm, None, ex, ds)
