import pytest

from trialframe.operators.supp import missing_predicates, plan_qualifiers, supp_merge

SUPP = "RDOMAIN string, USUBJID string, IDVAR string, IDVARVAL string, QNAM string, QVAL string, _row_id long"
DS = "USUBJID string, DSSEQ double, DSDECOD string"


def ds_rows(spark):
    return spark.createDataFrame([("S1", 1.0, "A"), ("S1", 2.0, "B"), ("S2", 2.0, "C")], DS)


def test_absent_empty_or_other_domain_leaves_parent(spark):
    ds = ds_rows(spark)
    assert supp_merge(ds, None, "DS").columns == ds.columns
    empty = spark.createDataFrame([], SUPP)
    assert supp_merge(ds, empty, "DS").columns == ds.columns
    other = spark.createDataFrame([("AE", "S1", "AESEQ", "1", "X", "v", 1)], SUPP)
    assert supp_merge(ds, other, "DS").columns == ds.columns


def test_record_level_matches_in_parent_type(spark):
    supp = spark.createDataFrame([("DS", "S1", "DSSEQ", "2", "NOTE", "n1", 1)], SUPP)
    out = supp_merge(ds_rows(spark), supp, "DS")
    got = sorted((r["USUBJID"], r["DSSEQ"], r["NOTE"]) for r in out.collect())
    assert got == [("S1", 1.0, None), ("S1", 2.0, "n1"), ("S2", 2.0, None)]


def test_blank_idvar_rows_are_dropped_when_mixed(spark):
    supp = spark.createDataFrame(
        [("DS", "S1", "DSSEQ", "2.0", "NOTE", "n1", 1), ("DS", "S1", " ", "", "SUBJ", "s", 2)], SUPP
    )
    out = supp_merge(ds_rows(spark), supp, "DS")
    assert "SUBJ" not in out.columns and "NOTE" in out.columns
    assert out.count() == 3


def test_all_blank_idvar_merges_by_subject(spark):
    supp = spark.createDataFrame([("DS", "S1", "", "", "SUBJ", "s", 2), ("DS", "S1", None, None, "SUBJ", "t", 1)], SUPP)
    plan = plan_qualifiers(supp, "DS")
    assert plan.branch == "subject"
    got = sorted((r["USUBJID"], r["DSSEQ"], r["SUBJ"]) for r in supp_merge(ds_rows(spark), supp, "DS").collect())
    assert got == [("S1", 1.0, "t"), ("S1", 2.0, "t"), ("S2", 2.0, None)]


def test_same_name_under_two_idvars_gets_suffixes(spark):
    supp = spark.createDataFrame(
        [("DS", "S1", "DSSEQ", "1", "NOTE", "by seq", 1), ("DS", "S1", "DSDECOD", "B", "NOTE", "by decode", 2)], SUPP
    )
    out = supp_merge(ds_rows(spark), supp, "DS")
    assert out.columns == ["USUBJID", "DSSEQ", "DSDECOD", "NOTE_x", "NOTE_y"]
    got = sorted((r["DSSEQ"], r["NOTE_x"], r["NOTE_y"]) for r in out.where("USUBJID = 'S1'").collect())
    assert got == [(1.0, "by seq", None), (2.0, None, "by decode")]


def test_unknown_idvar_and_bad_key_fail(spark):
    unknown = spark.createDataFrame([("DS", "S1", "NOPE", "1", "NOTE", "v", 1)], SUPP)
    with pytest.raises(KeyError):
        supp_merge(ds_rows(spark), unknown, "DS")
    bad = spark.createDataFrame([("DS", "S1", "DSSEQ", "x", "NOTE", "v", 1)], SUPP)
    with pytest.raises(Exception, match="cannot convert"):
        supp_merge(ds_rows(spark), bad, "DS").collect()


def test_repeated_names_take_lowest_record_id(spark):
    supp = spark.createDataFrame(
        [("DS", "S1", "DSSEQ", "2", "NOTE", "later", 7), ("DS", "S1", "DSSEQ", "2", "NOTE", "first", 3)], SUPP
    )
    out = supp_merge(ds_rows(spark), supp, "DS").where("DSSEQ = 2 AND USUBJID = 'S1'")
    assert out.first()["NOTE"] == "first"


def test_missing_predicates_counts(spark):
    supp = spark.createDataFrame(
        [("DS", "S1", None, "", "A", "v", 1), ("DS", "S1", " ", "", "A", "v", 2), ("DS", "S1", "DSSEQ", "1", "A", "v", 3),
         ("AE", "S1", "", "", "A", "v", 4)], SUPP
    )
    got = sorted(tuple(r) for r in missing_predicates({"suppx": supp}).collect())
    assert got == [("suppx", "AE", 1, 0, 1, True), ("suppx", "DS", 3, 1, 1, False)]


def test_blank_idvar_rows_can_merge_by_subject(spark):
    supp = spark.createDataFrame(
        [("DS", "S1", "DSSEQ", "2.0", "NOTE", "n1", 1), ("DS", "S1", " ", "", "SUBJ", "s", 2)], SUPP
    )
    out = supp_merge(ds_rows(spark), supp, "DS", blank_idvar="subject")
    assert out.columns == ["USUBJID", "DSSEQ", "DSDECOD", "SUBJ", "NOTE"]
    got = sorted((r["USUBJID"], r["DSSEQ"], r["SUBJ"], r["NOTE"]) for r in out.collect())
    assert got == [("S1", 1.0, "s", None), ("S1", 2.0, "s", "n1"), ("S2", 2.0, None, None)]


def test_names_that_differ_only_in_case_both_merge(spark):
    from trialframe.operators.supp import supp_merge

    dm = spark.createDataFrame([("U1", "F")], "USUBJID string, SEX string")
    rows = [("DM", "U1", "", "", "Note", "a", 1), ("DM", "U1", "", "", "NOTE", "b", 2)]
    supp = spark.createDataFrame(
        rows, "RDOMAIN string, USUBJID string, IDVAR string, IDVARVAL string, QNAM string, QVAL string, _row_id long"
    )
    merged = supp_merge(dm, supp, "DM")
    assert merged.columns == ["USUBJID", "SEX", "NOTE", "Note"]
    assert tuple(merged.first()) == ("U1", "F", "b", "a")
