import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from trialframe.functions import (
    bin_values,
    case_select,
    cast_like,
    is_blank,
    map_codes,
    map_codes_default,
    parse_iso_date,
    yn_flag,
)


def one_col(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("v", dtype)]))


def test_full_dates_parse(spark):
    df = one_col(spark, ["2014-01-02", "2014-01-02T10:30", "2014-01-02T"])
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert got == [dt.date(2014, 1, 2)] * 3


def test_everything_else_is_null(spark):
    bad = ["2014-01", "2014", "", "UNKNOWN", "2014-02-30", "2014-1-2", "2015-3-7", None,
           " 2014-01-02", "2014-01-02 ", "2014-01-02\n", "x2014-01-02"]
    got = [r[0] for r in one_col(spark, bad).select(parse_iso_date("v")).collect()]
    assert got == [None] * len(bad)


def test_each_value_judged_alone(spark):
    # a partial date first must not change how later full dates parse
    df = one_col(spark, ["2014-03", "2014-03-05"])
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert got == [None, dt.date(2014, 3, 5)]


def test_right_closed_bins(spark):
    ages = [-1.0, 0.0, 65.0, 65.5, 75.0, 75.5, None, float("nan"), float("inf")]
    df = one_col(spark, ages, DoubleType())
    expr = bin_values("v", [0, 65, 75, float("inf")], ["<65", "65-74", "75+"])
    got = [r[0] for r in df.select(expr).collect()]
    assert got == [None, "<65", "<65", "65-74", "65-74", "75+", None, None, "75+"]


def test_left_closed_bins(spark):
    ages = [0.0, 64.9, 65.0, 74.5, 75.0, -0.5]
    df = one_col(spark, ages, DoubleType())
    expr = bin_values("v", [0, 65, 75, float("inf")], ["<65", "65-74", "75+"], closed="left")
    got = [r[0] for r in df.select(expr).collect()]
    assert got == ["<65", "<65", "65-74", "65-74", "75+", None]


def test_code_lists(spark):
    codes = {"Placebo": 3, "Screen Failure": 99}
    df = one_col(spark, ["Placebo", "PLACEBO", "Placebo ", "", None, "Screen Failure"])
    got = [tuple(r) for r in df.select(map_codes("v", codes), map_codes_default("v", codes, 0)).collect()]
    assert got == [(3, 3), (None, 0), (None, 0), (None, 0), (None, 0), (99, 99)]


def test_case_select_and_flag(spark):
    df = one_col(spark, ["a", "b", None])
    expr = case_select([(F.col("v") == "a", "first"), (F.col("v").isNotNull(), "second")], "none")
    got = [tuple(r) for r in df.select(expr, yn_flag(F.col("v") == "a")).collect()]
    assert got == [("first", "Y"), ("second", "N"), ("none", "N")]


def test_cast_like_converts_and_trims(spark):
    df = one_col(spark, ["2", "2.0", " 2.00 ", None])
    got = [r[0] for r in df.select(cast_like("v", DoubleType())).collect()]
    assert got == [2.0, 2.0, 2.0, None]


@pytest.mark.parametrize("bad", ["x", ""])
def test_cast_like_fails_on_bad_text(spark, bad):
    df = one_col(spark, ["1", bad])
    with pytest.raises(Exception, match="cannot convert"):
        df.select(cast_like("v", DoubleType())).collect()


def test_blank_includes_unicode_space(spark):
    df = one_col(spark, ["", "  ", " 　", "\t", "x", " x ", None])
    got = [r[0] for r in df.select(is_blank("v")).collect()]
    assert got == [True, True, True, True, False, False, None]
