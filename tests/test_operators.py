import pytest
from pyspark.sql import functions as F

from trialframe.operators.columns import rename_and_fill, rename_vars, select_vars
from trialframe.operators.joins import filter_in_set, merge_left
from trialframe.operators.pivot import pivot_first
from trialframe.operators.profile import (
    DuplicateKeyError,
    assert_unique_key,
    column_profile,
    count_distinct,
    describe,
    histogram,
    level_counts,
    unique_key_violations,
)
from trialframe.operators.ranking import head, latest_per_key, top_k_values


def test_renames_are_simultaneous_and_fill_only_targets(spark):
    df = spark.createDataFrame([(None, None)], "a string, b string")
    out = rename_and_fill(df, {"a": "b", "b": "c", "z": "q"}, "N")
    assert out.columns == ["b", "c"]
    assert tuple(out.first()) == ("N", "N")
    assert rename_vars(df, {"a": "b", "b": "a"}).columns == ["b", "a"]


def test_fill_keeps_blank_and_none_turns_filling_off(spark):
    df = spark.createDataFrame([("", None)], "a string, b string")
    assert tuple(rename_and_fill(df, {"a": "x", "b": "y"}, "N").first()) == ("", "N")
    assert tuple(rename_and_fill(df, {"a": "x", "b": "y"}, None).first()) == ("", None)


def test_select_vars_rejects_unknown(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError):
        select_vars(df, ["a", "b"])
    assert select_vars(df, ["a", "b"], missing="null").columns == ["a", "b"]


def test_merge_left_suffixes_and_keys(spark):
    left = spark.createDataFrame([("", 1, "l1"), (None, 2, "l2"), ("k", 3, "l3")], "K string, n int, NAME string")
    right = spark.createDataFrame([("", "r1"), (None, "r2"), ("k", "r3"), ("k", "r4")], "K string, name string")
    out = merge_left(left, right, "K")
    assert out.columns == ["K", "n", "NAME_x", "name_y"]
    rows = sorted((r["n"], r["name_y"]) for r in out.collect())
    # '' matches ''; null never matches; a key with two right rows appears twice
    assert rows == [(1, "r1"), (2, None), (3, "r3"), (3, "r4")]


def test_filter_in_set_keeps_rows_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    assert sorted(r[0] for r in filter_in_set(df, keys, "v", bounded=True).collect()) == ["a", "a"]


def test_pivot_first_takes_first_non_null(spark):
    rows = [("S1", "Q", None, 1), ("S1", "Q", "", 2), ("S1", "Q", "b", 3),
            ("S2", "Q", "z", 9), ("S2", "Q", "y", 4), ("S2", "EMPTY", None, 5), (None, "Q", "n", 0)]
    df = spark.createDataFrame(rows, "USUBJID string, QNAM string, QVAL string, _row_id long")
    out = pivot_first(df, ["USUBJID"])
    assert out.columns == ["USUBJID", "Q"]
    assert sorted(tuple(r) for r in out.collect()) == [("S1", ""), ("S2", "y")]


def test_latest_per_key_dates_ties_and_nulls(spark):
    import datetime as dt
    d1, d2 = dt.date(2014, 1, 1), dt.date(2014, 2, 1)
    rows = [("A", d1, 1), ("A", d2, 3), ("A", d2, 2), ("A", None, 0), ("B", None, 5), ("B", None, 4)]
    df = spark.createDataFrame(rows, "k string, d date, _row_id long")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "d").collect())
    assert got == [("A", d2, 2), ("B", None, 4)]


def test_top_k_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([(t,) for t in "fedcba"], "v string")
    got = [tuple(r) for r in top_k_values(df, "v", 5).orderBy("rank").collect()]
    assert got == [("a", 1, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, 4), ("e", 1, 5)]


def test_head_orders_by_record_id(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in [9, 3, 7, 1, 5, 2, 8]], "_row_id long, v string")
    got = [tuple(r) for r in head(df, 5).orderBy("position").collect()]
    assert got == [(1, 1, "r1"), (2, 2, "r2"), (3, 3, "r3"), (4, 5, "r5"), (5, 7, "r7")]


def test_describe_quartiles_are_interpolated(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "AGE double")
    r = describe(df, "AGE").first()
    assert (r["count"], r["q25"], r["q50"], r["q75"], r["min"], r["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    empty = describe(df.where("AGE > 100"), "AGE").first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["q50"] is None


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,)], "v double")
    got = [r["count"] for r in histogram(df, "v", 4).orderBy("bin").collect()]
    assert got == [1, 1, 0, 1]
    const = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    rows = histogram(const, "v", 4).orderBy("bin").collect()
    assert rows[0]["lower"] == 1.5 and rows[-1]["upper"] == 2.5 and sum(r["count"] for r in rows) == 2
    assert histogram(spark.createDataFrame([(None,)], "v double"), "v", 4).count() == 0


def test_level_counts_lists_empty_levels(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), (None,)], "g string")
    got = sorted(tuple(r) for r in level_counts(df, "g", ["a", "b", "c"]).collect())
    assert got == [("a", 0, 3), ("b", 2, 1), ("c", 1, 2)]


def test_unique_key_check(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    got = sorted((r["k"] or "", r["count"]) for r in unique_key_violations(df, "k").collect())
    assert got == [("", 2), ("a", 2)]
    with pytest.raises(DuplicateKeyError):
        assert_unique_key(df, "k")
    assert_unique_key(df.where("k = 'b'"), "k")


def test_column_profile_counts_null_not_blank(spark):
    df = spark.createDataFrame([("", None), (None, 1.0), ("x", float("nan"))], "s string, d double")
    got = [tuple(r) for r in column_profile(df).collect()]
    assert got == [(1, "s", "string", 1), (2, "d", "double", 1)]


def test_count_distinct_exact_and_approx(spark):
    df = spark.range(5000).select((F.col("id") % 1234).cast("string").alias("k"))
    assert count_distinct(df, "k").first()[0] == 1234
    approx = count_distinct(df, "k", approx=True).first()[0]
    assert abs(approx - 1234) <= 0.02 * 1234


def test_filter_equals_is_exact(spark):
    from trialframe.operators.columns import filter_equals

    df = spark.createDataFrame([("DISPOSITION EVENT",), ("disposition event",), ("DISPOSITION EVENT ",), (None,)], "c string")
    assert filter_equals(df, "c", "DISPOSITION EVENT").count() == 1


def test_sort_desc_nulls_last_with_ties(spark):
    from trialframe.operators.ranking import sort_desc

    df = spark.createDataFrame([(None, 1), (2.0, 5), (3.0, 4), (2.0, 3)], "v double, _row_id long")
    assert [r["_row_id"] for r in sort_desc(df, "v").collect()] == [4, 3, 5, 1]


def test_group_min_max_skips_nulls(spark):
    from trialframe.operators.profile import group_min_max

    df = spark.createDataFrame([("a", 1, None), ("a", None, 7), ("b", None, None), (None, 0, 0)], "k string, x int, y int")
    got = sorted(tuple(r) for r in group_min_max(df, "k", {"lo": "x"}, {"hi": "y"}).collect())
    assert got == [("a", 1, 7), ("b", None, None)]


def test_distinct_values_in_first_seen_order(spark):
    from trialframe.operators.profile import distinct_values

    df = spark.createDataFrame([("W", 5), ("A", 2), (None, 3), ("W", 1), ("", 9)], "RACE string, _row_id long")
    got = [tuple(r) for r in distinct_values(df, "RACE", "_row_id").orderBy("first_seen").collect()]
    assert got == [("W", 1), ("A", 2), (None, 3), ("", 9)]
    assert distinct_values(df, "RACE").count() == 4
