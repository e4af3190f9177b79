"""Transport files written from tables, and outputs that replace earlier ones."""

import datetime as dt
import io
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

import xpt_files
from trialframe.functions.text import cast_like, plain_decimal
from trialframe.plans.export import adsl_to_transport
from trialframe.sources import xpt
from trialframe.sources.paths import publish, scratch_dir
from trialframe.sources.xpt_writer import double_to_ibm, write_transport_file


def test_numbers_keep_every_digit(spark):
    values = [0.0, -0.0, 1.0, -1.0, 0.1, -118.625, 1 / 3, math.pi * 1e70, 6e-79, 72.5, None]
    values += [16.0**k for k in range(-20, 20)] + [math.nextafter(16.0**k, 0) for k in range(-20, 20)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", double_to_ibm(F.col("v")).alias("raw")).select("v", "raw", xpt.ibm_to_double(F.col("raw")).alias("back"))
    for r in rows.collect():
        assert r["back"] == r["v"]
        assert bytes(r["raw"]) == xpt_files.ibm_bytes(r["v"])
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([(1e76,)], "v double").select(double_to_ibm(F.col("v"))).collect()


def test_other_readers_understand_the_file(spark, tmp_path):
    rows = [("naïve", 1.5, dt.date(1960, 1, 2), 3), (None, None, None, None), (" x", -2.0, dt.date(1959, 12, 31), 0)]
    df = spark.createDataFrame(rows, "NAME string, SIZE double, DAY date, CODE int").repartition(3)
    path = tmp_path / "t.xpt"
    write_transport_file(df, str(path), "THINGS")
    member, variables, got = xpt_files.read_xpt(path.read_bytes())
    assert member == "THINGS" and [v[0] for v in variables] == ["NAME", "SIZE", "DAY", "CODE"]
    assert sorted(map(repr, got)) == sorted(map(repr, [("naïve", 1.5, 1.0, 3.0), ("", None, None, None), (" x", -2.0, -1.0, 0.0)]))
    frame = pd.read_sas(io.BytesIO(path.read_bytes()), format="xport", encoding="utf-8")
    assert list(frame.columns) == ["NAME", "SIZE", "DAY", "CODE"] and len(frame) == 3


def test_long_text_fails_and_leaves_the_earlier_file(spark, tmp_path):
    target = str(tmp_path / "adsl.xpt")
    good = spark.createDataFrame([("a" * 200,)], "TEXT string")
    assert adsl_to_transport(good, target).first()["TEXT"] == "a" * 200
    with pytest.raises(ValueError, match="200"):
        adsl_to_transport(spark.createDataFrame([("é" * 101,)], "TEXT string"), target)
    left = xpt.scan(xpt.read_transport_files(spark, target), [("TEXT", "char")])
    assert [r["TEXT"] for r in left.collect()] == ["a" * 200]
    adsl_to_transport(spark.createDataFrame([], "TEXT string"), target)
    assert xpt.scan(xpt.read_transport_files(spark, target), [("TEXT", "char")]).count() == 0


def test_a_delivered_file_is_never_read_whole(spark, tmp_path):
    most = "spark.sql.sources.binaryFile.maxLength"
    rows = [(f"naïve {i}", float(i) if i % 7 else None) for i in range(5000)]
    spark.conf.set(most, "10000")
    try:
        back = adsl_to_transport(spark.createDataFrame(rows, "NAME string, SIZE double"), str(tmp_path / "adsl.xpt"))
        assert sorted(map(tuple, back.collect())) == sorted(rows)
    finally:
        spark.conf.unset(most)


@pytest.mark.parametrize("n", [0, 1, 3, 8, 1001])
def test_a_file_read_in_parts_equals_one_read_whole(spark, tmp_path, n):
    path = str(tmp_path / "t.xpt")
    df = spark.createDataFrame([(str(i), i) for i in range(n)], "NAME string, CODE int")
    write_transport_file(df, path, "THINGS")
    variables = [("NAME", "char"), ("CODE", "num")]
    whole = xpt.scan(xpt.read_transport_files(spark, path), variables).drop("file_name")
    parts = xpt.scan_file(spark, path, variables, block_bytes=100).drop("file_name")
    assert sorted(parts.collect()) == sorted(whole.collect()) and parts.count() == n


def test_publish_swaps_only_complete_output(spark, tmp_path):
    target = str(tmp_path / "out")

    def fail(path):
        spark.range(1).write.parquet(path)
        raise RuntimeError("made up for the test")

    assert publish(spark, target, spark.range(2).write.parquet) is None
    with pytest.raises(RuntimeError):
        publish(spark, target, fail)
    assert spark.read.parquet(target).count() == 2
    kept = publish(spark, target, spark.range(3).write.parquet)
    assert spark.read.parquet(target).count() == 3 and spark.read.parquet(kept).count() == 2
    assert sorted(p.name for p in tmp_path.iterdir() if not p.name.endswith(".crc")) == sorted(["out", kept.rsplit("/", 1)[1]])


def test_scratch_tables_are_removed(spark):
    with scratch_dir(spark, "test") as path:
        spark.range(2).write.parquet(path)
        assert spark.read.parquet(path).count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)


def test_decimal_notation(spark):
    cases = {0.0005: "0.0005", 10000000.0: "10000000.0", 72.0: "72.0", -1.25e-10: "-0.000000000125",
             123456789.5: "123456789.5", -1.5e20: "-150000000000000000000.0", 0.0: "0.0", 65.5: "65.5", None: None}
    df = spark.createDataFrame([(v,) for v in cases], "v double")
    assert [r[0] for r in df.select(plain_decimal("v")).collect()] == list(cases.values())


@pytest.mark.parametrize("text", ["2d", "NaN", "Infinity", "", "1_0", "0x1", "2.0f"])
def test_only_decimal_notation_is_a_number(spark, text):
    from pyspark.sql.types import DoubleType

    df = spark.createDataFrame([(text,), (" 2.0 ",), ("-1e3",), (".5",)], "v string")
    with pytest.raises(Exception, match="cannot convert"):
        df.select(cast_like("v", DoubleType())).collect()
    assert [r[0] for r in df.where(F.col("v") != text).select(cast_like("v", DoubleType())).collect()] == [2.0, -1000.0, 0.5]
