import glob

from trialframe.sources.csv import read_csv_text, write_csv


def test_blank_null_and_quotes(spark, tmp_path):
    df = spark.createDataFrame([("", None, 'x"y', " lead", "a,b", "line\nbreak", 65.5)],
                               "a string, b string, c string, d string, e string, f string, n double")
    path = str(tmp_path / "out")
    write_csv(df, path)
    parts = [open(p).read() for p in sorted(glob.glob(f"{path}/part-*.csv"))]
    # every part file starts with the header; empty partitions hold only the header
    assert parts and all(t.split("\n", 1)[0] == "a,b,c,d,e,f,n" for t in parts)
    data = "".join(t.split("\n", 1)[1] for t in parts)
    assert data == ',,"x""y", lead,"a,b","line\nbreak",65.5\n'
    back = read_csv_text(spark, path, df.columns).first()
    assert tuple(back) == ("", "", 'x"y', " lead", "a,b", "line\nbreak", "65.5")


def test_write_replaces_earlier_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_csv(spark.createDataFrame([("old",), ("old",)], "v string"), path)
    write_csv(spark.createDataFrame([("new",)], "v string"), path)
    assert [r[0] for r in read_csv_text(spark, path, ["v"]).collect()] == ["new"]
