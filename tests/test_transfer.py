"""Loading whole transfers: block-wise decoding, and ADSL straight from transport files."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import xpt_files
from trialframe.operators.profile import DuplicateKeyError
from trialframe.plans.adsl import adsl
from trialframe.plans.transfer import AE_VARIABLES, adsl_from_transfer, load_transfer
from trialframe.sources import xpt
from trialframe.sources.study import MissingTableError

COLUMNS = {
    "DM": ["STUDYID", "USUBJID", "SUBJID", "AGE", "AGEU", "SEX", "RACE", "ARM", "ACTARM"],
    "SUPPDM": ["RDOMAIN", "USUBJID", "IDVAR", "IDVARVAL", "QNAM", "QVAL"],
    "EX": ["USUBJID", "EXSEQ", "EXDOSE", "EXSTDTC", "EXENDTC"],
    "DS": ["USUBJID", "DSSEQ", "DSDECOD", "DSCAT", "DSSTDTC"],
}


def files_df(spark, named):
    return spark.createDataFrame(
        [(n, bytearray(b), len(b)) for n, b in named.items()], "file_name string, content binary, size_bytes long"
    )


def transport(member, names, rows):
    """A transport file with columns as wide as their longest value."""
    layout = []
    for i, name in enumerate(names):
        values = [r[i] for r in rows]
        if all(v is None or isinstance(v, float) for v in values):
            layout.append((name, "num", 8))
        else:
            layout.append((name, "char", max(1, *(len(v.encode()) for v in values))))
    return xpt_files.write_xpt(member, layout, rows)


@pytest.fixture(scope="module")
def study(data_dir):
    """The small study's tables as rows in source order, cut to the columns of a transfer."""
    out = {}
    for member, names in COLUMNS.items():
        table = pq.read_table(os.path.join(data_dir, "sf0.001", f"{member.lower()}.parquet"))
        if "_row_id" in table.column_names:
            table = table.sort_by("_row_id")
        out[member] = [tuple(r[n] for n in names) for r in table.select(names).to_pylist()]
    return out


def test_adsl_from_transfer_equals_adsl_from_tables(spark, study, tmp_path):
    half = len(study["DS"]) // 2
    named = {
        "dm.xpt": transport("DM", COLUMNS["DM"], study["DM"]),
        "suppdm.XPT": transport("SUPPDM", COLUMNS["SUPPDM"], study["SUPPDM"]),
        "EX.xpt": transport("ex", COLUMNS["EX"], study["EX"]),
        # the second half has the smaller name, so its rows come first
        "b.xpt": transport("DS", COLUMNS["DS"], study["DS"][half:]),
        "c.xpt": transport("DS", COLUMNS["DS"], study["DS"][:half]),
        "cut.xpt": transport("DS", COLUMNS["DS"], study["DS"])[:-3],
    }
    got = adsl_from_transfer(files_df(spark, named), str(tmp_path / "out"))
    study = {**study, "DS": study["DS"][half:] + study["DS"][:half]}
    tables = []
    for member, names in COLUMNS.items():
        frame = spark.createDataFrame(
            [(i, *row) for i, row in enumerate(study[member])],
            "_row_id long, " + ", ".join(f"{n} {'double' if n in ('AGE', 'EXSEQ', 'EXDOSE', 'DSSEQ') else 'string'}" for n in names),
        )
        tables.append(frame.select(*[F.rtrim(c).alias(c) if t == "string" else c for c, t in frame.dtypes]))
    expected = adsl(*tables)
    assert got.dtypes == expected.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    rejected = spark.read.parquet(str(tmp_path / "out/rejected_files")).collect()
    assert [(r["file_name"], r["reason"]) for r in rejected] == [("cut.xpt", xpt.REASON_ALIGNMENT)]


def test_adsl_from_transfer_writes_nothing_when_it_cannot_be_built(spark, study, tmp_path):
    named = {m: transport(m, COLUMNS[m], study[m][:5]) for m in COLUMNS}
    out = tmp_path / "out"
    with pytest.raises(MissingTableError, match="SUPPDM"):
        adsl_from_transfer(files_df(spark, {m: b for m, b in named.items() if m != "SUPPDM"}), str(out))
    twice = {**named, "again": named["DM"]}
    with pytest.raises(DuplicateKeyError):
        adsl_from_transfer(files_df(spark, twice), str(out))
    assert not out.exists()


def test_variables_may_have_the_names_of_reader_columns(spark, tmp_path):
    layout = [("OBS", "num", 8), ("_ROW_ID", "char", 4), ("first", "char", 4)]
    named = {"o.xpt": xpt_files.write_xpt("ODD", layout, [(7.0, "x", "y")]),
             "p.xpt": xpt_files.write_xpt("ODD", [("obs", "num", 8), ("FIRST", "num", 8)], [(8.0, 9.0)])}
    load_transfer(files_df(spark, named), str(tmp_path / "t"))
    rows = spark.read.parquet(str(tmp_path / "t/tables/odd")).orderBy("file_name").collect()
    assert [(r["row_in_file"], r["OBS"], r["_ROW_ID"], r["FIRST"]) for r in rows] == [(0, 7.0, "x", "y"), (0, 8.0, None, "9.0")]


def test_one_large_file_is_dealt_to_many_tasks(spark):
    layout = [("USUBJID", "char", 20), ("AESEQ", "num", 8), ("AETERM", "char", 40),
              ("AESEV", "char", 10), ("AESTDY", "num", 8), ("AEDUR", "num", 4)]
    # made-up events
    rows = [(f"S-{i}", float(i), "headache", "MILD", 1.0, 2.0) for i in range(3000)]
    laid = xpt.with_layout(files_df(spark, {"ae.xpt": xpt_files.write_xpt("AE", layout, rows)}))
    blocks = xpt.in_blocks(laid, block_bytes=9000)
    assert blocks.count() == 30
    # adaptive execution would join partitions as small as these
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert blocks.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    got = xpt.observations(blocks, AE_VARIABLES).orderBy("obs").collect()
    assert [tuple(r)[1:] for r in got] == [(i, *row) for i, row in enumerate(rows)]


def test_broken_text_anywhere_rejects_the_whole_file(spark, monkeypatch):
    monkeypatch.setattr(xpt, "BLOCK_BYTES", 100)
    layout = [("USUBJID", "char", 20), ("AESEQ", "num", 8), ("AETERM", "char", 40),
              ("AESEV", "char", 10), ("AESTDY", "num", 8), ("AEDUR", "num", 4)]
    rows = [(f"S-{i}", float(i), "headache", "MILD", 1.0, 2.0) for i in range(50)]
    broken = rows[:-1] + [("S-x", 1.0, b"na\xefve", "MILD", 1.0, 2.0)]
    named = {"good.xpt": xpt_files.write_xpt("AE", layout, rows), "bad.xpt": xpt_files.write_xpt("AE", layout, broken)}
    got = xpt.scan(files_df(spark, named), AE_VARIABLES)
    assert {(r["file_name"], r["count"]) for r in got.groupBy("file_name").count().collect()} == {("good.xpt", 50)}
