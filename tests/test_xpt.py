"""Transport-file decoding against the test writer and an independent reader."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import xpt_files
from trialframe.plans.transfer import AE_VARIABLES, DM_VARIABLES, decode_binary, load_transfer
from trialframe.sources import xpt

FILES = "file_name string, content binary, size_bytes long"
AE_LAYOUT = [("USUBJID", "char", 20), ("AESEQ", "num", 8), ("AETERM", "char", 40),
             ("AESEV", "char", 10), ("AESTDY", "num", 8), ("AEDUR", "num", 4)]
DM_LAYOUT = [("STUDYID", "char", 8), ("USUBJID", "char", 20), ("AGE", "num", 8),
             ("SEX", "char", 1), ("ARM", "char", 24), ("WEIGHTBL", "num", 8)]


def files_df(spark, named):
    return spark.createDataFrame([(n, bytearray(b), len(b)) for n, b in named.items()], FILES)


def test_ibm_floats(spark):
    cases = {"4110000000000000": 1.0, "C276A00000000000": -118.625, "0000000000000000": 0.0,
             "2E00000000000000": None, "5F00000000000000": None, "4100000000000000": None,
             "4220000000000000": 32.0}
    df = spark.createDataFrame([(bytearray(bytes.fromhex(h)),) for h in cases], "raw binary")
    got = [r[0] for r in df.select(xpt.ibm_to_double(F.col("raw"))).collect()]
    assert got == list(cases.values())


def test_writer_round_trip(spark):
    # made-up observations for the test
    rows = [("S-1", 1.0, "headache", "MILD", -2.0, 3.5), ("S-2", 2.0, "naúsea", "", None, 0.0),
            ("S-3", 3.0, " padded", "SEVERE", 1e-5, -118.625)]
    out = xpt.scan(files_df(spark, {"a.xpt": xpt_files.write_xpt("AE", AE_LAYOUT, rows)}), AE_VARIABLES)
    got = [tuple(r)[2:] for r in out.orderBy("obs").collect()]
    assert got == [tuple(r) for r in rows]


def test_short_rows_do_not_read_padding(spark):
    # 69-byte rows: the final record's blank padding is longer than a row
    for n in range(0, 9):
        rows = [("ST", f"S-{i}", 60.0 + i, "F", "Placebo", 70.5) for i in range(n)]
        out = xpt.scan(files_df(spark, {"d.xpt": xpt_files.write_xpt("DM", DM_LAYOUT, rows)}), DM_VARIABLES)
        assert out.count() == n


def test_unreadable_files_give_no_rows(spark):
    rows = [("S-1", 1.0, "x", "MILD", 1.0, 1.0)]
    good = xpt_files.write_xpt("AE", AE_LAYOUT, rows)
    legacy = xpt_files.write_xpt("AE", AE_LAYOUT, [("S-2", 1.0, "na\xfasea".encode("latin-1"), "MILD", 1.0, 1.0)])
    named = {"good.xpt": good, "cut.xpt": xpt_files.write_xpt("AE", AE_LAYOUT, rows, cut=7),
             "legacy.xpt": legacy, "junk.xpt": b"not a transport file" * 40,
             "dm.xpt": xpt_files.write_xpt("DM", DM_LAYOUT, [("ST", "S", 1.0, "F", "P", 1.0)])}
    df = files_df(spark, named)
    assert sorted(r[0] for r in xpt.scan(df, AE_VARIABLES).select("file_name").collect()) == ["good.xpt"]
    as_bytes = xpt.scan(df, AE_VARIABLES, text="bytes")
    assert sorted(r[0] for r in as_bytes.select("file_name").distinct().collect()) == ["good.xpt", "legacy.xpt"]
    legacy_term = as_bytes.where("file_name = 'legacy.xpt'").first()["AETERM"]
    assert bytes(legacy_term) == "na\xfasea".encode("latin-1")
    with pytest.raises(Exception):
        decode_binary(as_bytes.where("file_name = 'legacy.xpt'")).collect()


def test_matches_independent_reader_on_transfer(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "xport_files.parquet")
    table = pq.read_table(path).to_pylist()
    df = spark.read.parquet(path)
    for variables in (AE_VARIABLES, DM_VARIABLES):
        names = [n for n, _ in variables]
        got = {}
        for r in xpt.scan(df, variables).collect():
            got.setdefault(r["file_name"], []).append((r["obs"], tuple(r[n] for n in names)))
        expected = {}
        for rec in table:
            parsed = xpt_files.read_xpt(rec["content"])
            if parsed is None:
                continue
            member, vars_, rows = parsed
            sig = sorted((v[0], "num" if v[1] == 1 else "char") for v in vars_)
            if sig != sorted(variables):
                continue
            order = [v[0] for v in vars_]
            expected[rec["file_name"]] = [(i, tuple(row[order.index(n)] for n in names)) for i, row in enumerate(rows)]
        assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in expected.items() if v}


def test_transfer_load_report_and_tables(spark, tmp_path):
    rows = [("S-1", 1.0, "x", "MILD", 1.0, 1.0), ("S-1", 2.0, "y", "", None, 2.0)]
    named = {"AE_1.XPT": xpt_files.write_xpt("AE", AE_LAYOUT, rows),
             "ae_2.xpt": xpt_files.write_xpt("ae", AE_LAYOUT, rows[:1]),
             "empty.xpt": xpt_files.write_xpt("DM", DM_LAYOUT, []),
             "cut.xpt": xpt_files.write_xpt("DM", DM_LAYOUT, [("ST", "S", 1.0, "F", "P", 1.0)], cut=3)}
    out = str(tmp_path / "load")
    report = {r["file_name"]: tuple(r)[1:] for r in load_transfer(files_df(spark, named), out).collect()}
    assert report == {"AE_1.XPT": ("AE", "loaded", 2, 6), "ae_2.xpt": ("AE", "loaded", 1, 6),
                      "empty.xpt": ("DM", "loaded", 0, 6), "cut.xpt": ("DM", "rejected", None, None)}
    assert spark.read.parquet(f"{out}/tables/ae").count() == 3
    rejected = spark.read.parquet(f"{out}/rejected_files").collect()
    assert [r["file_name"] for r in rejected] == ["cut.xpt"] and rejected[0]["reason"] == xpt.REASON_ALIGNMENT


def test_matches_pandas_transport_reader(spark, data_dir):
    import io
    import math

    import pandas as pd

    path = os.path.join(data_dir, "sf0.001", "xport_files.parquet")
    df = spark.read.parquet(path)
    for variables in (AE_VARIABLES, DM_VARIABLES):
        names = [n for n, _ in variables]
        scanned = {}
        for r in xpt.scan(df, variables).collect():
            scanned.setdefault(r["file_name"], []).append((r["obs"], tuple(r[n] for n in names)))
        assert scanned
        for rec in pq.read_table(path).to_pylist():
            if rec["file_name"] not in scanned:
                continue
            frame = pd.read_sas(io.BytesIO(rec["content"]), format="xport", encoding="utf-8")
            expected = []
            for row in frame[names].itertuples(index=False):
                values = []
                for v in row:
                    if isinstance(v, float):
                        # pandas turns a stored zero into a tiny number and a missing value into NaN
                        v = None if math.isnan(v) else (0.0 if abs(v) < 1e-70 else v)
                    values.append(v)
                expected.append(tuple(values))
            got = [vals for _, vals in sorted(scanned[rec["file_name"]])]
            assert got == expected, rec["file_name"]


def test_read_transport_files_from_disk(spark, tmp_path):
    rows = [("S-1", 1.0, "x", "MILD", 1.0, 1.0)]
    (tmp_path / "ae.xpt").write_bytes(xpt_files.write_xpt("AE", AE_LAYOUT, rows))
    (tmp_path / "DM.XPT").write_bytes(xpt_files.write_xpt("DM", DM_LAYOUT, [("ST", "S", 1.0, "F", "P", 1.0)]))
    files = xpt.read_transport_files(spark, str(tmp_path))
    assert files.count() == 2
    got = xpt.scan(files, AE_VARIABLES).collect()
    assert len(got) == 1 and got[0]["file_name"].endswith("ae.xpt") and got[0]["AETERM"] == "x"


def test_transfer_domains_get_their_qualifiers(spark, tmp_path):
    from trialframe.plans.transfer import load_transfer_domains

    supp_layout = [("RDOMAIN", "char", 8), ("USUBJID", "char", 20), ("IDVAR", "char", 8),
                   ("IDVARVAL", "char", 8), ("QNAM", "char", 8), ("QVAL", "char", 20)]
    dm_rows = [("ST", "S-1", 60.0, "F", "Placebo", 70.0), ("ST", "S-2", 70.0, "M", "Placebo", 80.0)]
    # made-up qualifier rows; ITT repeats for S-1 with two values
    supp_rows = [("DM", "S-1", "", "", "ITT", "Y"), ("DM", "S-1", "", "", "ITT", "N"), ("DM", "S-2", "", "", "SAFETY", "Y")]
    named = {"dm.xpt": xpt_files.write_xpt("DM", DM_LAYOUT, dm_rows),
             "SUPPDM.XPT": xpt_files.write_xpt("SUPPDM", supp_layout, supp_rows)}
    report = {r["domain"]: r for r in load_transfer_domains(spark, files_df(spark, named), str(tmp_path / "t")).collect()}
    assert set(report) == {"DM"}
    assert report["DM"]["n_rows"] == 2 and report["DM"]["qualifier_columns"] == ["ITT", "SAFETY"]
    merged = {r["USUBJID"]: (r["ITT"], r["SAFETY"]) for r in spark.read.parquet(str(tmp_path / "t/merged/dm")).collect()}
    assert merged == {"S-1": ("Y", None), "S-2": (None, "Y")}


def test_legacy_single_byte_text_with_an_encoding(spark):
    legacy = xpt_files.write_xpt("AE", AE_LAYOUT, [("S-2", 1.0, "na\xfasea".encode("latin-1"), "MILD", 1.0, 1.0)])
    df = files_df(spark, {"legacy.xpt": legacy})
    assert xpt.scan(df, AE_VARIABLES).count() == 0
    rows = xpt.scan(df, AE_VARIABLES, text="ISO-8859-1").collect()
    assert [r["AETERM"] for r in rows] == ["na\xfasea"]


def test_transfer_load_with_a_legacy_encoding(spark, tmp_path):
    legacy = xpt_files.write_xpt("AE", AE_LAYOUT, [("S-2", 1.0, "na\xfasea".encode("latin-1"), "MILD", 1.0, 1.0)])
    df = files_df(spark, {"legacy.xpt": legacy})
    strict = load_transfer(df, str(tmp_path / "strict")).first()
    assert strict["status"] == "rejected"
    loose = load_transfer(df, str(tmp_path / "latin"), text="ISO-8859-1").first()
    assert loose["status"] == "loaded"
    assert spark.read.parquet(str(tmp_path / "latin/tables/ae")).first()["AETERM"] == "na\xfasea"


def test_second_data_set_in_one_file_is_rejected(spark, tmp_path):
    rows = [("S-1", 1.0, "x", "MILD", 1.0, 1.0)]
    first = xpt_files.write_xpt("AE", AE_LAYOUT, rows)
    second = xpt_files.write_xpt("AE2", AE_LAYOUT, rows)
    # a second member: its headers follow the first member's data (library header dropped)
    two = first + second[3 * xpt_files.RECORD:]
    df = files_df(spark, {"two.xpt": two, "one.xpt": first})
    assert sorted(r[0] for r in xpt.scan(df, AE_VARIABLES).select("file_name").collect()) == ["one.xpt"]
    report = {r["file_name"]: r["status"] for r in load_transfer(df, str(tmp_path / "t")).collect()}
    assert report == {"two.xpt": "rejected", "one.xpt": "loaded"}
    reason = spark.read.parquet(str(tmp_path / "t/rejected_files")).first()["reason"]
    assert reason == xpt.REASON_MEMBERS


def test_a_data_set_may_be_called_report(spark, tmp_path):
    rows = [("S-1", 1.0, "x", "MILD", 1.0, 1.0)]
    df = files_df(spark, {"r.xpt": xpt_files.write_xpt("REPORT", AE_LAYOUT, rows)})
    assert load_transfer(df, str(tmp_path / "t")).first()["status"] == "loaded"
    assert spark.read.parquet(str(tmp_path / "t/tables/report")).count() == 1


def test_events_by_arm_straight_from_transport_files(spark, tmp_path):
    from trialframe.plans.transfer import ae_by_arm_from_transfer
    from trialframe.sources.study import MissingTableError

    ae = [("USUBJID", "char", 20), ("AEDECOD", "char", 20), ("AESEV", "char", 10)]
    dm = [("USUBJID", "char", 20), ("ACTARM", "char", 20)]
    # made-up events; S-9 is not in DM
    events = [("S-1", "RASH", "MILD"), ("S-1", "RASH", "MILD"), ("S-2", "RASH", "SEVERE"), ("S-9", "FALL", "MILD")]
    named = {"ae.xpt": xpt_files.write_xpt("AE", ae, events),
             "dm.xpt": xpt_files.write_xpt("DM", dm, [("S-1", "Placebo"), ("S-2", "High")])}
    out = str(tmp_path / "t")
    got = sorted(tuple(r) for r in ae_by_arm_from_transfer(files_df(spark, named), out).collect())
    assert got == [("RASH", "High", 1), ("RASH", "Placebo", 2)]
    assert {tuple(r) for r in spark.read.parquet(f"{out}/ae_severity").collect()} == {("MILD", 3), ("SEVERE", 1)}
    with pytest.raises(MissingTableError, match="dm"):
        ae_by_arm_from_transfer(files_df(spark, {"ae.xpt": named["ae.xpt"]}), str(tmp_path / "u"))
