import os

import pyarrow.parquet as pq
import pytest

from trialframe.cli import main


def test_command_line_writes_the_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "results")
    main(["ae_severity", os.path.join(data_dir, "sf0.001"), "--out", out])
    rows = pq.read_table(f"{out}/ae_severity").to_pylist()
    assert {r["AESEV"] for r in rows} >= {"MILD", "MODERATE", "SEVERE"}


def test_repeated_subjects_end_the_key_check_with_an_error(spark, tmp_path):
    dm = spark.createDataFrame([("S1",), ("S1",), ("S2",)], "USUBJID string")
    dm.write.parquet(str(tmp_path / "study" / "dm.parquet"))
    with pytest.raises(SystemExit) as stopped:
        main(["unique_key_check", str(tmp_path / "study"), "--out", str(tmp_path / "out")])
    assert stopped.value.code == 1
    assert len(pq.read_table(str(tmp_path / "out" / "unique_key_check")).to_pylist()) == 1
