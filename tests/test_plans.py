"""Shape of the physical plans: no Python in the hot path, pruning, bounded broadcasts."""

import contextlib
import io
import os
import re

import pytest

from trialframe.plans import adsl, adverse, profiles, qualifiers, transfer
from trialframe.sources.study import StudyFolder


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


JOBS = [
    adsl.treatment_dates_job, adsl.end_of_study_job, adsl.end_of_treatment_job, adsl.population_flags_job,
    adsl.adsl_basic_job, adverse.ae_severity_job, adverse.top_ae_by_arm_job, adverse.top_ae_rows_job,
    adverse.two_way_counts_job, profiles.histogram_job, profiles.describe_job, profiles.column_profile_job,
    qualifiers.supp_merge_record_job, qualifiers.supp_merge_job, transfer.xpt_scan_job, transfer.xpt_scan_dm_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, folder, job):
    text = plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_scans_prune_columns_and_push_filters(spark, folder):
    text = plan(adsl.disposition_status_job(spark, folder))
    assert "PushedFilters: [IsNotNull(DSCAT), EqualTo(DSCAT,DISPOSITION EVENT)]" in text
    assert "ReadSchema: struct<USUBJID:string,DSDECOD:string,DSCAT:string,DSSTDTC:string,_row_id:bigint>" in text


def test_latest_per_subject_limits_before_the_shuffle(spark, folder):
    text = plan(profiles.latest_per_key_job(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_aggregations_are_partial_before_shuffle(spark, folder):
    text = plan(adverse.ae_severity_job(spark, folder))
    assert "partial_count" in text


def test_top_terms_read_events_once(spark, folder):
    for job in (adverse.top_ae_by_arm_job, adverse.top_ae_by_arm_subjects_job):
        text = plan(job(spark, folder))
        assert "TakeOrderedAndProject" in text and "Arguments: 5, [total" in text
        assert text.count("/ae.parquet]") == 1


def test_histogram_reads_range_as_scalar_subquery(spark, folder):
    text = plan(profiles.histogram_job(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Subquery" in text


def test_study_folder_matches_case(spark, folder):
    study = StudyFolder(spark, folder)
    assert study.table("DM").columns == study.table("dm").columns
    assert study.optional("suppxx") is None


def test_adsl_shuffles_each_input_once(spark, folder):
    from trialframe.plans.adsl import build_adsl

    study = StudyFolder(spark, folder)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(build_adsl(study.table("dm"), study.table("suppdm"), study.table("ex"), study.table("ds")))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    # DM, the qualifier pivot, the exposure dates and the latest disposition: one shuffle each;
    # the joins reuse those partitionings on USUBJID.
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*\nArguments: hashpartitioning\(USUBJID", text, re.M)
    assert len(exchanges) == 4
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", text, re.M)) == 3
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 4
