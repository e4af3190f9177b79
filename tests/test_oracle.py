"""Every query with reference SQL, run on the small study tables and on the odd copy."""

import os

import pytest

from oracle import compare, duck
from trialframe.operators.profile import DuplicateKeyError
from trialframe.plans import adae, adsl, adverse, export, integrity, profiles, qualifiers, summary, survival
from trialframe.streaming import ae_severity

CASES = {
    "treatment_dates": (adsl.treatment_dates_job, adsl.TREATMENT_DATES_SQL),
    "disposition_status": (adsl.disposition_status_job, adsl.DISPOSITION_STATUS_SQL),
    "end_of_study": (adsl.end_of_study_job, adsl.END_OF_STUDY_SQL),
    "end_of_treatment": (adsl.end_of_treatment_job, adsl.END_OF_TREATMENT_SQL),
    "end_of_treatment_with_reason": (adsl.end_of_treatment_with_reason_job, adsl.END_OF_TREATMENT_WITH_REASON_SQL),
    "treatment_arms": (adsl.treatment_arms_job, adsl.TREATMENT_ARMS_SQL),
    "age_group": (adsl.age_group_job, adsl.AGE_GROUP_SQL),
    "age_group_left_closed": (adsl.age_group_left_closed_job, adsl.AGE_GROUP_LEFT_CLOSED_SQL),
    "full_analysis_flag": (adsl.full_analysis_flag_job, adsl.FULL_ANALYSIS_FLAG_SQL),
    "population_flags": (adsl.population_flags_job, adsl.POPULATION_FLAGS_SQL),
    "adae": (adae.adae_job, adae.ADAE_SQL),
    "adsl": (adsl.adsl_job, adsl.ADSL_SQL),
    "adsl_summary": (summary.adsl_summary_job, summary.ADSL_SUMMARY_SQL),
    "adsl_to_transport": (export.adsl_to_transport_job, export.ADSL_TO_TRANSPORT_SQL),
    "study_integrity": (integrity.study_integrity_job, integrity.STUDY_INTEGRITY_SQL),
    "time_to_first_ae": (survival.time_to_first_ae_job, survival.TIME_TO_FIRST_AE_SQL),
    "adsl_basic": (adsl.adsl_basic_job, adsl.ADSL_BASIC_SQL),
    "adsl_minimal": (adsl.adsl_minimal_job, adsl.ADSL_MINIMAL_SQL),
    "study_export": (export.study_export_job, export.STUDY_EXPORT_SQL),
    "csv_sink": (export.csv_sink_job, export.CSV_SINK_SQL),
    "ae_listing": (adverse.ae_listing_job, adverse.AE_LISTING_SQL),
    "ae_severity": (adverse.ae_severity_job, adverse.AE_SEVERITY_SQL),
    "ae_severity_frequency": (adverse.ae_severity_frequency_job, adverse.AE_SEVERITY_FREQUENCY_SQL),
    "ae_severity_subjects": (adverse.ae_severity_subjects_job, adverse.AE_SEVERITY_SUBJECTS_SQL),
    "ae_severity_stream": (ae_severity.ae_severity_stream_job, ae_severity.AE_SEVERITY_STREAM_SQL),
    "top_ae_by_arm": (adverse.top_ae_by_arm_job, adverse.TOP_AE_BY_ARM_SQL),
    "top_ae_by_arm_subjects": (adverse.top_ae_by_arm_subjects_job, adverse.TOP_AE_BY_ARM_SUBJECTS_SQL),
    "top_ae_rows": (adverse.top_ae_rows_job, adverse.TOP_AE_ROWS_SQL),
    "top_k_values": (adverse.top_k_values_job, adverse.TOP_K_VALUES_SQL),
    "two_way_counts": (adverse.two_way_counts_job, adverse.TWO_WAY_COUNTS_SQL),
    "count_distinct": (adverse.count_distinct_job, adverse.COUNT_DISTINCT_SQL),
    "head": (adverse.head_job, adverse.HEAD_SQL),
    "ae_treatment_emergent": (adverse.ae_treatment_emergent_job, adverse.AE_TREATMENT_EMERGENT_SQL),
    "ae_max_severity": (adverse.ae_max_severity_job, adverse.AE_MAX_SEVERITY_SQL),
    "exposure_duration": (adsl.exposure_duration_job, adsl.EXPOSURE_DURATION_SQL),
    "ae_summary_by_arm": (adverse.ae_summary_by_arm_job, adverse.AE_SUMMARY_BY_ARM_SQL),
    "describe": (profiles.describe_job, profiles.DESCRIBE_SQL),
    "describe_dates": (profiles.describe_dates_job, profiles.DESCRIBE_DATES_SQL),
    "histogram": (profiles.histogram_job, profiles.HISTOGRAM_SQL),
    "value_counts": (profiles.value_counts_job, profiles.VALUE_COUNTS_SQL),
    "distinct_values": (profiles.distinct_values_job, profiles.DISTINCT_VALUES_SQL),
    "unique_key_check": (profiles.unique_key_check_job, profiles.UNIQUE_KEY_CHECK_SQL),
    "latest_per_key": (profiles.latest_per_key_job, profiles.LATEST_PER_KEY_SQL),
    "group_min_max": (profiles.group_min_max_job, profiles.GROUP_MIN_MAX_SQL),
    "parse_iso_date": (profiles.parse_iso_date_job, profiles.PARSE_ISO_DATE_SQL),
    "pivot_first": (qualifiers.pivot_first_job, qualifiers.PIVOT_FIRST_SQL),
    "supp_merge_subject": (qualifiers.supp_merge_subject_job, qualifiers.SUPP_MERGE_SUBJECT_SQL),
    "supp_merge_record": (qualifiers.supp_merge_record_job, qualifiers.SUPP_MERGE_RECORD_SQL),
    "supp_merge": (qualifiers.supp_merge_job, qualifiers.SUPP_MERGE_SQL),
    "cast_like": (qualifiers.cast_like_job, qualifiers.CAST_LIKE_SQL),
    "missing_predicates": (qualifiers.missing_predicates_job, qualifiers.MISSING_PREDICATES_SQL),
    "rename_and_fill": (qualifiers.rename_and_fill_job, qualifiers.RENAME_AND_FILL_SQL),
}

ORDERED = {"ae_severity_frequency"}
# Queries that must stop when a subject repeats in dm, as it does in the odd copy.
KEY_CHECKED = {"adae", "adsl", "adsl_basic", "adsl_summary", "adsl_to_transport", "study_export", "time_to_first_ae"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    if name in KEY_CHECKED and folder.endswith("odd"):
        with pytest.raises(DuplicateKeyError):
            job(spark, folder)
        return
    compare(job(spark, folder), con, sql, ordered=name in ORDERED)
