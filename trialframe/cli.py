"""Run a study job from the command line.

    python -m trialframe adsl s3a://bucket/study-123 --out s3a://bucket/study-123/results

The job reads the study tables from the folder, and its result is written as
Parquet to ``--out/<job>``.  Jobs that write their own outputs (ADSL, CSV
exports, transfer loads) place them under ``trialframe.output.dir``, which
defaults to ``--out`` here.
"""

from __future__ import annotations

import argparse

from trialframe.plans import (
    adae,
    adsl,
    adverse,
    checks,
    export,
    integrity,
    profiles,
    qualifiers,
    summary,
    survival,
    transfer,
)
from trialframe.session import build_session
from trialframe.sources.paths import OUTPUT_DIR_CONF
from trialframe.streaming import ae_severity

JOBS = {
    "adae": adae.adae_job,
    "adsl": adsl.adsl_job,
    "adsl_basic": adsl.adsl_basic_job,
    "adsl_minimal": adsl.adsl_minimal_job,
    "treatment_dates": adsl.treatment_dates_job,
    "end_of_study": adsl.end_of_study_job,
    "end_of_treatment": adsl.end_of_treatment_job,
    "population_flags": adsl.population_flags_job,
    "exposure_duration": adsl.exposure_duration_job,
    "load_domains": qualifiers.load_domains_job,
    "supp_merge": qualifiers.supp_merge_job,
    "supp_merge_record": qualifiers.supp_merge_record_job,
    "missing_predicates": qualifiers.missing_predicates_job,
    "ae_listing": adverse.ae_listing_job,
    "ae_severity": adverse.ae_severity_job,
    "ae_severity_subjects": adverse.ae_severity_subjects_job,
    "ae_severity_stream": ae_severity.ae_severity_stream_job,
    "top_ae_by_arm": adverse.top_ae_by_arm_job,
    "two_way_counts": adverse.two_way_counts_job,
    "ae_treatment_emergent": adverse.ae_treatment_emergent_job,
    "ae_max_severity": adverse.ae_max_severity_job,
    "ae_summary_by_arm": adverse.ae_summary_by_arm_job,
    "table_checks": checks.table_checks_job,
    "table_shape": profiles.table_shape_job,
    "column_profile": profiles.column_profile_job,
    "describe": profiles.describe_job,
    "histogram": profiles.histogram_job,
    "unique_key_check": profiles.unique_key_check_job,
    "study_export": export.study_export_job,
    "xpt_scan": transfer.xpt_scan_job,
    "xpt_transfer_load": transfer.xpt_transfer_load_job,
    "xpt_load_domains": transfer.xpt_load_domains_job,
    "adsl_from_transfer": transfer.adsl_from_transfer_job,
    "adsl_summary": summary.adsl_summary_job,
    "adsl_to_transport": export.adsl_to_transport_job,
    "study_integrity": integrity.study_integrity_job,
    "time_to_first_ae": survival.time_to_first_ae_job,
    "ae_by_arm_from_transfer": transfer.ae_by_arm_from_transfer_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trialframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("study", help="folder holding the study tables")
    parser.add_argument("--out", required=True, help="shared folder for results")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"trialframe-{args.job}", args.master)
    if not spark.conf.get(OUTPUT_DIR_CONF, None):
        spark.conf.set(OUTPUT_DIR_CONF, args.out)
    result = JOBS[args.job](spark, args.study)
    path = f"{args.out.rstrip('/')}/{args.job}"
    result.write.mode("errorifexists").parquet(path)
    if args.job == "unique_key_check" and not spark.read.parquet(path).isEmpty():
        parser.exit(1, f"subjects repeat in demographics; they are listed in {path}\n")


if __name__ == "__main__":
    main()
