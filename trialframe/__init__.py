"""trialframe: clinical-trial data processing on Apache Spark.

The package loads CDISC SDTM domains (from Parquet tables or SAS version 5
transport files), merges their supplemental qualifiers, derives the ADaM
subject-level table (ADSL), summarizes adverse events, and profiles, checks
and exports the results.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own relational operators, so the work is planned
by Catalyst and runs distributed on any cluster.

Sub-packages:

* ``trialframe.functions`` -- column expressions (dates, code lists, bins,
  flags, casts, blank tests).
* ``trialframe.operators`` -- table operators (joins with suffixes, pivots,
  latest-per-key, top-k, profiles and checks, qualifier merging).
* ``trialframe.sources`` -- study folders, transport-file decoding, CSV output.
* ``trialframe.plans`` -- the clinical derivations and their runnable jobs.
* ``trialframe.streaming`` -- incremental adverse-event counts.
"""

__version__ = "0.1.0"
