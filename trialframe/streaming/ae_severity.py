"""Adverse-event severity counts kept current as event files arrive.

Events are read as a file stream; each event is matched to a snapshot of
DM's per-subject row counts (so an event counts once per DM row of its
subject) and summed per ``AESEV`` in the streaming state store.  There is no
watermark: an event extracted months late still counts.

Progress and state live in the checkpoint folder, so a stopped query resumes
from its last committed batch and no event is counted twice or lost.  The state
store is also where the counts are read: it holds one row per severity as of the
last committed batch, and Spark clears older versions away.  So the query writes
no output of its own that would grow with every batch.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialframe.sources.paths import new_run_dir
from trialframe.sources.study import StudyFolder

KEY = "USUBJID"


def subject_counts(dm: DataFrame) -> DataFrame:
    """DM rows per subject, the weight of each event in the listing."""
    return dm.groupBy(KEY).agg(F.count(F.lit(1)).alias("_k"))


def _append_complete(df: DataFrame, path: str) -> None:
    """Append ``df`` as one attempt that says how many rows it has."""
    df = df.persist()
    try:
        tags = {"_attempt": F.lit(uuid.uuid4().hex), "_rows": F.lit(df.count())}
        df.withColumns(tags).write.mode("append").parquet(path)
    finally:
        df.unpersist()


def _complete(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of an attempt that was written to its end, or ``None``."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as err:
        # Missing, or left without a single finished file by a crash.
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    attempts = rows.groupBy("_attempt").agg(F.count(F.lit(1)).alias("n"), F.max("_rows").alias("_rows"))
    best = attempts.where("n = _rows").orderBy("_attempt").first()
    return None if best is None else rows.where(F.col("_attempt") == best["_attempt"]).drop("_attempt", "_rows")


def subject_snapshot(dm: DataFrame, path: str) -> DataFrame:
    """Counts of the subjects that repeat in DM, written to ``path`` on first use and read back after.

    An event of any other subject counts once, so the table is tiny for a sound DM.
    It always holds one row without a subject, which marks it as written.  The stream
    joins every micro-batch to this compact table instead of re-aggregating DM, and a
    restarted query keeps counting against the same snapshot.
    """
    spark = dm.sparkSession
    found = _complete(spark, path)
    if found is None:
        marker = spark.range(1).select(F.lit(None).cast(dm.schema[KEY].dataType).alias(KEY), F.lit(1).cast("long").alias("_k"))
        repeated = subject_counts(dm).where(F.col(KEY).isNotNull() & (F.col("_k") > 1))
        _append_complete(repeated.unionByName(marker), path)
        found = _complete(spark, path)
    return found


def severity_stream(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Streaming ``AESEV, count``: listing rows per non-null severity.

    ``subjects`` holds ``USUBJID, _k``, DM's rows per subject.
    """
    joined = events.select(KEY, "AESEV").join(subjects, on=KEY, how="left")
    return (
        joined.where(F.col("AESEV").isNotNull())
        .groupBy("AESEV")
        .agg(F.sum(F.coalesce(F.col("_k"), F.lit(1))).cast("long").alias("count"))
    )


def start_severity_counts(
    spark: SparkSession,
    events_path: str,
    dm: DataFrame,
    checkpoint: str,
    subjects: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting query over the event files at ``events_path``.

    ``checkpoint`` is the folder of the query's progress and counts; read them with
    :func:`current_counts`.  DM's per-subject counts are kept in the folder ``subjects``,
    written the first time.
    """
    batch = spark.read.parquet(events_path)
    reader = spark.readStream.schema(batch.schema)
    inputs = batch.inputFiles()
    if len(inputs) == 1 and inputs[0].rstrip("/").endswith("/" + posixpath.basename(events_path.rstrip("/"))):
        # A single-file table: stream its folder, restricted to that file name.
        folder, name = posixpath.split(events_path.rstrip("/"))
        events = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        events = reader.parquet(events_path)
    writer = (
        severity_stream(events, subject_snapshot(dm, subjects))
        .writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``AESEV, count`` as of the query's last committed batch, which may still be running.

    Spark keeps the state of the last 100 batches by default; collect or write the result
    before a running query has moved on that far.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except SparkRuntimeException as err:
        if err.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], "AESEV string, count long")
    return state.select("key.AESEV", F.col("value.sum").alias("count"))


def ae_severity_stream_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Run the counting query over AE until it has caught up, then return the counts.

    ``run_dir`` holds the checkpoint, with the counts, and the subjects' snapshot.  Give the folder of an earlier run
    to go on from where it stopped; by default the run starts afresh.
    """
    study = StudyFolder(spark, folder)
    run = run_dir or new_run_dir(spark, "ae_severity_stream")
    events_path = study.path("ae")
    query = start_severity_counts(spark, events_path, study.table("dm"), f"{run}/checkpoint", f"{run}/subjects")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_counts(spark, f"{run}/checkpoint")


# --- reference SQL (DuckDB): once every event has arrived -------------------

AE_SEVERITY_STREAM_SQL = (
    "SELECT ae.AESEV, count(*) AS count FROM ae LEFT JOIN dm ON ae.USUBJID = dm.USUBJID "
    "WHERE ae.AESEV IS NOT NULL GROUP BY ae.AESEV"
)
