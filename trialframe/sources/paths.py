"""Where jobs write their outputs.

Jobs write to a shared folder that every executor can reach: the session
setting ``trialframe.output.dir`` if given, else the folder the cluster names
in ``spark.checkpoint.dir``.  A local session without either gets a scratch
folder of its own; on a cluster that is an error, since executors would each
write to their own disk.  Each run writes under a new sub-folder of its
own, so runs never touch each other's files.

Folders are moved and removed through Hadoop's file systems, so every store that
Spark writes to works.  Only folders made in the same run are ever removed.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "trialframe.output.dir"


def _is_local(spark: SparkSession) -> bool:
    """Whether driver and executors are one process, which shares every folder."""
    master = spark.conf.get("spark.master", "") or ""
    return master == "local" or master.startswith("local[")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except (AttributeError, PySparkNotImplementedError):
            # Spark Connect sessions have no SparkContext.
            root = None
    if not root and _is_local(spark):
        root = tempfile.mkdtemp(prefix="trialframe-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            f"no output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job``; nothing exists there yet."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/trialframe-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and ``path`` as it names it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for tables that are needed only inside the ``with`` block; it is removed at the end."""
    path = new_run_dir(spark, job)
    try:
        yield path
    finally:
        store, place = hadoop_path(spark, path)
        store.delete(place, True)


def publish(spark: SparkSession, target: str, write: Callable[[str], None]) -> str | None:
    """Replace the folder ``target`` by what ``write`` puts into a new folder.

    ``write`` gets the path of a folder beside ``target`` that does not exist yet.
    Only when it has returned are the folders swapped, so a failed run leaves earlier
    output whole.  Earlier output is kept under the returned name,
    ``<target>.replaced-<time>-<id>``; nothing is returned if there was none.
    """
    target = target.rstrip("/")
    mark = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    staged = f"{target}.staged-{mark}"
    store, place = hadoop_path(spark, target)
    _, new = hadoop_path(spark, staged)
    try:
        write(staged)
    except BaseException:
        store.delete(new, True)
        raise
    kept = None
    if store.exists(place):
        kept = f"{target}.replaced-{mark}"
        _move(store, place, hadoop_path(spark, kept)[1])
    _move(store, new, place)
    return kept


def _move(store, old, new) -> None:
    if not store.rename(old, new):
        raise OSError(f"cannot rename {old.toString()} to {new.toString()}")
