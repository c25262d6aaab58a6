"""Session settings and the shared working folder.

Jobs that must write (streaming sinks, checkpoints, landed tables, cut
lineage) write below the folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local session
without it gets a fresh private folder.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall time for all date and window logic,
# adaptive execution for runtime re-planning of joins and partition counts.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[8]", app_name: str = "spokeline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the settings on an existing session (runtime-modifiable ones)."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for a while, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def in_utc(job):
    """Make a job, a function of the session first, read dates and windows in UTC; the caller's zone is restored after it.

    Spark binds the zone to an expression when a DataFrame is made, so the result stays in UTC when it runs later.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with session_setting(spark, "spark.sql.session.timeZone", "UTC"):
            return job(spark, *args, **kwargs)
    return run


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets one new private folder for its lifetime; a cluster session
    without it is an error, since a machine-local folder would not survive
    the loss of an executor. The context's checkpoint folder (used by
    ``DataFrame.checkpoint``) is set below it when missing.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="spokeline-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the working root for one run of a job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
