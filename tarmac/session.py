"""Session settings and the shared work folder.

The library never creates a session for analytics; callers own it.  The
settings below are what the command-line entry point and the tests apply, and
what a cluster deployment should start from.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the analytics are designed around: adaptive execution re-plans
# joins and coalesces shuffle partitions at run time, and splits skewed join
# partitions (one origin airport can hold a large share of all flights).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Messages of a busy aircraft are merged to sessions inside each task first.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tarmac",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; used by the command line."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the session's ``spark.checkpoint.dir``; ``DataFrame.checkpoint``
    writes there too.  Only a local session with no such setting gets a fresh
    private folder of its own, because a machine-local folder is not visible
    to the executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote session: only the setting itself can name the folder
    if sc is None:
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        return root.rstrip("/")
    root = root or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running "
                "jobs that checkpoint or write tables"
            )
        root = tempfile.mkdtemp(prefix="tarmac-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`work_root` built from ``parts``."""
    return "/".join([work_root(spark), *parts])


def source_token(path: str) -> str:
    """A short stable token naming an input path, to key per-input state."""
    import hashlib

    place = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode()).hexdigest()[:12]
