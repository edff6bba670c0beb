"""Spark session settings and the shared work folder.

Every job in this library expects the session time zone to be UTC (timestamps in the
sources carry no zone) and adaptive query execution to be on, so that shuffle partition
counts are coalesced at run time and skewed join partitions on the preserved side of a
left join are split.
"""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from orderlake import paths

#: Settings every job relies on. ``apply_settings`` sets them on an existing session.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: Settings for large clusters. The initial shuffle partition count is deliberately high
#: (adaptive execution coalesces it per stage to about ``advisoryPartitionSizeInBytes``);
#: scans are split into 256 MiB pieces; a join partition five times the median and over
#: 256 MiB is split as skewed.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(
    master: str | None = None,
    app_name: str = "orderlake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need.

    On a cluster leave ``master`` unset so that the launcher decides, and pass
    ``cluster=True`` for ``CLUSTER_SETTINGS``. The web UI is off: these are batch jobs
    and need no server of their own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**(CLUSTER_SETTINGS if cluster else {}), **REQUIRED_SETTINGS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the session settings the jobs rely on (UTC, adaptive execution)."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def with_settings(job):
    """Decorate a ``(spark, ...)`` job so that it pins ``REQUIRED_SETTINGS`` first.

    Timestamp parsing reads the session time zone when the plan is built, so a job run
    from a session configured elsewhere still parses in UTC.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        apply_settings(spark)
        return job(spark, *args, **kwargs)

    return run


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


#: Folders made by ``shared_dir`` for local sessions, by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def _plain_local(path: str) -> str:
    """``file:/x`` or ``file:///x`` as ``/x``; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a local
    session where neither is set, a fresh folder is made and registered as the checkpoint
    folder; on a cluster an unset value is an error, because a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return (_plain_local(configured) if _is_local(spark) else configured).rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[app]
    current = sc.getCheckpointDir()
    if current:
        return (_plain_local(current) if _is_local(spark) else current).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="orderlake-")
    sc.setCheckpointDir(folder)
    _LOCAL_FOLDERS[app] = folder
    return folder


#: For each thread the run folders made inside its open ``temporary_run_dirs`` blocks.
_open_blocks = threading.local()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    paths.make_dirs(spark, path)
    for made in getattr(_open_blocks, "made", []):
        made.append(path)
    return path


@contextmanager
def temporary_run_dirs(spark: SparkSession) -> Iterator[None]:
    """Remove the run folders that this thread makes inside the block when it ends.

    For jobs whose result is written somewhere else by then. A DataFrame that was built inside
    can't be read afterwards if it comes from such a folder.
    """
    made: list[str] = []
    _open_blocks.made = [*getattr(_open_blocks, "made", []), made]
    try:
        yield
    finally:
        _open_blocks.made = _open_blocks.made[:-1]
        for path in made:
            paths.remove(spark, path)
