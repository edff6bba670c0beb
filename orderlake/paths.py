"""Small helpers for storage paths, through the Hadoop file system the session uses.

Going through Hadoop keeps local folders, HDFS and object stores behind one interface.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def has_entries(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and is a non-empty folder or a file."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    if not fs.getFileStatus(hpath).isDirectory():
        return True
    return len(fs.listStatus(hpath)) > 0


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on whatever file system holds it."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made, with all it holds."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
