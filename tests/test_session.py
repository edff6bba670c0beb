"""Session settings and the shared folder for outputs."""

import os

from orderlake import paths
from orderlake.session import REQUIRED_SETTINGS, _plain_local, apply_settings, new_run_dir, shared_dir, temporary_run_dirs, with_settings


def test_plain_local_paths():
    assert _plain_local("file:/tmp/x") == "/tmp/x"
    assert _plain_local("file:///tmp/x") == "/tmp/x"
    assert _plain_local("hdfs://nn/x") == "hdfs://nn/x"


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a) and os.path.isdir(b)


def test_settings_are_pinned_before_a_job(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")

    @with_settings
    def job(session):
        return session.conf.get("spark.sql.session.timeZone")

    assert job(spark) == "UTC"
    apply_settings(spark)
    assert all(spark.conf.get(k) == v for k, v in REQUIRED_SETTINGS.items())


def test_temporary_run_dirs_are_removed_and_others_stay(spark):
    outside = new_run_dir(spark, "stays")
    with temporary_run_dirs(spark):
        inside = new_run_dir(spark, "goes")
        spark.range(3).write.parquet(f"{inside}/rows")
        assert paths.has_entries(spark, inside)
    assert not paths.exists(spark, inside) and paths.exists(spark, outside)
