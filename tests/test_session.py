"""Session defaults and per-run work folders."""

import os

from pulsegrid.session import checkpoint_root, local_path, work_dir


def test_work_dirs_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
    assert os.path.isdir(local_path(a))


def test_session_runs_in_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
