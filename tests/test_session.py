"""Session helpers: where jobs write."""

from __future__ import annotations

from tessera.session import run_dir, work_dir


def test_runs_write_below_the_checkpoint_folder(spark):
    base = work_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(base.rstrip("/") + "/job-")
