"""The command-line runner lists jobs and runs one over a tables folder."""

from __future__ import annotations

from compare import data_dir
from tessera.__main__ import jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "log_status_class_counts" in listed and "weather_ingest_stream" in listed
    assert sorted(listed) == sorted(jobs())


def test_runs_a_job_and_writes_it(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "counts")
    main(["battles_top_attackers", data_dir("sf0.001"), "--rows", "3", "--out", out])
    assert "attacker_king" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == 10
