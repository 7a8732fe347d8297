"""The command line runs a job and a dry-run sync (nothing is sent)."""

from __future__ import annotations

import os

from fitrelay.__main__ import main


def test_job_writes_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "latest")
    assert main(["job", "latest_valid_exam", "--source", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select(
        "patient_id").distinct().count() > 0


def test_dry_run_sync_prints_summary(sf_small, scratch, capsys):
    store = os.path.join(scratch, "store")
    code = main(["sync", "--source", sf_small, "--store", store, "--endpoint",
                 "https://receiver.invalid", "--dry-run", "--execution-id", "cli-1"])
    assert code == 0
    out = capsys.readouterr().out
    assert '"status": "dry_run"' in out and '"execution_id": "cli-1"' in out
    assert os.path.isdir(os.path.join(store, "exports"))
    assert not os.path.isdir(os.path.join(store, "snapshots"))
