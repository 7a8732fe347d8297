"""Command line: run a job or a sync cycle.

Examples::

    python -m fitrelay job fitness_report --source /data/extract --output /data/out/report
    python -m fitrelay sync --source /data/extract --store /data/sync --company 189 \\
        --endpoint https://receiver.example/employees --dry-run

Receiver credentials are read from the environment variables named by
``--user-env`` and ``--password-env`` so they never appear in a process list.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os
import sys

from fitrelay import jobs
from fitrelay.operators.delivery import basic_auth_header, http_transport
from fitrelay.plans.sync import SyncConfig, run_sync
from fitrelay.session import build_session


def _job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fitrelay")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--source", required=True, help="folder of <table>.parquet extracts")
    job.add_argument("--output", required=True, help="folder to write the result to")
    job.add_argument("--master", default=None)

    sync = sub.add_parser("sync", help="run one sync cycle of the fitness report")
    sync.add_argument("--source", required=True)
    sync.add_argument("--store", required=True, help="snapshot/history/export folder")
    sync.add_argument("--company", type=int, default=189)
    sync.add_argument("--endpoint", required=True)
    sync.add_argument("--execution-id", default=None)
    sync.add_argument("--max-rows", type=int, default=0, help="0 for no cap")
    sync.add_argument("--dry-run", action="store_true")
    sync.add_argument("--compare-version", default=None)
    sync.add_argument("--user-env", default="RECEIVER_USER")
    sync.add_argument("--password-env", default="RECEIVER_PASSWORD")
    sync.add_argument("--master", default=None)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "job":
        df = getattr(jobs, f"{args.name}_job")(spark, args.source)
        df.write.mode("errorifexists").parquet(args.output)
        return 0

    report = jobs.fitness_report_job(spark, args.source, args.company)
    auth = None
    if not args.dry_run:
        auth = basic_auth_header(os.environ[args.user_env], os.environ[args.password_env])
    config = SyncConfig(
        store_root=args.store, sync_key=f"company:{args.company}", endpoint=args.endpoint,
        transport=None if args.dry_run else http_transport(), authorization=auth,
        max_rows=args.max_rows or None, dry_run=args.dry_run,
        compare_version=args.compare_version)
    execution_id = args.execution_id or dt.datetime.now(dt.timezone.utc).strftime(
        "run-%Y%m%dT%H%M%SZ")
    result = run_sync(spark, report, config, execution_id)
    print(json.dumps({k: v for k, v in vars(result).items() if k != "preview"}, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
