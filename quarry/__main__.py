"""Run one named job and write its result as Parquet.

    python -m quarry <job> <tables_folder> <output_folder> [--master local[8]]
    python -m quarry --list

``<job>`` is a job name such as ``relevance_rank`` or ``replay_search_log``
(the functions ``<job>_job`` of :mod:`quarry.jobs`).
"""

from __future__ import annotations

import argparse
import sys

from quarry import jobs


def job_names() -> list[str]:
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run a quarry job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession
    from quarry.session import local_session
    if args.master and args.master.startswith("local"):
        cores = args.master[6:-1] if args.master != "local" else "1"
        spark = local_session(8 if cores in ("*", "") else int(cores))
    else:
        spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    getattr(jobs, f"{args.job}_job")(spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
