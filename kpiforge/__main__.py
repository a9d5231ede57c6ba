"""Run one job from the command line.

    python -m kpiforge JOB TABLES [--out FOLDER] [--show N]

JOB is a job name from ``kpiforge.plans`` (for example ``kpi_by_month``),
TABLES the folder holding one Parquet table per name. With ``--out`` the
result is written as Parquet to a new folder FOLDER (which must not exist);
otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse

from kpiforge.plans import audits, core, insights, reports, requests
from kpiforge.session import build_session

JOB_MODULES = [core, reports, audits, insights, requests]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="kpiforge", description="Run one kpiforge job.")
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
