"""Run one job from the command line.

    python -m stellate <job> <folder of source tables> [--show N] [--write PATH]

Without --write the first N result rows are printed; with it the result is
written as a Parquet table to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stellate import jobs
from stellate.session import build_session

# Helpers of the jobs module that are not jobs themselves.
_NOT_JOBS = {"incident_reports", "report_exports", "view_selections", "star", "kept_incidents"}


def job_names() -> list[str]:
    """Every public job of ``stellate.jobs``."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _NOT_JOBS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stellate", description="Run one incident analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding incident_reports.parquet and the other source tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", help="write the result as Parquet to this new path instead of printing")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.root)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
