"""Run one job from the command line.

    python -m pillbox list
    python -m pillbox <job> <folder of tables> [--out <folder>] [--show <rows>] [--master local[8]]

Without --out the first rows are shown; with it the whole result is written
as Parquet.  Jobs are the `<name>_job` functions of the plan and streaming
modules.
"""

from __future__ import annotations

import argparse
import sys

from .plans import analytics, audits, changes, lists, products, reports, sql, till, views
from .streaming import monitor, posting, revenue

MODULES = [views, reports, analytics, products, audits, lists, till, changes, sql, monitor, posting, revenue]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pillbox")
    parser.add_argument("job", help="a job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for every table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    from .session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
