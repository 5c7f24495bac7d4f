"""Command line: ``python -m sparkbasket list``,
``python -m sparkbasket run JOB --data DIR [--out PATH] [--show N] [--master URL]`` or
``python -m sparkbasket explain JOB --data DIR [--master URL]``."""

from __future__ import annotations

import argparse

from .jobs import catalogue
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list the jobs or run one."""
    parser = argparse.ArgumentParser(prog="sparkbasket")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding one {table}.parquet per table")
    run.add_argument("--out", help="write the result here as parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    explain = sub.add_parser("explain", help="print a job's physical plan")
    explain.add_argument("job")
    explain.add_argument("--data", required=True, help="folder holding one {table}.parquet per table")
    explain.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master) if args.master else build_session()
    result = jobs[args.job](spark, args.data)
    if args.command == "explain":
        result.explain("formatted")
        return
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
