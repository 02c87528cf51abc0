"""Command line: run the full refresh or show any job's result.

    python -m rxmart refresh /data/extracts --namespace rxmart
    python -m rxmart show g_top_10_districts_by_sales /data/extracts --rows 10
    python -m rxmart list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rxmart import jobs
from rxmart.session import build_session


def job_names() -> list[str]:
    """Every job taking (spark, data_dir, ...)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="store all twenty tables and print their row counts")
    r.add_argument("data_dir")
    r.add_argument("--namespace", default=jobs.DEFAULT_NAMESPACE)
    s = sub.add_parser("show", help="print the first rows of a job's result")
    s.add_argument("job", choices=job_names())
    s.add_argument("data_dir")
    s.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    spark = build_session()
    if args.command == "refresh":
        jobs.refresh_all(spark, args.data_dir, namespace=args.namespace).orderBy("layer", "table_name").show(
            30, truncate=False)
    else:
        getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
