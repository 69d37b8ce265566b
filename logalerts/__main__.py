"""Command line: run a report or batch job over a data folder.

    python -m logalerts list
    python -m logalerts run alert_summary /data/tables --show 50
    spark-submit -m logalerts run rules_by_frequency /data/tables --out /reports/rules
"""

from __future__ import annotations

import argparse
import inspect

from logalerts.plans import reports, table_jobs
from logalerts.session import build_session


def available() -> dict:
    """Every public function of (spark, data_dir) in the report and table-job modules."""
    found = {}
    for module in (reports, table_jobs):
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(func).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = func
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logalerts", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    jobs = available()
    if args.command == "list":
        for name, func in sorted(jobs.items()):
            doc = (inspect.getdoc(func) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.name not in jobs:
        parser.error(f"unknown report {args.name!r}; see 'python -m logalerts list'")
    spark = build_session(f"logalerts-{args.name}", master=args.master)
    result = jobs[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
