"""Command line: ``python -m tarmac`` runs the report or any single job.

    python -m tarmac report --tables DIR --out DIR [--master URL]
    python -m tarmac run NAME --tables DIR [--out DIR] [--show N]
    python -m tarmac list

``--tables`` is a folder holding the tables as Parquet (``flights.parquet``,
``carriers.parquet``, ``airports.parquet``, ``ontime_csv.parquet``,
``flight_updates.parquet``).  Jobs that keep state or write tables use the
session's ``spark.checkpoint.dir``; pass ``--work DIR`` to set it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarmac import jobs
from tarmac.session import build_session
from tarmac.sources.tables import read_table, table_path


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac")
    parser.add_argument("--master", default=None)
    parser.add_argument("--work", default=None, help="shared folder for checkpoints and written tables")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    run = sub.add_parser("run")
    run.add_argument("name", choices=job_names())
    run.add_argument("--tables", required=True)
    run.add_argument("--out", default=None, help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    extra = {"spark.checkpoint.dir": args.work} if args.work else None
    spark = build_session(args.master, extra=extra)
    if args.command == "report":
        from tarmac.report import traffic_report

        lines = read_table(spark, args.tables, "ontime_csv")
        traffic_report(
            spark, lines, table_path(args.tables, "carriers"), table_path(args.tables, "airports"), args.out
        ).show(truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
