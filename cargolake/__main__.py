"""Run one named job from the command line.

    python -m cargolake JOB FEED_FOLDER [--out PATH] [--format parquet|csv] [--show N] [--from-csv]

``FEED_FOLDER`` holds the feed tables as Parquet (``order_list.parquet`` and
so on) or, with ``--from-csv``, a folder of headed CSV files for each of the six feeds
(``order_list`` and so on).  The job's result is written to ``--out`` when given (executors
write it; nothing large reaches the Spark driver), otherwise its first rows
are shown.  ``python -m cargolake --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cargolake import runs
from cargolake.session import build_session
from cargolake.sources.csv_feeds import typed_tables


def job_names() -> list[str]:
    """Public functions of ``cargolake.runs`` that take (spark, folder)."""
    names = []
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cargolake", description="Run a named cargolake job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the feed tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--from-csv", action="store_true", help="the folder holds raw CSV feeds, not Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name from --list and a feed folder")
    spark = build_session(app_name=f"cargolake-{args.job}", master=args.master)
    folder = typed_tables(spark, args.folder) if args.from_csv else args.folder
    result = getattr(runs, args.job)(spark, folder)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
