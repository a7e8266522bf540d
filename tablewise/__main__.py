"""Command line: list the jobs, or run one over a folder of tables.

    python -m tablewise jobs
    python -m tablewise run market_annual_revenue /data/tables --out /data/answers/revenue
    python -m tablewise run market_customer_purchases /data/tables --param customer="Ann Example"
    python -m tablewise load-csv /data/csv /data/tables --table buyers=customers --table place

It uses ``SparkSession.builder.getOrCreate()``, so cluster settings come from the
environment (``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS`` or the launcher).
Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tablewise.jobs import JOBS
from tablewise.sources.csv import load_csv_tables
from tablewise.sources.schemas import FILM_SCHEMAS, SCHEMAS


def _param(text: str):
    key, _, value = text.partition("=")
    if not key or not _:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    for cast in (int, float):
        try:
            return key, cast(value)
        except ValueError:
            pass
    return key, value


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding <table>.parquet for each table the job reads")
    run.add_argument("--out", help="write the result as parquet to this path")
    run.add_argument("--param", action="append", type=_param, default=[], help="job parameter name=value")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    load = sub.add_parser("load-csv", help="convert CSV exports into the parquet tables jobs read")
    load.add_argument("csv_root")
    load.add_argument("out_root")
    load.add_argument("--table", action="append", required=True,
                      help="table name, or name=file stem when the CSV file is named differently")
    load.add_argument("--ragged", action="append", default=[],
                      help="table whose last column holds unquoted commas")
    load.add_argument("--film", action="store_true", help="the tables are film rental tables")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0]}" if doc else name)
        return 0

    if args.command == "load-csv":
        spark = SparkSession.builder.appName("tablewise load-csv").getOrCreate()
        tables = dict(t.split("=", 1) if "=" in t else (t, t) for t in args.table)
        schemas = FILM_SCHEMAS if args.film else SCHEMAS
        for name, path in load_csv_tables(spark, args.csv_root, args.out_root, tables, schemas,
                                          ragged=set(args.ragged)).items():
            print(f"{name}\t{path}")
        return 0

    spark = SparkSession.builder.appName(f"tablewise {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.root, **dict(args.param))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
