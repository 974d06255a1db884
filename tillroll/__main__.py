"""Run one job from the command line.

    python -m tillroll JOB DATA_DIR [--out FOLDER] [--show N] [--master local[8]]

``DATA_DIR`` holds the input tables as ``<table>.parquet``.  With ``--out`` the
result is written there as Parquet (replacing the folder); otherwise the first
``--show`` rows are printed.  ``python -m tillroll --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run a merchant analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR")
    from pyspark.sql import SparkSession

    from tillroll.session import RECOMMENDED_CONF, local_session

    if args.master:
        cores = args.master[len("local["):-1] if args.master.startswith("local[") else "8"
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    else:
        builder = SparkSession.builder.appName(f"tillroll-{args.job}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    df = registry[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
