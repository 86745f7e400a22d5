"""Run one job over a folder of tables from the command line.

    python -m ratingscope JOB TABLES [--out PATH] [--show N] [--master URL]
    python -m ratingscope --list

The result is written as Parquet to ``--out`` (replacing it), or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratingscope.plans import jobs

# Helpers in the jobs module that are inputs of other jobs, not jobs of their own.
_HELPERS = {"clean", "catalog", "selectable", "split", "train_side", "test_side",
            "new_user_rows", "read_table", "scratch_path", "store_ratings", "read_rating_table"}


def available_jobs() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn):
            continue
        if fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables"] and len(params) == 2:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratingscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder of the service's Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master; spark-submit's by default")
    parser.add_argument("--shuffle-partitions", type=int)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in found or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")

    from ratingscope.session import build_session
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = found[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
