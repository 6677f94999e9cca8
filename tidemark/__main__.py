"""Run one job from the command line.

    python -m tidemark JOB SOURCE_FOLDER [--show N] [--write PATH]
    python -m tidemark --list

Under spark-submit the cluster's session settings apply; otherwise a local session
is started. ``--write`` stores the job's result as Parquet; ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import analytics, extract, history, linkage, metadata, profiling, quality, streams, sync, upkeep

MODULES = [metadata, extract, sync, history, quality, analytics, linkage, upkeep, profiling, streams]


def jobs() -> dict:
    """Public functions of the job modules that take (spark, source_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "source_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.source_folder:
        parser.error(f"unknown job or missing source folder: {args.job}")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source_folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
