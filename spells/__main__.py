"""Run one job from the command line and write its result.

    spark-submit --py-files spells.zip spells/__main__.py heat_waves /data/weather /data/out/heat_waves
    spark-submit --py-files spells.zip spells/__main__.py heat_waves '/data/files/*.txt' /data/out/heat_waves
    python -m spells --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from spells.plans import arrays, climate, daily, feed, listings, observations, profiles, reports, stations, streams

MODULES = [observations, daily, profiles, feed, listings, arrays, reports, streams, stations, climate]


def jobs() -> dict:
    """Every public job ``name(spark, data_dir, ...)`` of the plan modules."""
    found = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job, or list the jobs."""
    parser = argparse.ArgumentParser(prog="spells", description="Run a spells job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet, or observation files (*.txt)")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--state", help="folder in which a stream or monthly job keeps its progress, to go on from it")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.data_dir or not args.out:
        parser.error("give a job from --list, the input folder and the output path")
    if args.state and "state" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")
    options = {"state": args.state} if args.state else {}
    spark = SparkSession.builder.appName(f"spells-{args.job}").getOrCreate()
    registry[args.job](spark, args.data_dir, **options).write.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
