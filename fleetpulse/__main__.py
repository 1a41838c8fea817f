"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files fleetpulse.zip -m fleetpulse recovery_hotspots /data/transit /data/out/hotspots
    python -m fleetpulse --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from fleetpulse.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"fleetpulse-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
