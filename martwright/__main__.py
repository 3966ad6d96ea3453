"""Run one job from the command line and write its result as Parquet (or show it).

    python -m martwright JOB EXTRACT_FOLDER [--out PATH] [--master URL] [--show N]
    python -m martwright report_station_performance EXTRACT_FOLDER --crime-type Burglary --region Ashgrove
    python -m martwright --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from martwright.plans import jobs
from martwright.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martwright", description="Run a crime-mart job over an extract.")
    parser.add_argument("job", nargs="?", help="job name, e.g. build_crime_mart or report_top_stations")
    parser.add_argument("extract", nargs="?", help="folder holding one Parquet table per source")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master; default: the environment's")
    parser.add_argument("--crime-type", dest="crime_types", action="append", help="report only this type; repeatable")
    parser.add_argument("--region", dest="regions", action="append", help="report only this region; repeatable")
    parser.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"), help="report only these years")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.extract:
        parser.error("give a job name from --list and an extract folder")
    picked = {name: getattr(args, name) for name in ("crime_types", "regions", "years") if getattr(args, name)}
    unknown = set(picked) - set(inspect.signature(found[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} has no filter on {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = found[args.job](spark, args.extract, **picked)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
