"""Run one job over a folder of tables and write its result.

    python -m meterflow JOB --tables DIR --out PATH [--format parquet] [--master local[8]]
    python -m meterflow --list

With ``--out`` omitted the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import sys

from meterflow.plans import (
    alert_jobs,
    consent_jobs,
    ingest_jobs,
    lake_jobs,
    late_jobs,
    profile_jobs,
    write_jobs,
)
from meterflow.session import build_session

MODULES = (consent_jobs, lake_jobs, ingest_jobs, profile_jobs, alert_jobs, late_jobs, write_jobs)


def jobs() -> dict:
    """Every public ``(spark, tables)`` job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None)
                    == module.__name__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding the tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error("give a job from --list and --tables")
    spark = build_session(f"meterflow-{args.job}", args.master)
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
