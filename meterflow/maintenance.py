"""Maintenance of the stored tables, as commands that any scheduler can call.

    python -m meterflow.maintenance refresh --lake PATH --profiles PATH --log PATH [--now TIME] [--since TIME]
    python -m meterflow.maintenance merge --lake PATH [--before DATE]
    python -m meterflow.maintenance erase --lake PATH --profiles PATH < number
    python -m meterflow.maintenance rekey --lake PATH --profiles PATH
    python -m meterflow.maintenance import-csv --source PATH --lake PATH

``refresh`` recomputes the profiles of every month that received records since its last
successful run.  ``merge`` merges the small files of finished days.  ``erase`` removes one subscriber;
it reads the number from standard input, since command lines end up in logs.  ``rekey`` replaces the plain
hashes of subscriber numbers by keyed ones; the key is the value of the variable ``METERFLOW_NUMBER_KEY``, which
``erase`` needs from then on.  ``import-csv`` takes over a lake of CSV files.  ``--ingested`` tells that the lake is the one that the ingest writes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys
from zoneinfo import ZoneInfo

from meterflow import schema
from meterflow.config import KEY_VARIABLE, ZONE
from meterflow.plans.erasure import erase_subscriber
from meterflow.plans.profile_table import scheduled_refresh
from meterflow.plans.rekeying import rekey_subscribers
from meterflow.session import build_session
from meterflow.sources.csv_lake import import_csv_lake
from meterflow.sources.lake_files import current_lake, merge_days


def _moment(text: str) -> dt.datetime:
    """An ISO time; local wall clock unless it names an offset."""
    moment = dt.datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=ZoneInfo(ZONE))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterflow.maintenance", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("task", choices=["refresh", "merge", "erase", "rekey", "import-csv"])
    parser.add_argument("--lake", required=True)
    parser.add_argument("--profiles")
    parser.add_argument("--log", help="table of successful refreshes")
    parser.add_argument("--now", type=_moment, default=dt.datetime.now(dt.timezone.utc))
    parser.add_argument("--since", type=_moment)
    parser.add_argument("--before", type=dt.date.fromisoformat, help="first day to leave alone; default yesterday")
    parser.add_argument("--source", help="root of the CSV files")
    parser.add_argument("--ingested", action="store_true")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    needed = {"refresh": ["profiles", "log"], "erase": ["profiles"], "rekey": ["profiles"],
              "import-csv": ["source"]}.get(args.task, [])
    if missing := [n for n in needed if not getattr(args, n)]:
        parser.error(f"{args.task} needs --{missing[0]}")
    key = os.environ.get(KEY_VARIABLE) or None
    if args.task == "rekey" and not key:
        parser.error(f"rekey needs a key in {KEY_VARIABLE}")

    spark = build_session(f"meterflow-{args.task}", args.master)
    layout = schema.INGESTED_LAKE if args.ingested else schema.LAKE
    if args.task == "refresh":
        months = scheduled_refresh(current_lake(spark, args.lake, layout), args.profiles, args.log, args.now, args.since)
        print("refreshed", ", ".join(f"{y}-{m:02d}" for y, m in months) or "nothing")
    elif args.task == "merge":
        before = args.before or args.now.astimezone(ZoneInfo(ZONE)).date() - dt.timedelta(days=1)
        print("merged", merge_days(spark, args.lake, layout, before), "days")
    elif args.task == "erase":
        erase_subscriber(spark, sys.stdin.readline().rstrip("\n"), args.lake, args.profiles, layout, key)
    elif args.task == "rekey":
        rekey_subscribers(spark, key, args.lake, args.profiles, layout)
    else:
        import_csv_lake(spark, args.source, args.lake)
    return 0


if __name__ == "__main__":
    sys.exit(main())
