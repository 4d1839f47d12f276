"""Run the monitoring streams until they stop.

    python -m meterflow.streaming --lake PATH --consents PATH --out PATH
        [--bus PATH --quarantine PATH]      also run the ingest into --lake
        [--window "15 minutes"] [--slide "5 minutes"] [--threshold N] [--watermark-seconds N]
        [--late-limit N] [--exclude-late] [--delay-clock filing|now]
        [--late-mode complete|update|records] [--available-now]
        [--hot PATH]                        salt the consent join for these numbers

Consents are read once at start (Parquet with ``line_no, number, consent``,
or a headed ``number,consent`` CSV when the path ends in ``.csv``).  With
``--bus`` the lake is the one this ingest writes; without it, the stored
lake layout with wall-clock texts is tailed.  If the variable ``METERFLOW_NUMBER_KEY`` is set, its value is
the key that subscriber numbers are hashed with.
"""

from __future__ import annotations

import argparse
import os
import sys

from meterflow.config import KEY_VARIABLE
from meterflow.operators.consent import ConsentSnapshot
from meterflow.operators.lake import typed_records
from meterflow.session import build_session
from meterflow.sinks import make_folder
from meterflow.sources import read_consent_csv, read_consent_entries, stream_bus, stream_lake
from meterflow.streaming.ingest import start_ingest
from meterflow.streaming.monitor import MonitorFolders, MonitorSettings, await_all, start_monitor


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterflow.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--lake", required=True)
    parser.add_argument("--consents", required=True)
    parser.add_argument("--out", required=True, help="folder for outputs and checkpoints")
    parser.add_argument("--bus")
    parser.add_argument("--quarantine")
    parser.add_argument("--late-mode", choices=["complete", "update", "records"], default="complete")
    defaults = MonitorSettings()
    parser.add_argument("--window", default=defaults.window)
    parser.add_argument("--slide", default=defaults.slide)
    parser.add_argument("--threshold", type=float, default=defaults.threshold)
    parser.add_argument("--watermark-seconds", type=int, default=defaults.watermark_seconds,
                        help="how long after its end a window stays open")
    parser.add_argument("--late-limit", type=int, default=defaults.late_limit,
                        help="seconds after its event from which a record is late")
    parser.add_argument("--exclude-late", action="store_true", help="leave late records out of window totals")
    parser.add_argument("--delay-clock", choices=["filing", "now"], default="filing")
    parser.add_argument("--hot", help="Parquet list of hot hashed numbers (column number)")
    parser.add_argument("--available-now", action="store_true",
                        help="process what is there and stop")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.bus and not args.quarantine:
        parser.error("--bus needs --quarantine")

    spark = build_session("meterflow-monitor", args.master, streaming=True)
    queries, key = [], os.environ.get(KEY_VARIABLE) or None
    if args.bus:
        queries.append(start_ingest(stream_bus(spark, args.bus), args.lake, args.quarantine,
                                    f"{args.out}/checkpoints/ingest",
                                    available_now=args.available_now,
                                    counts=f"{args.out}/ingest_counts", key=key))
        if args.available_now:
            queries.pop().awaitTermination()
    entries = (read_consent_csv(spark, args.consents) if args.consents.endswith(".csv")
               else read_consent_entries(spark, args.consents))
    consents = ConsentSnapshot.load(entries, materialise=True, key=key)
    settings = MonitorSettings(args.window, args.slide, args.threshold, args.watermark_seconds, args.late_limit,
                               args.exclude_late, "arrival_time" if args.delay_clock == "filing" else None)
    make_folder(spark, args.lake)
    records = typed_records(stream_lake(spark, args.lake, ingested=bool(args.bus)))
    hot = spark.read.schema("number string").parquet(args.hot) if args.hot else None
    queries += start_monitor(records, consents, MonitorFolders(args.out),
                             late_mode=args.late_mode, available_now=args.available_now,
                             settings=settings, hot=hot)
    await_all(spark, queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
