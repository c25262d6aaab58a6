"""Command line for the scheduled jobs.

    python -m spokeline nightly TABLES OUT       # models + 21 checks, report to OUT
    python -m spokeline status-ingest SOURCE OUT [--continuous] [--kafka HOST:PORT]
    python -m spokeline info-ingest SOURCE OUT [--continuous] [--kafka HOST:PORT]
    python -m spokeline raw-landing SOURCE OUT [--continuous] [--kafka HOST:PORT]
    python -m spokeline load-trips LINES_TABLE OUT

The nightly build is meant to run once a day at 00:00 from any scheduler.
Streaming jobs run until caught up unless ``--continuous`` is given, in
which case they trigger every 5 seconds until stopped; their checkpoints
live beside the output, so a restart resumes where the last run stopped.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from spokeline.config import apply_settings


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("spokeline").getOrCreate()
    apply_settings(spark)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spokeline")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly")
    nightly.add_argument("tables")
    nightly.add_argument("out")
    for name in ("status-ingest", "info-ingest", "raw-landing"):
        p = sub.add_parser(name)
        p.add_argument("source")
        p.add_argument("out")
        p.add_argument("--continuous", action="store_true")
        p.add_argument("--kafka", default=None, help="bootstrap servers; reads the source folder if absent")
    load = sub.add_parser("load-trips")
    load.add_argument("lines")
    load.add_argument("out")
    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "nightly":
        from spokeline.plans.quality import nightly_model_build
        from spokeline.sources.sinks import replace_table
        report = replace_table(nightly_model_build(spark, args.tables, args.out), os.path.join(args.out, "check_report"))
        report.show(30, truncate=False)
    elif args.command == "load-trips":
        from spokeline.plans.loads import load_into
        print(load_into(spark, spark.read.parquet(args.lines), args.out))
    else:
        from spokeline.streaming import ingest
        land = {"status-ingest": ingest.land_status, "info-ingest": ingest.land_info,
                "raw-landing": ingest.land_raw}[args.command]
        kafka = {"kafka.bootstrap.servers": args.kafka} if args.kafka else None
        land(spark, args.source, args.out, until_caught_up=not args.continuous, kafka_options=kafka)
        if args.continuous:
            spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
