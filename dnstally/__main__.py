"""Command line: list the jobs, or run one over a folder of input tables.

    python -m dnstally list
    python -m dnstally run five_minute_counts /data/dns --out /data/out/five_minute_counts
    python -m dnstally run reject_summary /data/dns --show 20
    python -m dnstally reports /data/dns /data/out/reports
    python -m dnstally archive /data/dns /data/query-archive
    python -m dnstally alerts /data/dns /jobs/alerts blocklist.txt --interval 60
    python -m dnstally live /data/dns /jobs/counts --group dnscount-750000 --interval 60
    python -m dnstally live /data/dns /jobs/counts --kafka broker:9092 --partitions 12 --interval 60
"""

from __future__ import annotations

import argparse
import sys

from dnstally.config import DEFAULT_FIELD_RULES, JobSettings, LogFormat
from dnstally.plans.catalog import JOBS
from dnstally.plans.daily import write_reports
from dnstally.plans.offsets import JOB_GROUP
from dnstally.plans.streams import archive_new, start_from_offsets, start_on_kafka, watch
from dnstally.session import build_session
from dnstally.streaming.job import StreamSettings


def live_settings(args: argparse.Namespace) -> tuple[JobSettings, StreamSettings]:
    """The settings that the live command's arguments name."""
    log = LogFormat(args.delimiter, args.min_fields, tuple(args.rule or DEFAULT_FIELD_RULES), args.topic)
    stream = StreamSettings(interval_seconds=args.interval, group_id=args.group, batch_limit=args.batch_limit)
    return JobSettings(province=args.province, log=log), stream


def parser() -> argparse.ArgumentParser:
    """The commands and their arguments."""
    parser = argparse.ArgumentParser(prog="dnstally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder holding <table>.parquet inputs")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as Parquet to this path (replaced)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master; default: the deployment's")
    daily = sub.add_parser("reports", help="write every report over a folder, sharing one parse")
    daily.add_argument("folder")
    daily.add_argument("out_root")
    daily.add_argument("--only", nargs="*", help="report names (default: all)")
    daily.add_argument("--master", default=None)
    archive = sub.add_parser("archive", help="add what is new in the log to the typed query archive")
    archive.add_argument("folder")
    archive.add_argument("root", help="the archive's own folder on shared storage")
    archive.add_argument("--master", default=None)
    alerts = sub.add_parser("alerts", help="watch the log for blocked names and networks")
    alerts.add_argument("folder")
    alerts.add_argument("root", help="the job's own folder on shared storage; a restart goes on from it, with its first blocklist")
    alerts.add_argument("blocklist", help="a text file with a name or an IPv4 network in each line")
    alerts.add_argument("--interval", type=int, help="seconds between batches; default: stop when all is read")
    alerts.add_argument("--master", default=None)
    live = sub.add_parser("live", help="count the log as a stream, from a consumer group's saved offsets")
    live.add_argument("folder")
    live.add_argument("root", help="the job's own folder on shared storage; a restart goes on from it")
    live.add_argument("--group", default=JOB_GROUP)
    live.add_argument("--province", default="1")
    live.add_argument("--topic", default=LogFormat.topic)
    live.add_argument("--delimiter", default=LogFormat.delimiter, help="a regular expression between fields")
    live.add_argument("--min-fields", type=int, default=LogFormat.min_fields)
    live.add_argument("--rule", action="append", help="what a field must match, from the first field on; once for each field")
    live.add_argument("--batch-limit", type=int, help="files, or Kafka offsets, that one batch takes at most")
    live.add_argument("--kafka", metavar="SERVERS", help="read the topic from Kafka instead of the folder's log")
    live.add_argument("--partitions", type=int, default=1, help="partitions of the Kafka topic")
    live.add_argument("--interval", type=int, help="seconds between batches; default: stop when all is read")
    live.add_argument("--master", default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:28s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session(args.master)
    if args.command == "live":
        settings, stream = live_settings(args)
        if args.kafka:
            query = start_on_kafka(spark, args.folder, args.root, args.kafka, args.partitions, settings, stream)
        else:
            query = start_from_offsets(spark, args.folder, args.root, settings, stream)
        query.awaitTermination()
        return 0
    if args.command == "alerts":
        blocklist = spark.read.text(args.blocklist).selectExpr("trim(value) AS entry").where("entry <> ''")
        watch(spark, args.folder, args.root, blocklist, StreamSettings(interval_seconds=args.interval)).awaitTermination()
        return 0
    if args.command == "archive":
        archive_new(spark, args.folder, args.root)
        return 0
    if args.command == "reports":
        for name, path in write_reports(spark, args.folder, args.out_root, args.only).items():
            print(f"{name:28s} {path}")
        return 0
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
