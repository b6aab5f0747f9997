"""Command line: run a contrail job or named query.

    python -m contrail clean-history --source <flight_log.parquet> --output <folder>
    python -m contrail delay-report --source <flight_log.parquet> --output <folder>
    python -m contrail query delays_by_month --tables <folder> --output <folder>
    python -m contrail ingest-status --tables <folder> --table <folder> --checkpoint <folder>
    python -m contrail tail-status --tables <folder> --checkpoint <folder>
    python -m contrail publish-status --tables <folder> --topic <folder> --ledger <folder> --checkpoint <folder>
    python -m contrail ingest-status --kafka broker:9092 --table <folder> --checkpoint <folder> --every "30 seconds"

On a cluster, pass this file to ``spark-submit`` with the same arguments.

Batch jobs stop when done; ``ingest-status`` without ``--every`` processes what
is available and stops, with ``--every`` it keeps running.
"""

from __future__ import annotations

import argparse
import sys

from contrail.plans import history, jobs, sql, status
from contrail.session import build_session
from contrail.sources.status_table import ParquetTarget
from contrail.sources.status_topic import read_status_stream
from contrail.streaming.ingest import ingest_status
from contrail.streaming.publish import FolderTopic, KafkaTopic, publish_status
from contrail.streaming.runner import run_to_end
from contrail.streaming.tail import tail_status

#: Named queries runnable from the command line: (spark, tables folder) -> DataFrame.
NAMED_QUERIES = {
    **{name: getattr(history, name) for name in (
        "null_counts", "severity_counts", "severity_by_month", "hourly_departure_traffic", "hourly_arrival_traffic",
        "delays_by_year_month", "daily_delay_summary", "delay_by_distance_band", "route_delay_stats",
        "monthly_delay_extremes", "top_delayed_flights", "clean_monthly_delays", "avg_delays",
        "max_air_time", "delay_correlations", "delays_by_month", "delay_by_departure_time",
        "delay_by_distance", "delay_by_departure_hour", "delay_by_arrival_hour",
        "departure_delay_extremes", "arrival_delay_extremes", "longest_flight", "best_departure_time",
        "peak_departure_hour", "peak_arrival_hour", "approx_delay_quantiles",
        "arrival_delay_regression", "arrival_delay_fit_quality", "carrier_on_time_performance",
        "airport_departure_delays", "monthly_on_time_rate", "delay_by_day_of_week",
        "route_delay_outliers", "carrier_route_share", "route_delay_trend")},
    "flatten_status": status.flatten_status,
    "status_reject_summary": status.status_reject_summary,
    "catalog_context": sql.catalog,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="contrail", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("clean-history", "delay-report"):
        c = sub.add_parser(name)
        c.add_argument("--source", required=True)
        c.add_argument("--output", required=True)
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(NAMED_QUERIES))
    q.add_argument("--tables", required=True)
    q.add_argument("--output", required=True)
    q.add_argument("--format", default="parquet")
    i = sub.add_parser("ingest-status")
    i.add_argument("--tables", help="folder holding a captured status_feed.parquet")
    i.add_argument("--kafka", help="bootstrap servers of the status topic")
    i.add_argument("--table", required=True, help="status table folder")
    i.add_argument("--rejects", help="folder for rejected records")
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--every", help="trigger interval; omit to stop when caught up")
    t = sub.add_parser("tail-status")
    t.add_argument("--tables", help="folder holding a captured status_feed.parquet")
    t.add_argument("--kafka", help="bootstrap servers of the status topic")
    t.add_argument("--checkpoint", required=True)
    t.add_argument("--every", help="trigger interval; omit to stop when caught up")
    u = sub.add_parser("publish-status")
    u.add_argument("--tables", required=True, help="folder holding status_updates.parquet")
    u.add_argument("--topic", help="folder to publish to")
    u.add_argument("--kafka", help="bootstrap servers to publish to")
    u.add_argument("--ledger", required=True, help="folder recording what has been published")
    u.add_argument("--checkpoint", required=True)
    u.add_argument("--every", help="trigger interval; omit to stop when caught up")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"contrail-{args.command}")
    if args.command == "clean-history":
        jobs.clean_history_job(spark, args.source, args.output)
    elif args.command == "delay-report":
        jobs.delay_report_job(spark, args.source, args.output)
    elif args.command == "query":
        NAMED_QUERIES[args.name](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)
    elif args.command == "publish-status":
        if not (args.kafka or args.topic):
            raise SystemExit("give --kafka or --topic")
        sink = KafkaTopic({"kafka.bootstrap.servers": args.kafka}) if args.kafka else FolderTopic(args.topic)
        run_to_end(publish_status(status.update_stream(spark, args.tables), sink, args.ledger, args.checkpoint,
                                  available_now=args.every is None, every=args.every))
    else:
        if args.kafka:
            stream = read_status_stream(spark, kafka_options={"kafka.bootstrap.servers": args.kafka})
        elif args.tables:
            stream = status.feed_stream(spark, args.tables)
        else:
            raise SystemExit("give --kafka or --tables")
        trigger = {"available_now": args.every is None, "every": args.every}
        if args.command == "tail-status":
            run_to_end(tail_status(stream, args.checkpoint, **trigger))
        else:
            run_to_end(ingest_status(stream, ParquetTarget(args.table), args.checkpoint, args.rejects, **trigger))
    return 0


if __name__ == "__main__":
    sys.exit(main())
