"""Command-line entry point: ``python -m brewflow <job> [options]``.

    kafka     --broker HOST:PORT [--topic T] --output ROOT
    kinesis   --streamName NAME --output ROOT [--unpriced] [--region R]
    backfill  --tables DIR --output ROOT [--feed kafka|kinesis-priced|kinesis-unpriced]

Streaming jobs run until stopped or until either of their queries fails; the
process exits with status 1 when a required argument is missing.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="brewflow")
    sub = p.add_subparsers(dest="job")
    k = sub.add_parser("kafka", help="priced orders from a Kafka topic")
    k.add_argument("--broker")
    k.add_argument("--topic", default="coffee-orders")
    k.add_argument("--output")
    k.add_argument("--checkpoint")
    s = sub.add_parser("kinesis", help="orders from a Kinesis stream")
    s.add_argument("--streamName")
    s.add_argument("--region", default="us-east-1")
    s.add_argument("--unpriced", action="store_true")
    s.add_argument("--output", "--bucket", dest="output")
    s.add_argument("--checkpoint")
    b = sub.add_parser("backfill", help="rebuild archive and statistics in batch")
    b.add_argument("--tables")
    b.add_argument("--output")
    b.add_argument("--feed", default="kafka",
                   choices=["kafka", "kinesis-priced", "kinesis-unpriced"])
    return p


REQUIRED = {"kafka": ("broker", "output"), "kinesis": ("streamName", "output"),
            "backfill": ("tables", "output")}


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    if args.job is None:
        _parser().print_help()
        return 1
    missing = [a for a in REQUIRED[args.job] if not getattr(args, a)]
    if missing:
        print(f"missing argument(s): {', '.join('--' + m for m in missing)}", file=sys.stderr)
        return 1

    from brewflow.session import build_session
    spark = build_session(app_name=f"brewflow-{args.job}")
    if args.job == "backfill":
        from brewflow.plans import archive
        fn = {"kafka": archive.kafka_priced_backfill,
              "kinesis-priced": archive.kinesis_priced_backfill,
              "kinesis-unpriced": archive.kinesis_unpriced_backfill}[args.feed]
        print(fn(spark, args.tables, output_root=args.output).count(), "windows written")
        return 0

    from brewflow.streaming.pipeline import PRICED, UNPRICED, Feed, start_pipeline
    if args.job == "kafka":
        from brewflow.sources.kafka import read_kafka
        messages = read_kafka(spark, args.topic, args.broker)
        feed = Feed(PRICED, "value")
    else:
        from brewflow.sources.kinesis import read_kinesis, utc_now
        # The start is taken once, so that every query reads the same records.
        start = utc_now()

        def messages(role):
            return read_kinesis(spark, args.streamName, start, args.region)
        feed = Feed(UNPRICED if args.unpriced else PRICED, "data")
    spread = spark.sparkContext.defaultParallelism if args.job == "kinesis" else None
    pipeline = start_pipeline(messages, feed, args.output, args.checkpoint, quarantine=True,
                              spread_input=spread)
    print(pipeline.status())
    pipeline.wait()
    return 0


if __name__ == "__main__":
    sys.exit(main())
