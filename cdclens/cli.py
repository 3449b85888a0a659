"""Command-line entry points for the streaming jobs.

    python -m cdclens daily-count --bootstrap host:9092 --topics a,b \\
        --store /shared/cells --checkpoint /shared/ckpt/daily

Sources are Kafka (``--bootstrap`` with ``--topics`` or ``--pattern``;
TLS or SASL settings as ``--kafka-option key=value``) or a folder of
Parquet log exports (``--files``).  Every job needs a checkpoint folder on
shared storage; it resumes from there after a stop.
"""

from __future__ import annotations

import argparse

from cdclens.session import build_session
from cdclens.sources.log import kafka_options, read_kafka, read_log, read_log_stream
from cdclens.streaming import jobs


def _source(spark, args):
    if args.files:
        log = read_log_stream(spark, args.files, args.max_files)
        if args.start_ms is not None:
            log = jobs.seek_stream(log, read_log(spark, args.files), args.start_ms,
                                   f"{args.checkpoint.rstrip('/')}-positions")
        return log
    assign = None
    if args.assign:
        assign = {}
        for item in args.assign.split(","):
            topic, part = item.rsplit(":", 1)
            assign.setdefault(topic, []).append(int(part))
    elif args.job == "inserted-orders" and not (args.topics or args.pattern):
        # Fetch only the counted partition instead of filtering after the read.
        assign = {args.order_topic: [args.order_partition]}
    opts = kafka_options(args.bootstrap, topics=args.topics, pattern=args.pattern, assign=assign,
                         starting=args.starting, starting_timestamp_ms=args.start_ms,
                         security=dict(kv.split("=", 1) for kv in args.kafka_option))
    return read_kafka(spark, opts, streaming=True)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one streaming job until it stops."""
    p = argparse.ArgumentParser(prog="cdclens")
    p.add_argument("job", choices=["daily-count", "hourly-count", "window-totals", "intraday-curve",
                                   "inserted-orders", "table-changes", "relation-index",
                                   "action-extract", "attribute-extract"])
    p.add_argument("--files")
    p.add_argument("--max-files", type=int)
    p.add_argument("--bootstrap")
    p.add_argument("--topics")
    p.add_argument("--pattern")
    p.add_argument("--assign", help="topic:partition,... to read only those partitions")
    p.add_argument("--order-topic", default="ogg.ord.trade")
    p.add_argument("--order-partition", type=int, default=31)
    p.add_argument("--starting")
    p.add_argument("--start-ms", type=int, help="seek every partition to this epoch-ms time")
    p.add_argument("--day-cnt", type=int, default=1, help="a day's curve state is cleared 2 x this many days after its last write")
    p.add_argument("--window-minutes", type=int, default=2, help="window size of running totals and the intraday curve")
    p.add_argument("--delay", help="how late a message may come, such as '10 minutes'")
    p.add_argument("--print", action="store_true", help="also print updated totals of inserted orders")
    p.add_argument("--kafka-option", action="append", default=[])
    p.add_argument("--store", help="output table folder")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--out-topic")
    p.add_argument("--out-bootstrap")
    p.add_argument("--day")
    p.add_argument("--trigger")
    args = p.parse_args(argv)

    spark = build_session(f"cdclens-{args.job}")
    log = _source(spark, args)
    trig = {"trigger": args.trigger} if args.trigger else {}
    # Copies with one message id exist only in file exports; Kafka reads each
    # offset once, so the Kafka jobs keep no de-duplication state.
    trig["dedup"] = bool(args.files)
    ck = args.checkpoint.rstrip("/")
    if args.job in ("daily-count", "hourly-count"):
        unit = "day" if args.job == "daily-count" else "hour"
        delay = args.delay or (jobs.DAILY_DELAY if unit == "day" else jobs.HOURLY_DELAY)
        queries = [jobs.start_bucket_counter(log, args.store, ck, unit, delay, **trig)]
    elif args.job == "window-totals":
        queries = [jobs.start_running_totals(log, args.store, ck, args.window_minutes, args.delay or jobs.WINDOW_DELAY, **trig)]
    elif args.job == "intraday-curve":
        queries = [jobs.start_running_totals(log, args.store, ck, args.window_minutes,
                                             args.delay or jobs.WINDOW_DELAY, per_day=True,
                                             expire_ms=2 * args.day_cnt * 86_400_000, **trig)]
    elif args.job == "inserted-orders":
        queries = list(jobs.start_inserted_orders(log, args.store, f"{ck}/counts", args.quarantine,
                                                  f"{ck}/rejects", args.order_topic,
                                                  args.order_partition, echo=args.print, **trig))
    elif args.job == "table-changes":
        queries = list(jobs.start_table_change_counter(log, args.store, f"{ck}/counts",
                                                       args.quarantine, f"{ck}/rejects", **trig))
    elif args.job == "relation-index":
        trig.pop("dedup")
        queries = [jobs.start_relation_index(log, args.store, ck, args.quarantine, **trig)]
    else:
        kafka = {"kafka.bootstrap.servers": args.out_bootstrap, "topic": args.out_topic} \
            if args.out_bootstrap else None
        if args.job == "action-extract":
            queries = [jobs.start_action_extract(log, args.out_topic, ck, args.day, kafka,
                                                 args.store, **trig)]
        else:
            queries = [jobs.start_attribute_extract(log, args.out_topic, ck, kafka, args.store, **trig)]
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
