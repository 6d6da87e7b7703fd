"""Command-line entry point: ``spark-submit -m skyroutes <job> ...`` or ``python -m skyroutes <job> ...``.

Batch jobs read their input and write a Parquet report; streaming jobs run
until stopped (or, with ``--available-now``, until the input present at start
is consumed). Cluster settings come from ``spark-submit`` as usual; iterative
jobs need ``spark.checkpoint.dir`` on shared storage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from skyroutes.plans import jobs
from skyroutes.streaming import flights as flight_streams
from skyroutes.streaming import words as word_streams


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="skyroutes")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("flight-statistics", "airport-graph"):
        j = sub.add_parser(name)
        j.add_argument("--input", required=True, help="flight Parquet table or CSV files")
        j.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        j.add_argument("--output", required=True, help="folder for the Parquet report")
    t = sub.add_parser("text-statistics")
    t.add_argument("--input", required=True, help="book_lines Parquet table or plain-text files")
    t.add_argument("--format", choices=("parquet", "text"), default="parquet")
    t.add_argument("--word", default="pos")
    t.add_argument("--output", required=True)
    for name in ("stream-flights-by-month", "stream-daily-traffic", "stream-word-counts"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="landing folder of Parquet files")
        s.add_argument("--schema-from", required=True, help="a Parquet table with the input's schema")
        s.add_argument("--output", required=True)
        s.add_argument("--checkpoint", required=True, help="folder for the query's state")
        s.add_argument("--trigger", default="1 minute", help="processing-time trigger")
        s.add_argument("--available-now", action="store_true")
        s.add_argument("--state-partitions", type=int, default=None,
                       help="state partitions, fixed when the query first starts")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"skyroutes-{args.job}").getOrCreate()
    if args.job == "flight-statistics":
        jobs.run_flight_statistics(spark, args.input, args.output, args.format)
    elif args.job == "airport-graph":
        jobs.run_airport_graph(spark, args.input, args.output, args.format)
    elif args.job == "text-statistics":
        jobs.text_statistics_job(spark, args.input, args.word, args.format) \
            .write.mode("overwrite").parquet(args.output)
    else:
        schema = spark.read.parquet(args.schema_from).schema
        source = spark.readStream.schema(schema).parquet(args.input)
        trigger = None if args.available_now else args.trigger
        if args.job == "stream-flights-by-month":
            queries = [flight_streams.start_flights_by_month(source, args.output, args.checkpoint,
                                                             args.available_now, trigger, args.state_partitions)]
        elif args.job == "stream-daily-traffic":
            queries = flight_streams.start_daily_airport_traffic(source, args.output, args.checkpoint,
                                                                 args.available_now, trigger, args.state_partitions)
        else:
            queries = [word_streams.start_word_counts(source, args.output, args.checkpoint,
                                                      args.available_now, trigger, args.state_partitions)]
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
