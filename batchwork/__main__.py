"""Command line: ``python -m batchwork <job> <arguments>``.

Examples::

    python -m batchwork word_count books/ counts/
    python -m batchwork subreddit_average comments/ averages/ --fmt json
    python -m batchwork shortest_path links/ out/ 1 4
    python -m batchwork log_correlation logs/
    python -m batchwork stream_word_count inbox/ counts/ checkpoint/ --trigger-seconds 60
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from batchwork import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchwork")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, *positional: str, overwrite: bool = True):
        p = sub.add_parser(name, help=getattr(jobs, name).__doc__.splitlines()[0])
        for arg in positional:
            p.add_argument(arg)
        if overwrite:
            p.add_argument("--overwrite", action="store_true")
        return p

    job("word_count", "inputs", "output").add_argument("--whitespace", default="unicode")
    sub.choices["word_count"].add_argument("--partitions", type=int)
    job("load_comments", "inputs", "target", "quarantine").add_argument("--mode", default="PERMISSIVE")
    sub.choices["load_comments"].add_argument("--malformed", help="folder for the raw text of malformed lines")
    job("load_pagecounts", "inputs", "target", "quarantine", overwrite=False)
    job("lookup_host", "table", "host", overwrite=False)
    job("total_bytes", "table", overwrite=False)
    job("subreddit_average", "inputs", "output").add_argument("--fmt", default="csv")
    job("subreddit_average_rounded", "inputs", "output")
    job("comments_split_by_sign", "inputs", "output")
    job("relative_score", "inputs", "output").add_argument("--broadcast", action="store_true")
    job("hourly_peak_views", "inputs", "output").add_argument("--hour-in-line", dest="hour_in_line",
                                                               action="store_true")
    job("hourly_top_page", "inputs", "output").add_argument("--hour-in-line", dest="hour_in_line",
                                                             action="store_true")
    job("hourly_top_page_ties", "inputs", "output", overwrite=False)
    job("weather_etl", "inputs", "output", overwrite=False).add_argument("--prefix", default="CA")
    job("widest_temp_range", "inputs", "output", overwrite=False).add_argument("--sql", action="store_true")
    job("log_correlation", "inputs", overwrite=False)
    p = job("load_access_logs", "inputs", "target")
    p.add_argument("--quarantine")
    p.add_argument("--id-mode", dest="id_mode", choices=["random", "content"], default="random")
    job("upsert_keyed_table", "table", "batch", "target", overwrite=False)
    p = job("shortest_path", "inputs", "output", "start", "end")
    p.add_argument("--max-hops", dest="max_hops", type=int, default=6)
    streams = {
        "stream_word_count": ("inbox", "output", "checkpoint"),
        "stream_subreddit_average": ("inbox", "output", "checkpoint"),
        "stream_host_traffic": ("inbox", "output", "checkpoint", "quarantine"),
        "stream_hourly_top_page": ("inbox", "output", "checkpoint"),
        "stream_widest_temp_range": ("inbox", "output", "checkpoint"),
        "stream_keyed_upsert": ("table", "inbox", "output", "checkpoint"),
        "stream_load_access_logs": ("inbox", "target", "checkpoint"),
    }
    for name, positional in streams.items():
        job(name, *positional, overwrite=False).add_argument(
            "--trigger-seconds", dest="trigger_seconds", type=int,
            help="keep running, starting a micro-batch this often; default: stop when caught up")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = vars(_parser().parse_args(argv))
    name = args.pop("job")
    spark = SparkSession.builder.appName(f"batchwork-{name}").getOrCreate()
    result = getattr(jobs, name)(spark, **args)
    if result is not None:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
