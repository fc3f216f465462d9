"""Command-line entry: ``python -m songsift <command> ...`` (or through spark-submit).

Commands:
  merge     --data DIR --out PATH             merge the two corpora into lossless CSV
  train     --data DIR --model PATH           fit on the keyed training side, evaluate, save
            [--num-features N] [--num-trees N] [--max-depth N] [--forest-sample-fraction X]
            merge and train also take headed CSV sources: --csv PATH ... instead of --data
  classify  --data DIR --model PATH --out P   score every request, one JSON line per request
  build     --data DIR --merged P --model P   merge and train only where artefacts are absent
  stream    --landing DIR --model P --sink P --checkpoint P [--once]
                                              score request files as they land (JSON lines)

``--data`` is a folder holding the lyric_corpus_a, lyric_corpus_b and
classify_requests Parquet tables.
"""

from __future__ import annotations

import argparse
import logging
import sys
from dataclasses import fields

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="songsift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    merge = sub.add_parser("merge", help="merge the two corpora into lossless CSV")
    merge.add_argument("--data")
    merge.add_argument("--out", required=True)
    train = sub.add_parser("train", help="fit, evaluate and save the classifier")
    train.add_argument("--data")
    train.add_argument("--model", required=True)
    for command in (merge, train):
        command.add_argument("--csv", nargs="+", metavar="PATH",
                             help="headed CSV sources to merge instead of the tables in --data")
    for name, kind in (("num-features", int), ("num-trees", int), ("max-depth", int),
                       ("forest-sample-fraction", float)):
        train.add_argument(f"--{name}", type=kind)
    classify = sub.add_parser("classify", help="score every request as JSON lines")
    classify.add_argument("--data", required=True)
    classify.add_argument("--model", required=True)
    classify.add_argument("--out", required=True)
    build = sub.add_parser("build", help="merge and train only where absent")
    build.add_argument("--data", required=True)
    build.add_argument("--merged", required=True)
    build.add_argument("--model", required=True)
    stream = sub.add_parser("stream", help="score request files as they land")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--model", required=True)
    stream.add_argument("--sink", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", default="1 minute", help="processing-time interval")
    stream.add_argument("--once", action="store_true",
                        help="consume what has landed, then stop")
    return parser


def main(argv: list[str] | None = None) -> int:
    from songsift.operators.corpus import merged_corpus
    from songsift.plans import jobs
    from songsift.plans.classify import classify
    from songsift.settings import ClassifierSettings
    from songsift.sources.csv import read_headed_csv
    from songsift.sources.json_results import write_json_lines
    from songsift.sources.models import load_model
    from songsift.sources.tables import read_requests, read_sources

    args = _parser().parse_args(argv)
    if args.command in ("merge", "train") and bool(args.csv) == bool(args.data):
        _parser().error("give either --data or --csv")
    logging.basicConfig(level=logging.WARNING, format="%(message)s")
    logging.getLogger("songsift").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"songsift {args.command}").getOrCreate()

    def sources():
        if args.csv:
            return {path: read_headed_csv(spark, path) for path in args.csv}
        return read_sources(spark, args.data)

    if args.command == "merge":
        result = jobs.merge_corpora(spark, sources(), args.out)
        print(f"merged corpus: {result.rows} rows at {args.out}")
    elif args.command == "train":
        given = {f.name: getattr(args, f.name, None) for f in fields(ClassifierSettings)}
        settings = ClassifierSettings(**{k: v for k, v in given.items() if v is not None})
        jobs.train_and_evaluate(spark, merged_corpus(sources()), args.model,
                                settings).report.show(truncate=False)
    elif args.command == "classify":
        results = classify(read_requests(spark, args.data), load_model(args.model),
                           with_json=True, one_per_request=True)
        write_json_lines(results, args.out)
        print(f"results written to {args.out}")
    elif args.command == "build":
        jobs.build_if_missing(spark, read_sources(spark, args.data), args.merged,
                              args.model).show(truncate=False)
    elif args.command == "stream":
        from songsift.streaming.requests import start_classify_stream
        query = start_classify_stream(spark, args.landing, load_model(args.model), args.sink,
                                      args.checkpoint,
                                      trigger="availableNow" if args.once else args.trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
