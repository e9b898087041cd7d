"""Command-line entry point for the writing jobs, for ``spark-submit`` or ``python -m postweave``.

Examples (``postweave.zip`` is the zipped package folder)::

    spark-submit --py-files postweave.zip postweave/__main__.py collect \\
        --root s3://bucket/landed --posts s3://bucket/posts --rejects s3://bucket/rejects
    python -m postweave ingest --root /data/landed --posts /out/stream_posts \\
        --rejects /out/stream_rejects --checkpoint /chk/ingest --every "30 seconds"
"""

from __future__ import annotations

import argparse
import sys


def _communities(text: str | None):
    return None if not text else [c.strip() for c in text.split(",") if c.strip()]


def _download_options(job: argparse.ArgumentParser) -> None:
    job.add_argument("--download", action="store_true", help="download pictures over HTTP")
    job.add_argument("--rate", type=float, help="requests a second that one host gets at most")
    job.add_argument("--record", help="folder of answers; a rerun requests only URLs without one")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postweave", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    collect = jobs.add_parser("collect", help="top posts per community as JSON lines, plus rejects")
    collect.add_argument("--root", required=True)
    collect.add_argument("--posts", required=True)
    collect.add_argument("--rejects", required=True)
    collect.add_argument("--communities", help="comma-separated r/<name> values; default: all listed")
    collect.add_argument("--limit", type=int, default=200)

    export = jobs.add_parser("export", help="JSON arrays, delimited text and messages of the posts")
    export.add_argument("--root", required=True)
    export.add_argument("--out", required=True)
    export.add_argument("--topic", help="publish the messages to this Kafka topic, not to a folder")
    export.add_argument("--servers", help="bootstrap servers of the topic")

    load = jobs.add_parser("load", help="append routed posts of the landed files to a table")
    load.add_argument("--root", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--files", help="JSON-lines post files to load instead of the landed table")

    enrich = jobs.add_parser("enrich", help="posts table plus fetched, stored and labelled pictures")
    enrich.add_argument("--root", required=True)
    enrich.add_argument("--posts", required=True)
    enrich.add_argument("--labels", required=True)
    enrich.add_argument("--pictures", required=True)
    enrich.add_argument("--errors")
    enrich.add_argument("--files", help="JSON-lines post files to load instead of the landed table")
    _download_options(enrich)
    enrich.add_argument("--json", action="store_true", help="write JSON-lines folders, not tables")

    training = jobs.add_parser("training-set", help="store training pictures and write a manifest")
    training.add_argument("--root", required=True)
    training.add_argument("--images", required=True)
    training.add_argument("--manifest", required=True)
    training.add_argument("--communities")
    training.add_argument("--limit", type=int, default=200)
    training.add_argument("--layout", choices=["id", "title"], default="id")
    _download_options(training)

    crawl = jobs.add_parser("crawl", help="training set with labels, a model trained on it, and its scenes")
    for part in ("root", "images", "manifest", "model", "out"):
        crawl.add_argument(f"--{part}", required=True)
    crawl.add_argument("--communities")
    crawl.add_argument("--limit", type=int, default=200)
    _download_options(crawl)

    ingest = jobs.add_parser("ingest", help="stream topic messages into posts and rejects")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--root", help="folder of the landed message table")
    source.add_argument("--source", help="topic, or folder of text files, to read instead")
    ingest.add_argument("--format", choices=["text", "kafka"], default="text", help="kind of --source")
    ingest.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                        help="option of the source, such as kafka.bootstrap.servers=host:9092")
    ingest.add_argument("--posts", required=True)
    ingest.add_argument("--rejects", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--every", help="processing-time trigger; default: process what is there")

    train = jobs.add_parser("train-scenes", help="train the scene classifier and save it")
    train.add_argument("--root", required=True)
    train.add_argument("--model", required=True)
    train.add_argument("--out", required=True, help="folder for the predictions")

    predict = jobs.add_parser("predict", help="score a folder of pictures with a saved scene model")
    predict.add_argument("--folder", required=True)
    predict.add_argument("--model", required=True)
    predict.add_argument("--out", required=True)
    return parser


def run(args: argparse.Namespace, spark) -> None:
    from postweave.plans import collector, exports, landing, media, models
    from postweave.sources.media import http_fetcher
    from postweave.streaming import jobs as stream_jobs
    from postweave.streaming.messages import parse_messages, read_post_stream

    if args.job == "collect":
        collector.run_collect_posts(spark, args.root, args.posts, args.rejects,
                                    _communities(args.communities), args.limit)
    elif args.job == "export":
        exports.run_collect_and_export(spark, args.root, args.out, args.topic, args.servers)
    elif args.job == "load":
        landing.run_load_posts(spark, args.root, args.table, args.files)
    elif args.job == "enrich":
        media.run_enrich_posts(spark, args.root, args.posts, args.labels, args.pictures,
                               args.errors, as_json=args.json, files=args.files,
                               fetcher_factory=http_fetcher if args.download else None,
                               rate=args.rate, record=args.record)
    elif args.job == "training-set":
        media.run_build_training_set(spark, args.root, args.images, args.manifest,
                                     _communities(args.communities), args.limit, args.layout,
                                     http_fetcher if args.download else None, args.rate, args.record)
    elif args.job == "crawl":
        models.run_crawl_and_classify(
            spark, args.root, args.images, args.manifest, args.model, communities=_communities(args.communities),
            limit=args.limit, fetcher_factory=http_fetcher if args.download else None, rate=args.rate,
            record=args.record).write.parquet(args.out)
    elif args.job == "ingest":
        trigger = {"processingTime": args.every} if args.every else None
        if args.source:
            options = dict(option.split("=", 1) for option in args.option)
            parsed = parse_messages(read_post_stream(spark, args.source, args.format, options))
        else:
            parsed = stream_jobs.message_stream(spark, args.root)
        query = stream_jobs.run_ingest_stream(parsed, args.posts, args.rejects, args.checkpoint, trigger)
        stream_jobs._finish(query)
    elif args.job == "train-scenes":
        models.run_train_scene_classifier(spark, args.root, args.model) \
              .write.parquet(args.out)
    elif args.job == "predict":
        from pyspark.ml import PipelineModel

        from postweave.inference.scene import score_directory
        score_directory(spark, args.folder, PipelineModel.load(args.model)) \
            .write.parquet(args.out)


def main(argv=None) -> int:
    args = build_parser().parse_args(argv)
    from postweave.session import submitted_session

    run(args, submitted_session(f"postweave-{args.job}"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
