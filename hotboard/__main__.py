"""Command line: ``python -m hotboard <job> ...`` (or through spark-submit).

Jobs:
  stream     watch a landing folder; per one-minute batch publish both boards
             (runs until stopped)
  records    watch a landing folder; store typed records and quarantined lines
  ingest     watch a landing folder; store raw lines with file, arrival, batch
  replay     recompute both boards for every batch of a landing folder
  influence  rank the friend graph of exported room documents
"""

import argparse

from pyspark.sql import SparkSession

from hotboard.sources.landing import ANY_AGE


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hotboard", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    for job in ("stream", "records", "ingest"):
        s = sub.add_parser(job)
        s.add_argument("--landing", required=True, help="landing folder or glob of files")
        s.add_argument("--out", required=True, help="output folder")
        s.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
        s.add_argument("--format", default="text",
                       help="text: the crawler's JSON lines; json, parquet: lines stored as rows")
        s.add_argument("--since", default=None, help="skip files landed before this time")
        s.add_argument("--trigger", default="60 seconds", help="processing-time trigger")
        s.add_argument("--max-files-per-trigger", type=int, default=None)
        s.add_argument("--root", default=None,
                       help="URI prefix of the landed files; stored paths become relative to it")
        s.add_argument("--max-file-age", default=ANY_AGE,
                       help="take files up to this much older than the newest seen (e.g. '30d')")
    r = sub.add_parser("replay")
    r.add_argument("--landing", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", default="text")
    r.add_argument("--since", default=None)
    i = sub.add_parser("influence")
    i.add_argument("--rooms", required=True, help="room documents")
    i.add_argument("--format", default="json", help="format of the documents")
    i.add_argument("--out", required=True)
    i.add_argument("--iterations", type=int, default=3)
    i.add_argument("--reset-prob", type=float, default=0.001)
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"hotboard-{args.job}").getOrCreate()
    if args.job in ("stream", "records", "ingest"):
        from hotboard.streaming import heat_jobs
        start = {"stream": heat_jobs.start_leaderboards, "records": heat_jobs.start_records,
                 "ingest": heat_jobs.start_ingest}[args.job]
        query = start(spark, args.landing, args.out, args.checkpoint, since=args.since,
                      fmt=args.format, trigger={"processingTime": args.trigger},
                      max_files_per_trigger=args.max_files_per_trigger, root=args.root,
                      max_file_age=args.max_file_age)
        query.awaitTermination()
    elif args.job == "replay":
        from hotboard.plans import jobs
        from hotboard.sources import read_landed_lines
        lines = read_landed_lines(spark, args.landing, args.format, args.since)
        jobs.replay_landed(lines, args.out)
    else:
        from hotboard.plans import jobs
        from hotboard.sources import load_room_docs
        jobs.rank_influence(load_room_docs(spark, args.rooms, args.format), args.out,
                            iterations=args.iterations, reset_prob=args.reset_prob)


if __name__ == "__main__":
    main()
