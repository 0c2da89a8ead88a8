"""Command line: run one job over tables at given locations and write or show its result.

    python -m featureworks list
    python -m featureworks run line_match_counts --tables /data/tables --show
    python -m featureworks run tfidf_lines --table corpus_lines=/data/lines.parquet --output /data/out/tfidf
    python -m featureworks run svm_holdout_auc --tables /data/tables --param dataset=spam_terms --param iterations=100

``--tables`` is a folder holding ``<name>.parquet`` for every table; each
``--table name=path`` overrides one table's location.  Parameters are passed
to the job as keyword arguments (numbers are parsed as numbers).  Without
``--master`` the session comes from the launcher (``spark-submit``) or runs
locally.
"""

from __future__ import annotations

import argparse
import sys

from featureworks.plans import catalog


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


class _Tables(dict):
    """Table locations: explicit overrides first, then ``<folder>/<name>.parquet``."""

    def __init__(self, folder: str | None, overrides: dict[str, str]):
        super().__init__(overrides)
        self.folder = folder

    def __missing__(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"no location given for table {name!r}")
        return f"{self.folder.rstrip('/')}/{name}.parquet"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="featureworks")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", help="folder holding <table>.parquet files")
    run.add_argument("--table", action="append", default=[], metavar="NAME=PATH", help="location of one table")
    run.add_argument("--param", action="append", default=[], metavar="KEY=VALUE", help="job parameter")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", action="store_true", help="print the first rows")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    run.add_argument(
        "--checkpoint-dir",
        help="shared folder for checkpoints and job tables, used only when the session names no spark.checkpoint.dir",
    )
    args = parser.parse_args(argv)

    jobs = catalog()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}")
    overrides = dict(t.split("=", 1) for t in args.table)
    location = _Tables(args.tables, overrides) if overrides else args.tables
    if location is None:
        parser.error("give --tables or --table")
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}

    from pyspark.sql import SparkSession

    from featureworks.session import CHECKPOINT_DIR_KEY, local_session

    if args.master and args.master.startswith("local["):
        spark = local_session(cores=args.master[6:-1])
    else:
        spark = (SparkSession.builder.master(args.master) if args.master else SparkSession.builder).getOrCreate()
    if args.checkpoint_dir and not spark.conf.get(CHECKPOINT_DIR_KEY, None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.job](spark, location, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
