"""Command line: run one job.

    python -m tagtrends top_hashtags /data/tables --show 10
    python -m tagtrends leaderboard_history /data/tables --out /data/out/history

A batch job reads a folder of tables.  Without ``--out`` its result is shown; with it the
result is written as Parquet (overwriting that folder).  ``tagtrends.commands`` has the
jobs that run beside a feed.  ``--master`` and ``--conf key=value`` configure the session;
on a cluster they usually come from spark-submit.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tagtrends.commands import add_commands
from tagtrends.plans import ingest, topics, trending
from tagtrends.session import build_session

MODULES = (trending, ingest, topics)


def jobs() -> dict[str, object]:
    """Every batch job: public functions of the plans modules taking (spark, folder)."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "folder")):
                found[name] = fn
    return found


def _run_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = jobs()[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagtrends", description="Run one tagtrends job.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    add_commands(commands)
    for name, job in sorted(jobs().items()):
        batch = commands.add_parser(name, help=(job.__doc__ or "").split("\n")[0].replace("%", "%%"))
        batch.add_argument("tables", help="folder holding flat_posts.parquet, feed_lines.parquet, ...")
        batch.add_argument("--out", help="write the result here as Parquet instead of showing it")
        batch.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
        batch.set_defaults(run=_run_batch_job)
    for command in commands.choices.values():
        command.add_argument("--master", help="Spark master, e.g. local[8]")
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    args.run(build_session(f"tagtrends-{args.job}", args.master, conf), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
