"""Run one job from the command line and save its result as Parquet.

    python -m revlens JOB TABLES OUT
    spark-submit --py-files revlens.zip revlens/__main__.py JOB TABLES OUT

JOB is the name of a job function in ``revlens.plans`` or ``revlens.streaming``
(any function taking ``(spark, root)``), TABLES the folder holding the input
tables, OUT where the result table is written.  ``--list`` prints the jobs.

    python -m revlens ingest_xml_dumps 'dumps/*.xml.bz2' OUT --titles TITLES

reads raw XML dumps instead: pages listed in the Parquet table TITLES become
shards under OUT, and the counts per file are saved in OUT-report.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revlens.plans import cohort, coverage, detection, disputes, editors, ingest, pipeline, trends
from revlens.streaming import attack_sessions, party_counts, revert_stream

MODULES = (cohort, coverage, detection, disputes, editors, ingest, pipeline, trends, attack_sessions, party_counts, revert_stream)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the job modules whose first parameters are (spark, root)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--titles", help="for ingest_xml_dumps: the table of wanted titles")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not (args.job and args.tables and args.out):
        parser.error("JOB, TABLES and OUT are required")
    if args.job == "ingest_xml_dumps":
        if not args.titles:
            parser.error("ingest_xml_dumps needs --titles")
        spark = SparkSession.builder.appName("revlens ingest_xml_dumps").getOrCreate()
        ingest.ingest_xml_dumps(spark, args.tables, spark.read.parquet(args.titles), args.out, args.mode)
        print(args.out)
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"revlens {args.job}").getOrCreate()
    known[args.job](spark, args.tables).write.mode(args.mode).parquet(args.out)
    print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
