"""Command line: run the whole batch pipeline with one command.

    python -m goldsmith run --raw /data/raw --lake /data/lake --leads /data/leads.parquet \
        [--jdbc-url jdbc:postgresql://db/analytics --jdbc-user u --jdbc-password p] [--cores 64]

Prints the stage report and exits with status 1 when a stage failed, so an
orchestrator can retry or alert. Reruns rebuild everything from the raw tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from goldsmith.plans.pipeline import end_to_end_run
from goldsmith.session import build_session
from goldsmith.sources.catalog import LEADS
from goldsmith.sources.csv import CsvSource
from goldsmith.sources.jdbc import JdbcTarget
from goldsmith.sources.tables import Lake, RawSource


def _input_bytes(spark: SparkSession, root: str) -> int:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="goldsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="Bronze, Silver, the quality gate and the gated marts")
    run.add_argument("--raw", required=True, help="folder with one Parquet file or folder per raw table")
    run.add_argument("--csv", action="store_true", help="the folder holds CSV files, nested at will, instead")
    run.add_argument("--lake", required=True, help="shared folder for the Bronze, Silver and Gold layers")
    run.add_argument("--leads", required=True, help="Parquet path of the leads table")
    run.add_argument("--jdbc-url", help="database to load the published marts into")
    run.add_argument("--jdbc-schema", default="gold")
    run.add_argument("--jdbc-user")
    run.add_argument("--jdbc-password")
    run.add_argument("--cores", type=int, default=8, help="cores the run will use, for sizing partitions")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if spark is None:
        probe = SparkSession.builder.getOrCreate()
        size = _input_bytes(probe, args.raw)
        spark = build_session("goldsmith-run", size, args.cores)
    leads = spark.read.schema(LEADS.schema).parquet(args.leads)
    target = None
    if args.jdbc_url:
        target = JdbcTarget(args.jdbc_url, args.jdbc_schema, args.jdbc_user, args.jdbc_password)
    raw = (CsvSource if args.csv else RawSource)(spark, args.raw)
    report = end_to_end_run(raw, Lake(args.lake.rstrip("/")), leads, target).collect()
    for row in report:
        print(f"{row['stage']:<24} {row['status']:<10} {'' if row['rows'] is None else row['rows']}")
    return 1 if any(r["status"] == "failed" for r in report) else 0


if __name__ == "__main__":
    sys.exit(main())
