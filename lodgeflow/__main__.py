"""Command line for the batch jobs.

    python -m lodgeflow land  --source DIR --raw-root RAW [--format csv] [--replace] [--datasets ...]
    python -m lodgeflow clean --raw-root RAW --curated-root CUR [--database curated] [--datasets ...]
    python -m lodgeflow audit --raw-root RAW --curated-root CUR --report REPORT_DIR

On a cluster, ship the package with ``--py-files`` and run
``spark-submit lodgeflow/__main__.py clean ...``.

``land`` copies ``<source>/<name>.parquet`` tables, or headered CSV exports
``<source>/<name>.csv`` (a file or a folder), into the CSV raw zone. A later
export lands in place of the last one with ``--replace``; ``clean`` then merges
listings and calendar into their tables.
``clean`` runs the dataset jobs in order (stopping at the first failure),
and ``audit`` writes the audit report and the verdicts as Parquet under
``REPORT_DIR`` and prints the verdicts. Session settings (including
``spark.checkpoint.dir``) come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lodgeflow.plans.audit import run_audit, run_gates
from lodgeflow.plans.etl import Warehouse, read_table, run_all
from lodgeflow.plans.specs import SPECS
from lodgeflow.sources.csv import land_raw_csv, scan_raw_csv


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lodgeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="copy raw tables into the CSV raw zone")
    land.add_argument("--source", required=True)
    land.add_argument("--raw-root", required=True)
    land.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    land.add_argument("--replace", action="store_true", help="take the place of an earlier export")
    land.add_argument("--datasets", nargs="+", default=["listings", "calendar", "reviews"])
    for name in ("clean", "audit"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--raw-root", required=True)
        cmd.add_argument("--curated-root", required=True)
        cmd.add_argument("--database", default="curated")
        cmd.add_argument("--datasets", nargs="+", default=["listings", "calendar"])
        if name == "audit":
            cmd.add_argument("--report", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"lodgeflow-{args.command}").getOrCreate()
    if args.command == "land":
        for name in args.datasets:
            if args.format == "csv":
                spec = SPECS[name]
                export = scan_raw_csv(spark, args.source, f"{name}.csv", spec.columns, keep_nulls=True)
            else:
                export = spark.read.parquet(f"{args.source.rstrip('/')}/{name}.parquet")
            land_raw_csv(export, args.raw_root, name, args.replace)
        return 0
    warehouse = Warehouse(args.raw_root, args.curated_root, args.database)
    specs = [SPECS[name] for name in args.datasets]
    if args.command == "clean":
        for result in run_all(spark, specs, warehouse):
            print(f"{result.dataset}: wrote {result.path}")
        return 0
    pairs = []
    for spec in specs:
        curated = read_table(spark, warehouse, spec.table)
        if curated is None:
            raise FileNotFoundError(f"{spec.table} has no complete version under {args.curated_root}")
        pairs.append((spec, scan_raw_csv(spark, args.raw_root, spec.name, spec.columns), curated,
                      scan_raw_csv(spark, args.raw_root, spec.name, spec.columns, keep_nulls=True)))
    report = run_audit(spark, pairs)
    report.write.mode("errorifexists").parquet(f"{args.report.rstrip('/')}/report")
    written = spark.read.parquet(f"{args.report.rstrip('/')}/report")
    gates = run_gates(written)
    gates.write.mode("errorifexists").parquet(f"{args.report.rstrip('/')}/gates")
    verdicts = spark.read.parquet(f"{args.report.rstrip('/')}/gates").orderBy("dataset", "gate").collect()
    for row in verdicts:
        print(f"{row.dataset} {row.gate}: {'FAIL' if row.status else 'pass'} ({row.failed_checks} failed)")
    return 1 if any(row.status for row in verdicts) else 0


if __name__ == "__main__":
    raise SystemExit(main())
