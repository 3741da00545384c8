"""Command line: run the weekly plans or any catalogue job with spark-submit.

    spark-submit --py-files paperlake.zip paperlake/cli.py weekly-refresh \\
        --raw s3a://lake/raw --lake s3a://lake --warehouse s3a://lake/warehouse --as-of 2023-01-01
    python -m paperlake job papers_per_framework --catalogue /data/catalogue --out /data/out

Each command resolves its cut-off once and prints a small JSON summary.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from paperlake import jobs
from paperlake.config import build_session
from paperlake.plans import ingest, lake, warehouse

JOB_NAMES = sorted(name for name, value in vars(jobs).items()
                   if callable(value) and not name.startswith("_")
                   and name not in {"raw", "papers", "links", "datasets", "new_work_dir",
                                    "read_lake_table"} and getattr(value, "__module__", "") == jobs.__name__)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="paperlake", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("ingest-records", help="land staged dump records into a lake")
    c.add_argument("--records", required=True, help="Parquet table of staged dump records")
    c.add_argument("--lake", required=True)
    c.add_argument("--skip-complete", action="store_true")

    c = sub.add_parser("ingest-files", help="land whole JSON dump files into a lake")
    c.add_argument("--dumps", required=True, help="folder of <dump>.json.gz files")
    c.add_argument("--names", nargs="+", required=True)
    c.add_argument("--lake", required=True)
    c.add_argument("--skip-existing", action="store_true")

    c = sub.add_parser("curate", help="clean a raw zone into a processed zone")
    c.add_argument("--raw", required=True)
    c.add_argument("--processed", required=True)
    c.add_argument("--passthrough", action="store_true", help="copy tables a cleaner cannot read")

    c = sub.add_parser("build-warehouse", help="build the five marts from a processed zone")
    c.add_argument("--processed", required=True)
    c.add_argument("--warehouse", required=True)
    c.add_argument("--as-of", default=None)

    c = sub.add_parser("weekly-refresh", help="curate, build the marts and count, one cut-off")
    c.add_argument("--raw", required=True)
    c.add_argument("--lake", required=True)
    c.add_argument("--warehouse", required=True)
    c.add_argument("--as-of", default=None)

    c = sub.add_parser("job", help="run one catalogue job and write its result as Parquet")
    c.add_argument("name", choices=JOB_NAMES)
    c.add_argument("--catalogue", required=True, help="folder of the raw catalogue tables")
    c.add_argument("--out", required=True)
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    if args.command == "ingest-records":
        statuses = ingest.ingest_dumps(spark, spark.read.parquet(args.records), args.lake,
                                       skip_complete=args.skip_complete)
        counts = statuses.groupBy("status").count().collect()
        return {"statuses": {r["status"]: r["count"] for r in counts}}
    if args.command == "ingest-files":
        report = ingest.ingest_dump_files(spark, args.dumps, args.names, args.lake,
                                          skip_existing=args.skip_existing)
        return {"tables": [r.asDict() for r in report.collect()]}
    if args.command == "curate":
        report = lake.curate_lake(spark, args.raw, args.processed,
                                  on_error="passthrough" if args.passthrough else "raise")
        return {"tables": [r.asDict() for r in report.collect()]}
    if args.command == "build-warehouse":
        sizes = warehouse.build_warehouse(spark, args.processed, args.warehouse, args.as_of)
        return {"marts": {r["mart"]: r["n_rows"] for r in sizes.collect()}}
    if args.command == "weekly-refresh":
        counts = warehouse.weekly_refresh(spark, args.raw, args.lake, args.warehouse, args.as_of)
        counts.write.mode("overwrite").parquet(f"{args.warehouse.rstrip('/')}/dashboard_counts")
        return {"dashboard_counts": f"{args.warehouse.rstrip('/')}/dashboard_counts"}
    result = getattr(jobs, args.name)(spark, args.catalogue)
    result.write.mode("overwrite").parquet(args.out)
    return {"job": args.name, "out": args.out}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parser().parse_args(argv)
    session = spark or build_session(f"paperlake-{args.command}")
    summary = run(args, session)
    print(json.dumps(summary, default=str))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
