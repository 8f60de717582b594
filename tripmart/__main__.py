"""Command line: run the monthly job, catch up a warehouse, or run one report.

    python -m tripmart run-month  --tables DIR --warehouse DIR --month 2023-03 [--resume]
    python -m tripmart run-month  --files DIR  --warehouse DIR --month 2023-03 [--resume]
    python -m tripmart catch-up   --tables DIR --warehouse DIR [--months 2023-01 2023-02]
    python -m tripmart report NAME --tables DIR [--out PATH]
    python -m tripmart gate       --warehouse DIR --month 2023-03
    python -m tripmart ingest     --files DIR  --warehouse DIR
    python -m tripmart checks     --warehouse DIR
    python -m tripmart loads      --warehouse DIR
    python -m tripmart sql QUERY  --warehouse DIR

On a cluster, submit it with ``spark-submit`` and set ``spark.checkpoint.dir``
to shared storage.
"""

from __future__ import annotations

import argparse
import json
import sys

from tripmart.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripmart", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-month", help="load, gate, build, publish and test one month")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder with the delivered tables")
    source.add_argument("--files", help="folder with monthly trip files and CSV lookups")
    run.add_argument("--warehouse", required=True)
    run.add_argument("--month", required=True)
    run.add_argument("--resume", action="store_true")
    cu = sub.add_parser("catch-up", help="bring a warehouse up to date with delivered months")
    cu.add_argument("--tables", required=True)
    cu.add_argument("--warehouse", required=True)
    cu.add_argument("--months", nargs="*")
    rep = sub.add_parser("report", help="run one report or job by name")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out")
    gate = sub.add_parser("gate", help="gate one loaded month; exits with 1 if it fails")
    gate.add_argument("--warehouse", required=True)
    gate.add_argument("--month", required=True)
    ingest = sub.add_parser("ingest", help="profile a folder's monthly files and load the new months")
    ingest.add_argument("--files", required=True)
    ingest.add_argument("--warehouse", required=True)
    checks = sub.add_parser("checks", help="every check of each month's latest run")
    checks.add_argument("--warehouse", required=True)
    loads = sub.add_parser("loads", help="rows replaced, rows loaded and the total of every load")
    loads.add_argument("--warehouse", required=True)
    sql = sub.add_parser("sql", help="query the silver and gold tables of a warehouse")
    sql.add_argument("query")
    sql.add_argument("--warehouse", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    from tripmart.plans import jobs, monthly_job, reports
    from tripmart.plans.inputs import FileInputs, TripInputs
    from tripmart.plans.warehouse import Warehouse
    from tripmart.sources.bronze import delivered_months, load_reports

    if args.command == "run-month":
        inputs = FileInputs(spark, args.files) if args.files else TripInputs(spark, args.tables)
        wh = Warehouse(spark, args.warehouse)
        result = monthly_job.run_month(spark, inputs, wh, args.month, resume=args.resume)
        print(json.dumps(result.__dict__))
        return 0 if result.gate_passed and not result.constraint_failures else 1
    if args.command == "catch-up":
        inputs, wh = TripInputs(spark, args.tables), Warehouse(spark, args.warehouse)
        months = args.months or delivered_months(inputs.raw())
        print(json.dumps({"passing": monthly_job.catch_up(spark, inputs, wh, months)}))
        return 0
    if args.command == "gate":
        try:
            monthly_job.gate(Warehouse(spark, args.warehouse), args.month)
        except monthly_job.GateFailed as failure:
            print(failure, file=sys.stderr)
            return 1
        return 0
    if args.command == "ingest":
        jobs.ingest_folder(spark, args.files, Warehouse(spark, args.warehouse)).show(500, truncate=False)
        return 0
    if args.command == "checks":
        report = monthly_job.check_report(Warehouse(spark, args.warehouse))
        report.orderBy("year_month", "stage", "table_name", "column_name", "check_name").show(
            10_000, truncate=False)
        return 0
    if args.command == "loads":
        for report in load_reports(spark, Warehouse(spark, args.warehouse).bronze_path):
            print(json.dumps(report.__dict__))
        return 0
    if args.command == "sql":
        monthly_job.publish(spark, args.warehouse)
        monthly_job.publish_checks(spark, args.warehouse)
        spark.sql(args.query).show(50, truncate=False)
        return 0
    job = getattr(reports, args.name, None) or getattr(jobs, args.name, None)
    if job is None or not callable(job):
        print(f"unknown report {args.name!r}", file=sys.stderr)
        return 2
    df = job(spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
