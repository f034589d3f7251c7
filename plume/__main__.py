"""Command line: run the impact job, or any single query, over a folder of study tables.

    python -m plume job --tables /data/study --out /data/out
    python -m plume files --register /data/register --model /data/Watersheds --tables /data/study --out /data/out
    python -m plume ingest --tables /data/study --out /data/register
    python -m plume upsert --batch /data/arrivals/2024-05.parquet --table /data/current_register
    python -m plume query impact_report --tables /data/study --out /data/out/impact_report
"""

from __future__ import annotations

import argparse
import json
import logging

from plume import config
from plume.plans import file_job, history, jobs, located, model, register, report, revisions
from plume.session import build_session
from plume.streaming import impact_stream, model_incremental, register_latest

QUERY_MODULES = (register, history, located, model, report, revisions, register_latest, model_incremental, impact_stream)


def _find(name: str):
    for module in QUERY_MODULES:
        function = getattr(module, name, None)
        if callable(function) and not name.startswith("_"):
            return function
    raise SystemExit(f"unknown query: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="plume")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="write the impact report CSV and its review tables")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--year", type=int, default=2023)
    job.add_argument("--scenario", default="v_dec_tbl_PAIC9")
    job.add_argument("--variant", default="yr")
    job.add_argument("--on-invalid", choices=("quarantine", "fail"), default="quarantine")
    job.add_argument("--proration", choices=config.PRORATION_MODES, default=config.STUDY_RULES.proration)
    job.add_argument("--match", choices=config.MATCH_MODES, default=config.STUDY_RULES.match)
    job.add_argument("--load-divisor", type=float, default=config.STUDY_RULES.load_divisor)
    job.add_argument("--nh4-factor", type=float, default=config.STUDY_RULES.nh4_factor)
    job.add_argument("--bod7-factor", type=float, default=config.STUDY_RULES.bod7_factor)
    files = sub.add_parser("files", help="write the reports of all years from register CSVs and model output files")
    files.add_argument("--register", required=True, help="folder of CSV files named by year, such as 2023.csv")
    files.add_argument("--model", required=True, help="folder of the model's subbasins")
    files.add_argument("--tables", required=True)
    files.add_argument("--out", required=True)
    ingest = sub.add_parser("ingest", help="write the typed register and its quarantine, all years")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--out", required=True)
    upsert = sub.add_parser("upsert", help="merge register rows into a persistent current register")
    upsert.add_argument("--batch", required=True, help="Parquet file or folder of register rows")
    upsert.add_argument("--table", required=True, help="folder of the current register table")
    query = sub.add_parser("query", help="run one query and write it as Parquet")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args()

    logging.basicConfig(level=logging.INFO)
    spark = build_session(args.master)
    if args.command == "job":
        rules = config.StudyRules(
            load_divisor=args.load_divisor,
            proration=args.proration,
            match=args.match,
            nh4_factor=args.nh4_factor,
            bod7_factor=args.bod7_factor,
        )
        counts = jobs.run_impact_job(
            spark, args.tables, args.out, args.year, args.scenario, args.variant, args.on_invalid, rules
        )
        print(json.dumps(counts))
    elif args.command == "files":
        print(json.dumps({"report_rows": file_job.report_from_files(spark, args.tables, args.register, args.model, args.out).count()}))
    elif args.command == "upsert":
        register_latest.upsert_register(spark, spark.read.parquet(args.batch), args.table)
        print(json.dumps({"rows": register_latest.read_register_table(spark, args.table).count()}))
    elif args.command == "ingest":
        print(json.dumps(jobs.run_register_ingest(spark, args.tables, args.out)))
    else:
        _find(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
