"""Run one model and write it as Parquet.

    python -m crestline MODEL --root RAW_FOLDER --out OUTPUT_FOLDER [--as-of 2026-07-01T00:00:00]

MODEL is any model of the workspace (for example `stg_shops`, `mart_shops`,
`funnel_progress`, `daily_revenue_ledger`); the output folder is replaced.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from crestline.plans.workspace import Workspace
from crestline.settings import Settings
from crestline.sources import sinks


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crestline", description="Build one model and write it as Parquet.")
    parser.add_argument("model")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet for every raw table")
    parser.add_argument("--out", required=True, help="output folder (replaced)")
    parser.add_argument("--as-of", default=None, help="run clock, ISO date-time (default: the settings' as_of)")
    args = parser.parse_args(argv)
    settings = Settings() if args.as_of is None else Settings(as_of=dt.datetime.fromisoformat(args.as_of))
    spark = SparkSession.builder.appName(f"crestline-{args.model}").getOrCreate()
    ws = Workspace(spark, args.root, settings)
    if not hasattr(type(ws), args.model):
        parser.error(f"unknown model {args.model!r}")
    sinks.overwrite(getattr(ws, args.model), args.out)


if __name__ == "__main__":
    main()
