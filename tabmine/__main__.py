"""Run one job from the command line.

    python -m tabmine grocery.grocery_basket_rules /data/folder --show 10
    python -m tabmine houses.typed_house_sales /data/folder --write /out/typed --format parquet

The job is named as ``<plans module>.<function>``; it reads the tables of the
data folder and its result is shown, written, or both.  With ``--master`` a
local session is started; otherwise the session comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module or not name:
        raise SystemExit(f"name a job as <module>.<function>, for example grocery.order_baskets, not {job!r}")
    return getattr(importlib.import_module(f"tabmine.plans.{module}"), name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabmine", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<plans module>.<function>, for example grocery.grocery_basket_rules")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--write", help="write the result to this path")
    parser.add_argument("--format", default="parquet", help="output format for --write")
    parser.add_argument("--master", help="start a session on this master, such as local[8]")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"tabmine {args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master).config("spark.sql.session.timeZone", "UTC")
    spark = builder.getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.write:
        result.write.mode("errorifexists").format(args.format).save(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
