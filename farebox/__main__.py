"""Run one job from the command line and write its result as Parquet.

    python -m farebox warehouse.monthly_zone_revenue /data/trips --out /data/marts/revenue
    spark-submit --py-files farebox.zip farebox/__main__.py streams.pair_dropoff_sessions ...

The job is named ``module.function`` under ``farebox.jobs``; every job is a
function of (spark, tables_dir).  Without ``--out`` the first rows are
shown instead.
"""

from __future__ import annotations

import argparse
import importlib

from farebox.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under farebox.jobs")
    parser.add_argument("tables_dir", help="folder holding the raw tables as {name}.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"farebox.jobs.{module_name}"), func_name)
    spark = build_session(args.master)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
