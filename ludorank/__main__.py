"""Command-line runner: ``python -m ludorank <job> <data_dir> [--out PATH] [--show N]``.

``job`` names a job function ``<job>_job`` of ``ludorank.plans`` (for
example ``build_item_catalog`` or ``recommend_with_trained_model``). The
result is written as Parquet to ``--out`` (failing if it exists) or its first
rows are printed. The session comes from ``spark-submit`` or the local
defaults, with ``ludorank.session.RECOMMENDED_CONF`` applied where unset.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from ludorank.session import RECOMMENDED_CONF

JOB_MODULES = ["review_jobs", "model_jobs", "feed_jobs", "approx_jobs"]


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"ludorank.plans.{module}")
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ludorank", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"ludorank-{args.job}")
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None and not key.startswith("spark.ui"):
            spark.conf.set(key, value)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
