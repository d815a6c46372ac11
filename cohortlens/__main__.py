"""Command line: ``python -m cohortlens <analysis> <input-folder> [--results DIR]``.

Runs one named analysis (for example ``publish_all_results``) over an input folder holding
``case_reports.parquet``, ``case_vaccines.parquet`` and ``case_symptoms.parquet`` and prints
up to 20 rows of its result. Publishing analyses write under ``--results`` (default: the
session's ``cohortlens.results.dir``, else ``<spark.checkpoint.dir>/cohortlens-results``).
"""

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("symptom_tables", "outcomes", "ingest", "publish", "audits", "trends", "signals",
                "clusters", "sketches", "refresh", "streams", "models", "timelines")


def find_analysis(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"cohortlens.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown analysis {name!r}")


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m cohortlens")
    parser.add_argument("analysis")
    parser.add_argument("folder")
    parser.add_argument("--results")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cohortlens {args.analysis}").getOrCreate()
    if args.results:
        spark.conf.set("cohortlens.results.dir", args.results)
    find_analysis(args.analysis)(spark, args.folder).show(20, truncate=False)


if __name__ == "__main__":
    main()
