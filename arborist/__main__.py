"""Run one job and write its result as Parquet.

    python -m arborist census.census_tree_rules /data/survey /reports/tree_rules
    python -m arborist streaming.census.stream_request_volume_hourly /data/survey /reports/hourly

The job is ``<module>.<function>`` under ``arborist.plans`` (or
``arborist.streaming`` when it starts with ``streaming.``); it is called with
the session and the input folder, and its DataFrame is written to the output
path. The session comes from ``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"expected <module>.<function>, got {name!r}")
    package = "arborist" if module.startswith("streaming.") else "arborist.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m arborist", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. census.census_tree_accuracy")
    parser.add_argument("folder", help="folder holding the input Parquet tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"arborist {args.job}").getOrCreate()
    job(spark, args.folder).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
