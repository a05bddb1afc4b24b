"""CLI entry point: ``python -m foldwise JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from foldwise.plans.catalog import DEFAULT_JOB, all_jobs
from foldwise.runtime.session import build_session
from foldwise.sources.outputs import JobOutput


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse command-line arguments and run the selected job.

    If ``jobs`` is given, it replaces the built-in passenger and digit jobs, and its first entry is
    the default.
    """
    jobs, default_job = (jobs, next(iter(jobs))) if jobs else (all_jobs(), DEFAULT_JOB)
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Run a query or job on Spark."
    )
    parser.add_argument(
        "job", nargs="?", default=default_job, choices=jobs, metavar="JOB"
    )
    parser.add_argument("--input", help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder for the result and all else that the job writes"
    )
    parser.add_argument(
        "--model", help="folder of a saved model, for the jobs that only score"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--list", action="store_true", help="describe all queries and jobs"
    )
    args = parser.parse_args(argv)

    if args.list:
        for name, job in jobs.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    dirs = {"output_dir": args.output, "model_dir": args.model}
    dirs = {
        name: dirs[name] for name in inspect.signature(job).parameters.keys() & dirs
    }
    if not args.input:
        parser.error("--input is required")
    if "model_dir" in dirs and not args.model:
        parser.error(f"{args.job} needs --model")
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result_df = job(spark, args.input, **dirs)
    if args.output:
        path = JobOutput(spark, args.output).replaceable_path("result")
        result_df.write.parquet(path, mode="overwrite")
        result_df = spark.read.parquet(path)
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
