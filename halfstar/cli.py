"""Run any job from the command line: `python -m halfstar JOB --input DIR [--output DIR]`."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar.plans import (
    baselines,
    clusters,
    estimates,
    features,
    ingest,
    learners,
    lifecycle,
    profiles,
    quality,
    rankings,
    recommendations,
    report,
    scoring,
    splits,
    tuning,
    workflows,
)
from halfstar.session import build_session
from halfstar.sources.published import get_current_version, is_published, publish
from halfstar.streaming import jobs as streams

Job = Callable[..., DataFrame]

# spark-submit sets this variable in the Python process it launches.
SPARK_SUBMIT_ENV_VAR = "PYSPARK_GATEWAY_PORT"

JOB_MODULES = (
    workflows,
    report,
    ingest,
    quality,
    features,
    profiles,
    rankings,
    estimates,
    splits,
    baselines,
    tuning,
    scoring,
    lifecycle,
    learners,
    clusters,
    recommendations,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions in `modules` that accept `data_dir` and return a DataFrame, keyed by name."""
    jobs = {}
    for module in modules:
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(member)
                if (
                    "data_dir" in signature.parameters
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = member
    return jobs


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and publish its result to `results/<job>` under `--output`, or print it if that is not set."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    if args.model and "model_path" not in job_params:
        parser.error(f"{args.job} does not use a saved model")
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("halfstar").setLevel(logging.INFO)

    spark = build_session(f"halfstar {args.job}", args.master)
    data_dir = (
        get_current_version(spark, args.input)
        if is_published(spark, args.input)
        else args.input
    )
    job_kwargs = {"output_dir": args.output, "model_path": args.model}
    result = job(
        spark,
        data_dir,
        **{name: value for name, value in job_kwargs.items() if name in job_params},
    )
    if args.output:
        publish(result, f"{args.output}/results/{args.job}")
    else:
        result.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="halfstar",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    default_master = None if SPARK_SUBMIT_ENV_VAR in os.environ else "local[*]"
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds the inputs, or published model_tables",
    )
    parser.add_argument(
        "--output", help="folder for the result and whatever else the job writes"
    )
    parser.add_argument(
        "--model", help="saved model to use, for jobs that would otherwise fit one"
    )
    parser.add_argument(
        "--master",
        default=default_master,
        help="Spark master; by default spark-submit's, or this machine",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="report the progress of fits"
    )
    return parser
