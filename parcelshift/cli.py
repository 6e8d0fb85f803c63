"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from parcelshift import jobs, streaming
from parcelshift.jobs.study_folder import StudyFolder
from parcelshift.session import build_session
from parcelshift.settings import Study
from parcelshift.sources.tables import Sources

# Job parameters exposed as CLI options, mapped to their type converter and help text.
_OPTIONS = {
    "study": (Study.from_toml, "TOML file of study settings"),
    "output": (str, "folder for what the job saves"),
    "fact_folder": (str, "folder of Parquet files with order facts"),
    "mode": (str, "all, data or model"),
    "start": (date.fromisoformat, "first date"),
    "end": (date.fromisoformat, "last date"),
    "as_of": (date.fromisoformat, "the date taken as today"),
    "weeks_per_job": (int, "weeks to compute and commit together"),
    "files_per_batch": (int, "most files in a micro-batch"),
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all functions that take ``(spark, data, ...)`` and return a DataFrame, keyed by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                if (
                    list(signature.parameters)[:2] == ["spark", "data"]
                    and signature.return_annotation == "DataFrame"
                ):
                    jobs_by_name[name] = function
    return jobs_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="parcelshift", description="Measure what a change did to shipping cost."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(available_jobs().items()):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data", help="folder of Parquet source tables")
        command.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if (
            job.__module__.startswith(jobs.__name__)
            and "study" in inspect.signature(job).parameters
        ):
            command.add_argument(
                "--facts",
                help="output folder of a data run, to reuse the study's order facts",
            )
        for option, (converter, help_text) in _OPTIONS.items():
            if option in inspect.signature(job).parameters:
                flag = "--" + option.replace("_", "-")
                required = option == "study"
                command.add_argument(
                    flag,
                    type=converter,
                    required=required,
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelshift").setLevel(logging.INFO)
    spark = build_session()
    if previous_run_dir := options.pop("facts", None):
        facts = StudyFolder(spark, options["study"], previous_run_dir).saved_facts()
        options["data"] = Sources.of(spark, options["data"]).with_facts(facts)
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(50, truncate=False)
