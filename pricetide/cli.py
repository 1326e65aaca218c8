"""The command line: list the jobs, or run one of them."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pricetide import plans, streaming
from pricetide.plans.run import Run
from pricetide.plans.sites import get_failed_sites, of_site, run_all_sites
from pricetide.session import build_session
from pricetide.settings import DEFAULT_SITES, Sites
from pricetide.sources.inbox_folder import with_inbox_folder
from pricetide.sources.tables import Source, Tables

_MAX_DISPLAY_ROWS = 20


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the job packages that require only `spark` and `source`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and _get_required_params(function) == [
                    "spark",
                    "source",
                ]:
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    job = jobs[arguments.job]
    job_kwargs = _build_job_kwargs(job, arguments, parser)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricetide").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    result = job(spark, _build_source(spark, job, arguments), **job_kwargs)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    if job is run_all_sites:
        return int(
            bool(get_failed_sites(result, job_kwargs.get("sites", DEFAULT_SITES)))
        )
    return 0


def _build_parser(jobs: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricetide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    run_parser.add_argument(
        "--inbox", help="folder with a subfolder of delivered files per site"
    )
    run_parser.add_argument(
        "--output", help="folder of the tables to maintain, or to report on"
    )
    run_parser.add_argument("--settings", help="TOML file with the sites' settings")
    run_parser.add_argument(
        "--site", help="take only this site's files, and its settings"
    )
    run_parser.add_argument(
        "--run-at", type=_instant, help="time of the run to retry; by default now"
    )
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder, not the screen"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    return parser


def _build_job_kwargs(
    job: Callable, arguments: argparse.Namespace, parser: argparse.ArgumentParser
) -> dict:
    """Build the job's keyword arguments, rejecting CLI options that the job would ignore."""
    job_params = inspect.signature(job).parameters
    option_support = {
        "site": arguments.inbox or not _is_streaming_job(job),
        "run_at": _writes_output(job),
        "settings": _writes_output(job) or "settings" in job_params,
    }
    for name, is_supported in option_support.items():
        if getattr(arguments, name) and not is_supported:
            parser.error(
                f"--{name.replace('_', '-')} does not apply to {arguments.job}"
            )
    job_kwargs = (
        {"output_dir": arguments.output, "run_at": arguments.run_at}
        if _writes_output(job)
        else {}
    )
    if arguments.settings and "sites" in job_params:
        job_kwargs["sites"] = Sites.load(arguments.settings)
    elif arguments.settings:
        job_kwargs["settings"] = Sites.load(arguments.settings).settings(arguments.site)
    return job_kwargs


def _build_source(
    spark: SparkSession, job: Callable, arguments: argparse.Namespace
) -> Source:
    if _is_streaming_job(job) and not arguments.inbox:
        return arguments.tables
    tables = Tables.open(spark, arguments.tables)
    if arguments.inbox:
        tables = with_inbox_folder(
            spark, tables, arguments.inbox, _is_streaming_job(job)
        )
    if arguments.site:
        tables = of_site(tables, arguments.site)
    if arguments.output and not _writes_output(job):
        tables = Run.open(
            spark, tables, output_dir=arguments.output
        ).store.current_tables()
    return tables


def _is_streaming_job(job: Callable) -> bool:
    return job.__module__.startswith(streaming.__name__)


def _writes_output(job: Callable) -> bool:
    return bool({"options", "output_dir"} & inspect.signature(job).parameters.keys())


def _get_required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        p.name
        for p in parameters
        if p.default is p.empty and p.kind is not p.VAR_KEYWORD
    ]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
