"""The command line: list jobs and tables, run a job, or sync a service's tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluiceway import jobs
from sluiceway.jobs.support import utc
from sluiceway.operators.audit import row_counts
from sluiceway.packs import SERVICES
from sluiceway.sources.landing import Landing

# Job argument parsers, keyed by the type of the parameter's default value.
_ARG_PARSERS = {datetime: utc, int: int, type(None): str}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions in :mod:`sluiceway.jobs`, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(inspect.signature(member).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs_by_name[name] = member
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluiceway", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    subparsers.add_parser("tables", help="list the services' tables").set_defaults(
        command=_list_tables
    )

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder of landed tables")
    run_parser.add_argument(
        "--out", help="where a job that keeps tables puts them; name it again to resume"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job",
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run_parser.set_defaults(command=_run_job)

    sync_parser = subparsers.add_parser(
        "sync", help="bring a service's tables up to date"
    )
    sync_parser.add_argument("service", choices=sorted(SERVICES))
    sync_parser.add_argument("data_dir", help="the folder of landed tables")
    sync_parser.add_argument("out", help="the folder of the destination tables")
    sync_parser.add_argument("tables", nargs="*", help="by default all")
    sync_parser.set_defaults(command=_sync_service)

    options = parser.parse_args(argv)
    options.command(options)


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _list_tables(_options: argparse.Namespace) -> None:
    for service in SERVICES.values():
        for table in service.offered():
            print(
                f"{service.name:12} {table.name:32} {table.mode:17} {', '.join(table.keys)}"
            )


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    raw_args = dict(setting.partition("=")[::2] for setting in options.set) | (
        {"out": options.out} if options.out else {}
    )
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    if unsupported := sorted(
        name
        for name in raw_args
        if name not in defaults or type(defaults[name]) not in _ARG_PARSERS
    ):
        raise SystemExit(
            f"{options.job} takes no {', '.join(unsupported)} from the command line"
        )
    job_kwargs = {
        name: _ARG_PARSERS[type(defaults[name])](value)
        for name, value in raw_args.items()
    }
    result = job(_get_spark_session(), options.data_dir, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _sync_service(options: argparse.Namespace) -> None:
    service = SERVICES[options.service]
    if not service.offered():
        raise SystemExit(
            f"{service.name} takes its tables from the catalogue; run ingest_configured_services"
        )
    sync = service.sync(
        Landing(_get_spark_session(), options.data_dir), options.out, *options.tables
    )
    row_counts({name: sync.read(name) for name in sync.tables}).show(
        len(sync.tables), truncate=False
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("sluiceway").getOrCreate()
