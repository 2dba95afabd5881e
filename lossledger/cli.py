"""Command-line interface with one subcommand per job and each job's options exposed as flags."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from lossledger import plans
from lossledger.operators.images import Recognizer
from lossledger.session import build_session
from lossledger.sources.database import DatabaseLayout, DatabaseSettings
from lossledger.storage import Output

Job = Callable[..., DataFrame]

_HELP = {
    "output": "folder for the job's tables",
    "warehouse": "warehouse folder to change; without it the job is a dry run on a copy",
    "database": "JDBC url; set LOSSLEDGER_DB_USER and LOSSLEDGER_DB_PASSWORD",
    "books": "folder in which loads of this database keep its keys and finished pages",
    "rebuild": "read the whole log again, and report where the index was wrong",
    "layout": "JSON object with any of schema, tables, columns and generated_ids",
    "headers": "the header line, with ';' between its fields",
    "folder": "folder of raw files to read instead of the table",
    "formats": "which files of the picture table are read: bmp, or all",
    "inbox": "folder in which new rows arrive; without it the archive is replayed",
    "as_of": "last valid day of a loss",
    "recognizer": "function from a picture to its text, as module:name",
}


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in :mod:`lossledger.plans`, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for module_info in modules
        for name, job in find_module_jobs(
            importlib.import_module(module_info.name)
        ).items()
    }


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public ``job(spark, source, **options)`` functions defined in a module, keyed by name."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public_definition = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_public_definition and inspect.getfullargspec(function).args == [
            "spark",
            "source",
        ]:
            jobs[name] = function
    return jobs


def build_parser(
    jobs: Mapping[str, Job] | None = None, program: str = "lossledger"
) -> argparse.ArgumentParser:
    """Build a parser whose namespace contains ``job``, ``source``, ``master``, ``show`` and the job's options."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or find_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="folder with the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print (default: 20)",
        )
        type_hints = {"output": str, **typing.get_type_hints(job)}
        for option, default in {"output": None, **(job.__kwdefaults__ or {})}.items():
            _add_option(subparser, option, type_hints[option], default)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    program: str = "lossledger",
) -> None:
    """Run a job. If it has no ``output`` option, ``--output`` writes its result to a table named after the job."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    job, source, master, show_rows = (
        options.pop(name) for name in ("job", "source", "master", "show")
    )
    output_dir = (
        None if "output" in (job.__kwdefaults__ or {}) else options.pop("output")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lossledger").setLevel(logging.INFO)

    spark = build_session(master)
    result_df = job(spark, source, **options)
    if output_dir:
        result_df = Output(spark, output_dir).table(job.__name__, result_df)
    if show_rows:
        result_df.show(show_rows, truncate=60)


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: object, default: object
) -> None:
    option_type = (
        typing.get_args(type_hint)[0] if isinstance(type_hint, UnionType) else type_hint
    )
    converters = {
        date: date.fromisoformat,
        DatabaseSettings: _database,
        DatabaseLayout: lambda text: DatabaseLayout(**json.loads(text)),
        Recognizer: pkgutil.resolve_name,
        Sequence[str]: lambda text: text.split(";"),
    }
    default_text = (
        "" if default is None or callable(default) else f"(default: {default})"
    )
    help_text = f"{_HELP.get(name, '')} {default_text}".strip()
    parse_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if option_type is bool
        else {"type": converters.get(option_type, option_type)}
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **parse_kwargs
    )


def _database(url: str) -> DatabaseSettings:
    try:
        return DatabaseSettings(
            url,
            os.getenv("LOSSLEDGER_DB_USER", ""),
            os.getenv("LOSSLEDGER_DB_PASSWORD", ""),
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
