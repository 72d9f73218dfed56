"""Run any job from the command line: ``python -m doordrop <job> <data folder> [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from importlib import import_module
from time import sleep
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from doordrop import plans, streaming
from doordrop.errors import JobError
from doordrop.plans.comparison import compare_runs, overall_parity
from doordrop.session import PREFERRED_SETTINGS

EXIT_OK, EXIT_REFUSED, EXIT_DIFFERENT = 0, 2, 3

# Aliases for the three most commonly used jobs.
_ALIASES = {"validate_uploads": "validate", "store_runs": "score", "measure_roi": "roi"}

# Job parameters exposed as CLI options, mapped to (type converter, help text).
_OPTIONS = {
    "output_dir": (str, "folder of the result stores"),
    "sheet": (str, "sheet to read instead of the first"),
    "known_scores": (str, "Parquet table of the scores to explain"),
    "upload_id": (int, "the upload to look up"),
    "store": (str, "name of a store, such as runs"),
    "run_store": (str, "folder of a run store to take the saved runs from"),
    "upload_ids": (
        lambda value: list(map(int, value.split(","))),
        "the runs to deliver, separated by commas",
    ),
    "original_store": (
        str,
        "folder of the run store with the original side of each pair",
    ),
    "current_store": (
        str,
        "folder of the run store with the current side; by default the same",
    ),
    "table": (str, "name of one of its tables"),
    "now": (
        datetime.fromisoformat,
        "UTC time at which leases are judged; by default the current time",
    ),
    "test_start": (
        datetime.fromisoformat,
        "campaigns from this time on test the model",
    ),
    "files": (str, "a file, a folder or a pattern"),
    "category": (str, "business category of the reports"),
    "preset": (str, "preset of the reports"),
    "job_spec": (str, "JSON with weights, filters and profile"),
    "parent_id": (
        int,
        "for campaign files, the file id of the report that they measure",
    ),
    "tokenizer_file": (str, "JSON file of the tokenizer"),
}

_LOG = logging.getLogger("doordrop")

Jobs = Mapping[str, Callable[..., DataFrame]]


def jobs(*modules: ModuleType) -> Jobs:
    """Discover public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name.

    Searches the direct-mail job modules by default.
    """
    modules = modules or tuple(
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doordrop", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(offered.items()):
        job_doc = inspect.getdoc(job)
        aliases = [_ALIASES[name]] if name in _ALIASES else []
        command = subparsers.add_parser(
            name, aliases=aliases, help=job_doc.splitlines()[0], description=job_doc
        )
        command.set_defaults(job=job, every=None)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if job.__module__.startswith(streaming.__name__):
            command.add_argument(
                "--every",
                type=float,
                metavar="SECONDS",
                help="keep running, at this interval",
            )
        for param in inspect.signature(job).parameters.values():
            if param.name in _OPTIONS:
                converter, help_text = _OPTIONS[param.name]
                flag = f"--{param.name.replace('_', '-')}"
                command.add_argument(
                    flag,
                    type=converter,
                    help=help_text,
                    required=param.default is param.empty,
                )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> int:
    """Run a job and return its exit code: 0 on success, 2 if a lookup fails, or 3 if compared runs differ."""
    parser = _build_parser(offered or jobs())
    args = parser.parse_args(argv)
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _OPTIONS and value is not None
    }
    if args.every and "output_dir" not in options:
        parser.error("--every needs --output-dir, where the job keeps its progress")
    logging.basicConfig(format="%(asctime)s %(message)s")
    _LOG.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"doordrop {args.job.__name__}").getOrCreate()
    for setting, value in PREFERRED_SETTINGS.items():
        spark.conf.set(setting, spark.conf.get(setting, value))
    try:
        result = args.job(spark, args.data_dir, **options)
        while args.every:
            sleep(args.every)
            args.job(spark, args.data_dir, **options)
    except (JobError, FileNotFoundError) as error:
        _LOG.error("%s", error)
        return EXIT_REFUSED
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=100)
    return (
        EXIT_DIFFERENT
        if args.job is compare_runs and not overall_parity(result).first().all_parity
        else EXIT_OK
    )
