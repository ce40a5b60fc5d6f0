"""Command-line interface with one subcommand per job. Options are derived from the job's keyword arguments."""

import argparse
import inspect
import logging
import os
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from quotemill.catalog import STREAMING_JOBS, JOBS, Job
from quotemill.plans.census.delivery import OutputOptions
from quotemill.session import get_cli_session
from quotemill.sinks.database import Database

# Read from the environment, because command lines show up in process lists and logs.
PASSWORD_ENV_VAR = "QUOTEMILL_JDBC_PASSWORD"

_DESCRIPTION = "Analyse wholesale market price quotes."
_QUOTE_JOBS = JOBS | STREAMING_JOBS
_PREVIEW_ROWS = 20
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}
_HELP = {
    "source": "UTF-8 text files (a file, folder or glob), or a data folder",
    "data_dir": "the folder that holds the input tables",
    "inbox": "the folder in which files land",
    "province_list": "the province list, if it is not in the data folder",
    "analyses": "the analyses to run (default: all eleven)",
    "tables": "the result table of each analysis (default: its name)",
    "target": "a new folder for the Parquet table",
    "folder": "the folder to write to",
    "store": "the folder that keeps the job's tables between runs",
    "every": "keep running and look for files at this interval, such as '1 minute'",
    "batch_bytes": "about the most bytes of files to take in one batch (default: all that wait)",
    "run_id": "names this run; repeat it to finish a run that stopped",
    "strict": "fail on an unreadable price before anything is written",
    "text_files": "the inbox holds text files and not Parquet files",
}


def build_parser(
    jobs: Mapping[str, Job] = _QUOTE_JOBS, purpose: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="quotemill", description=purpose)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected in ``args``, then save or preview its result."""
    path_param, *option_params = _get_job_parameters(args.job)
    job_kwargs = {param.name: _get_option_value(param, args) for param in option_params}
    result_df = args.job(spark, getattr(args, path_param.name), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    elif not args.quiet and not getattr(args, "print_all", False):
        result_df.show(_PREVIEW_ROWS, truncate=60)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = _QUOTE_JOBS,
    purpose: str = _DESCRIPTION,
) -> None:
    """Parse the command line and run one job in its own Spark session."""
    args = build_parser(jobs, purpose).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    with get_cli_session() as spark:
        run(spark, args)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's input path and option parameters, skipping the Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    path_param, *option_params = _get_job_parameters(job)
    parser.add_argument(path_param.name, help=_HELP[path_param.name])
    for param in option_params:
        if param.annotation is OutputOptions:
            _add_database_arguments(parser)
            parser.add_argument(
                "--table",
                help="the result table to append to (default: the job's name)",
            )
            parser.add_argument(
                "--print-all",
                action="store_true",
                help="print every row, and not just a preview",
            )
        elif param.annotation == Database | None:
            _add_database_arguments(parser)
        else:
            required = param.default is param.empty
            parser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=required,
                default=None if required else param.default,
                help=_HELP.get(param.name, "default: %(default)s"),
                **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the returned rows to a new Parquet table"
    )
    parser.add_argument("--quiet", action="store_true", help="print no preview")


def _add_database_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", help="the database for the results")
    parser.add_argument(
        "--jdbc-user", help=f"its user; the password is taken from ${PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--jdbc-option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="a further option of Spark's JDBC source",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _get_option_value(param: inspect.Parameter, args: argparse.Namespace) -> Any:
    if param.annotation is OutputOptions:
        return OutputOptions(
            echo=args.print_all, database=_build_database_config(args), table=args.table
        )
    if param.annotation == Database | None:
        return _build_database_config(args)
    return getattr(args, param.name)


def _build_database_config(args: argparse.Namespace) -> Database | None:
    if args.jdbc_url is None:
        return None
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(args.jdbc_url, args.jdbc_user, password, dict(args.jdbc_option))
