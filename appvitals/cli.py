"""Command-line interface for running a single job, e.g. from a scheduler.

A job's keyword arguments are exposed as CLI options. Unlike in the library API, date defaults are
derived from the current time.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from appvitals.catalog import JOBS
from appvitals.functions.periods import DAY, floor_to_quarter_hour
from appvitals.session import build_session

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_OPTION_HELP = {
    "run_date": "the day of the run, which is still unfinished (default: today, UTC)",
    "run_instant": "the moment of the run (default: the last quarter hour, UTC)",
    "closed_until": "buckets that end later are still open (default: now)",
    "replay_until": "judge the ticks up to this moment and stop (default: follow the wall clock)",
    "examined_date": "the day to explain (default: yesterday, UTC)",
    "first_date": "the first day to process (default: the start of the logs)",
    "last_date": "the last day to process (default: the end of the logs)",
    "experiment_ids": "the experiments to process (default: all)",
    "target": "folder of the derived tables",
    "poll_seconds": "keep running and look for new files this often (default: stop when done)",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then print its result or write it to Parquet."""
    options = vars(build_parser(datetime.now(UTC)).parse_args(argv))
    job_name, data_dir, output_path, num_rows = (
        options.pop(name) for name in ("job", "data", "output", "show")
    )
    result_df = JOBS[job_name](build_session(), data_dir, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="appvitals", description="Run one analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data", required=True, help="raw tables: a folder or catalog:DB"
        )
        subparser.add_argument(
            "--output", help="save the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, now)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, now: datetime
) -> None:
    type_origin = get_origin(parameter.annotation)
    value_type = (
        get_args(parameter.annotation)[0] if type_origin else parameter.annotation
    )
    time_defaults = {
        "run_date": now.date(),
        "examined_date": now.date() - DAY,
        # Round down so a retry in the same quarter hour evaluates and publishes the same bucket.
        "run_instant": floor_to_quarter_hour(now),
        "replay_until": None,
        "closed_until": None if type_origin is UnionType else now,
    }
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_ARG_PARSERS.get(value_type, value_type),
        nargs="+" if type_origin is Sequence else None,
        required=parameter.name == "target",
        default=time_defaults.get(parameter.name, parameter.default),
        help=_OPTION_HELP.get(parameter.name, "(default: %(default)s)"),
    )
