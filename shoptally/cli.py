"""The `shoptally <job> <data_dir> [options]` CLI. Options are derived from the job's signature."""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args

from shoptally.catalog import Job, all_jobs
from shoptally.errors import InputError, ShopError
from shoptally.session import build_session
from shoptally.streaming.runner import TriggerConfig

_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

# Help text for shared options. Job-specific options are documented in the job's docstring.
_HELP = {
    "data_dir": "an export, or the target of an earlier job",
    "target": "the folder to publish to; pass the same one again to resume or to add to it",
    "as_of": "the instant that counts as now, in UTC unless it names a zone",
    "tenant_id": "see only the rows of this tenant, who must be active",
    "audited": "record every write to an order in the audit trail",
    "strict": "end with status 1 and the lowest code if a test fails",
    "cutoff": "the instant before which data is learned from, or archived",
    "refit": "fit a new model, rather than use the one in the target",
    "files_per_batch": "take this many files at a time, oldest first",
    "poll_seconds": "keep running, and look for new files this often",
    "wait_seconds": "in streams that decide in order, let rows wait this long for stragglers",
}


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        type_args = get_args(parameter.annotation) or [parameter.annotation]
        arg_type = next(
            candidate for candidate in type_args if candidate is not NoneType
        )
        option = f"--{name.replace('_', '-')}"
        default_help = "" if parameter.default is None else " (default: %(default)s)"
        kwargs = {
            "default": parameter.default,
            "help": _HELP.get(name, "") + default_help,
        }
        if name == "spark":
            continue
        if arg_type is TriggerConfig:
            _add_arguments(parser, TriggerConfig)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                name,
                type=_ARGUMENT_PARSERS.get(arg_type, arg_type),
                help=_HELP.get(name),
            )
        elif arg_type is bool:
            parser.add_argument(option, action=argparse.BooleanOptionalAction, **kwargs)
        else:
            parser.add_argument(
                option, type=_ARGUMENT_PARSERS.get(arg_type, arg_type), **kwargs
            )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptally", description="Run one of the shop's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        _add_arguments(command, job)
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
        )
        command.add_argument(
            "--descending", action="store_true", help="reverse that order"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job and return the exit code: 1 for rejected input or a failed test, otherwise 0."""
    jobs = jobs or all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, order_by, descending, num_rows = map(
        args.pop, ("job", "output", "order_by", "descending", "show")
    )
    trigger_args = {
        f.name: args.pop(f.name)
        for f in dataclasses.fields(TriggerConfig)
        if f.name in args
    }
    if trigger_args:
        args["pace"] = TriggerConfig(**trigger_args)
    try:
        result_df = jobs[job_name](build_session(), **args)
    except (ShopError, InputError) as error:
        print(error, file=sys.stderr)
        return 1
    if order_by:
        result_df = result_df.orderBy(order_by, ascending=not descending)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)
    return 0
