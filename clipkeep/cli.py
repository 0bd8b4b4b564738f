"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from clipkeep.jobs import JOBS
from clipkeep.rules import Rules
from clipkeep.session import build_session
from clipkeep.sources.store import FORMAT_OPTIONS, publish

DEFAULT_SHOW_ROWS = 20


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the named job, then write its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, input_dir, result_dir, result_format = (
        options.pop(name) for name in ("job", "input", "result", "result_format")
    )
    spark = build_session()
    result_df = jobs[job_name](spark, input_dir, **options)
    if result_dir:
        publish(result_df, result_dir, result_format)
    else:
        result_df.show(DEFAULT_SHOW_ROWS, truncate=60)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's parameters."""
    parser = argparse.ArgumentParser(prog="clipkeep", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument(
            "--result", help="a folder in which to store the returned rows"
        )
        subparser.add_argument(
            "--result-format", choices=FORMAT_OPTIONS, default="parquet"
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "out_dir":
            kwargs = {"required": True, "help": "the folder for the job's outputs"}
        elif name == "rules":
            kwargs = {
                "type": _load_rules,
                "help": "a JSON file with overrides of the rule lists",
            }
        else:
            kwargs = {"type": type(parameter.default), "help": "default: %(default)s"}
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=parameter.default, **kwargs
        )


def _load_rules(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text("utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
