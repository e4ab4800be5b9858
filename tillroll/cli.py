"""Command-line interface with one subcommand per job and one option per keyword-only job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from tillroll.errors import RunFailedError
from tillroll.plans import Job, all_jobs
from tillroll.runtime.session import build_session

log = logging.getLogger(__name__)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the parser for `jobs` (the warehouse jobs by default), using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "data_dir", help="the folder of the input tables, or a published warehouse"
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows of the result to print; 0 leaves it uncomputed",
    )
    subparser.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(
                option, required=True, type=_parse_json_argument, help="JSON"
            )
        elif isinstance(default, bool):
            subparser.add_argument(
                option, default=default, action=argparse.BooleanOptionalAction
            )
        elif parameter.annotation.startswith("str"):
            subparser.add_argument(
                option, default=default, help=default and f"default: {default}"
            )
        else:
            subparser.add_argument(
                option,
                default=default,
                type=_parse_json_argument,
                help=f"JSON; default: {json.dumps(default)}",
            )


def _parse_json_argument(text: str) -> Any:
    try:
        return json.loads(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a number, list or object in JSON"
        ) from None


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in `argv`. Exits with status 2 on an invalid argument and 1 on any other failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, rows_to_show, output_path = map(
        options.pop, ["job", "data_dir", "show", "output"]
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    if "target" in options and not options["target"]:
        log.warning(
            "without --target this is a trial run: whatever it writes is discarded at the end"
        )

    try:
        result = job(build_session(), data_dir, **options)
    except RunFailedError as error:
        log.error("%s", error)
        raise SystemExit(error.exit_code) from error
    if output_path:
        result.write.parquet(output_path)
    elif rows_to_show:
        result.show(rows_to_show)
