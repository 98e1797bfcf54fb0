"""Command-line interface for running jobs."""

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from roadledger import jobs
from roadledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name in jobs.__all__:
            print(f"{name:40}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return
    if args.job not in jobs.__all__:
        parser.error(
            f"there is no job {args.job}; run without arguments to list the jobs"
        )
    if args.data is None:
        parser.error("--data is required")

    job = getattr(jobs, args.job)
    options = dict(args.options)
    if args.output:
        options["output_dir"] = args.output
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(set(options) - set(valid_options)):
        parser.error(
            f"{args.job} does not take {', '.join(unknown_options)}; it takes: {', '.join(valid_options) or 'nothing'}"
        )

    result_df = job(build_session(), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadledger", description="Run a job. Without arguments, list the jobs."
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", metavar="DIR", help="the folder of landed tables")
    parser.add_argument(
        "--output", metavar="DIR", help="where a job that writes files puts them"
    )
    parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the result to a new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="how many rows to show"
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        dest="options",
        type=_parse_option,
        action="append",
        default=[],
        help="a parameter of the job, as JSON or plain text",
    )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value
