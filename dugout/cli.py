"""Command-line interface with one subcommand per job and one flag per job option."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from dugout.curation.stepwise import STEPS, etl_step
from dugout.errors import DataError
from dugout.ingest.gaps import fill_coverage_gaps
from dugout.ingest.scope import REQUIRED_TEAM_FIELDS, Scope
from dugout.jobs import JOBS
from dugout.plans.builds import LeagueRepairOptions
from dugout.session import build_session
from dugout.sources.client import HttpClient
from dugout.sources.service import LiveService
from dugout.streaming.runner import StreamOptions

COMMANDS = JOBS | {"etl_step": etl_step, "fill_coverage_gaps": fill_coverage_gaps}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and show or save its result. Returns exit code 1 on a ``DataError``."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = COMMANDS[args["job"]]
    try:
        job_kwargs = _get_job_kwargs(job, args)
    except ValueError as error:
        parser.error(str(error))
    try:
        result = job(spark or build_session(f"dugout {args['job']}"), **job_kwargs)
        if "save" in args:
            result.write.parquet(args["save"])
        else:
            result.show(args["show"], truncate=60)
    except DataError as error:
        print(f"{args['job']} stopped: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands from job signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="dugout", description="Run a Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        parameters = inspect.signature(job).parameters
        for parameter in parameters.values():
            _add_cli_argument(subparser, parameter)
        if {"scope", "repairs"} & set(parameters):
            subparser.add_argument(
                "--current-season", type=int, help="the year that is being played"
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def _add_cli_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    add = subparser.add_argument
    required = parameter.default is parameter.empty
    match parameter.name:
        case "data_dir":
            add(
                "data_dir",
                nargs=None if required else "?",
                help="folder of NAME.parquet tables",
            )
        case "out_dir":
            add(
                "--out",
                dest="out_dir",
                required=required,
                help="folder for the job's tables",
            )
        case "step":
            add("step", choices=STEPS)
        case "strict":
            add(
                "--strict",
                action="store_true",
                help="stop at bad data instead of reporting it",
            )
        case "service":
            add(
                "--base-url",
                required=required,
                help="scheme and host of the live service",
            )
            add(
                "--interval-seconds",
                type=float,
                help="time between two requests (default: 1)",
            )
            add("--lanes", type=int, help="tasks that share the sending (default: 4)")
        case "scope":
            for dataset in ("season", "division", "team"):
                add(
                    f"--{dataset}-years", type=_parse_year_range, metavar="FIRST[-LAST]"
                )
            add(
                "--sport-id",
                type=int,
                help="narrow seasons, divisions and teams to one sport",
            )
            add(
                "--extra-sport-ids", type=int, nargs="*", help="sports to ask for by id"
            )
            add(
                "--team-fields",
                type=_parse_team_fields,
                help="JSON fields with commas, or 'needed'",
            )
            for dataset in ("sports", "leagues"):
                add(
                    f"--{dataset}-params",
                    type=_parse_params,
                    metavar="NAME=VALUE[&...]",
                )
        case "repairs":
            add(
                "--shared-sort-order",
                metavar="REGEX",
                help="leagues to move one place down",
            )
        case "options":
            add("--every", help="keep running with this pause, such as '1 minute'")
            add("--max-files", type=int, help="files per micro-batch")
            add(
                "--table-buckets",
                type=int,
                help="parts of a new table that keys are sought in",
            )
        case name if isinstance(parameter.default, int | float):
            flag = "--" + name.replace("_", "-")
            add(
                flag, type=type(parameter.default), help=f"default: {parameter.default}"
            )


def _get_job_kwargs(
    job: Callable[..., DataFrame], args: dict[str, object]
) -> dict[str, object]:
    def build_config(config_cls: type) -> object:
        return config_cls(
            **{f.name: args[f.name] for f in fields(config_cls) if f.name in args}
        )

    config_classes = {
        "scope": Scope,
        "repairs": LeagueRepairOptions,
        "options": StreamOptions,
    }
    values = args | {
        name: build_config(config_cls) for name, config_cls in config_classes.items()
    }
    if "base_url" in args:
        values["service"] = LiveService(build_config(HttpClient))
    elif "data_dir" not in args:
        raise ValueError("give a data folder or --base-url")
    return {
        name: values[name]
        for name in inspect.signature(job).parameters
        if name in values
    }


def _parse_params(text: str) -> dict[str, str]:
    return dict(parse_qsl(text, strict_parsing=True))


def _parse_team_fields(text: str) -> Sequence[str]:
    return REQUIRED_TEAM_FIELDS if text == "needed" else text.split(",")


def _parse_year_range(text: str) -> range:
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise argparse.ArgumentTypeError("the first year lies after the last")
    return years
