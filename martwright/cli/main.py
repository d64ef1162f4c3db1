"""Reading the arguments, logging as JSON, and turning expected failures into an exit code."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from martwright.cli import commands
from martwright.jobs.daily_run import DailyRun, RunFailed
from martwright.jobs.refresh import STEPS
from martwright.landing.deliveries import MissingInputs
from martwright.model import SHOP, Model
from martwright.quality.checks import ChecksFailed
from martwright.session import start_session
from martwright.storage.warehouse import Warehouse

log = logging.getLogger("martwright")

AddCommand = Callable[[Callable], argparse.ArgumentParser]

STAGED_HELP = "a folder of staged Parquet tables to read in place of the warehouse"


class JsonLinesFormatter(logging.Formatter):
    """One JSON object per log record, with everything passed as ``extra`` as a field of its own."""

    BUILT_IN = {*vars(logging.makeLogRecord({})), "message"}

    def format(self, record: logging.LogRecord) -> str:
        at = datetime.fromtimestamp(record.created, UTC).isoformat(
            timespec="milliseconds"
        )
        fields = {
            name: value
            for name, value in vars(record).items()
            if name not in self.BUILT_IN
        }
        return json.dumps(
            {
                "at": at,
                "level": record.levelname,
                "event": super().format(record),
                **fields,
            },
            default=str,
        )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if inputs are missing or a task or check fails."""
    options = vars(_build_parser().parse_args(arguments))
    handler = logging.StreamHandler()
    handler.setFormatter(JsonLinesFormatter())
    log.addHandler(handler)
    log.setLevel(options.pop("log_level"))
    try:
        warehouse = Warehouse(
            start_session(), options.pop("warehouse"), options.pop("prefix")
        )
        options.pop("command")(warehouse, **options)
        return 0
    except (MissingInputs, ChecksFailed, RunFailed) as failure:
        log.error(str(failure))
        return 1
    finally:
        log.removeHandler(handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Build, check and read the retail mart."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the staging and mart tables"
    )
    parser.add_argument(
        "--prefix", default="", help="a prefix for the two namespaces, such as dev_"
    )
    parser.add_argument(
        "--log-level", type=str.upper, default=os.environ.get("LOG_LEVEL", "INFO")
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable) -> argparse.ArgumentParser:
        added = choices.add_parser(
            function.__name__,
            help=_get_help_summary(function),
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        return added

    _add_build_commands(command)
    _add_read_commands(command)
    _add_update_commands(command)
    return parser


def _add_build_commands(command: AddCommand) -> None:
    refresh = command(commands.refresh)
    daily = command(commands.daily)
    build = command(commands.build)
    describe = command(commands.describe)
    refresh.add_argument("--step", choices=STEPS, default="all")
    refresh.add_argument("--source", help="the source that the step load_table reloads")
    daily.add_argument(
        "--run-id",
        default=datetime.now(UTC).date().isoformat(),
        help="by default today's date",
    )
    daily.add_argument("--retries", type=int, default=DailyRun.retries)
    daily.add_argument(
        "--retry-wait", type=_seconds, default=DailyRun.retry_wait, help="in seconds"
    )
    daily.add_argument(
        "--task-limit",
        type=_seconds,
        help="the seconds after which an attempt is cancelled",
    )
    daily.add_argument("--stop-after", help="the name of the last task to run now")
    for loading in (refresh, daily, build):
        loading.add_argument(
            "--inputs",
            required=loading is not refresh,
            help="the folder of the CSV sources",
        )
        loading.add_argument(
            "--model",
            type=_read_model,
            default=SHOP,
            help="a TOML file in place of shop.toml",
        )
    describe.add_argument("path", help="a CSV file, or a folder of them")
    describe.add_argument("--delimiter", default=",")


def _add_read_commands(command: AddCommand) -> None:
    command(commands.check)
    command(commands.dashboard)
    _add_report_parsers(command(commands.report))
    export = command(commands.export)
    sample = command(commands.sample)
    for copying in (export, sample):
        copying.add_argument("target", help="the folder to write to")
    sample.add_argument(
        "--target-prefix", default="dev_", help="the prefix of the sample's namespace"
    )
    sample.add_argument("--fraction", type=float, default=0.1)
    sample.add_argument("--seed", type=int, default=1)


def _add_update_commands(command: AddCommand) -> None:
    land = command(commands.land)
    increment = command(commands.increment)
    changes = command(commands.changes)
    backfill = command(commands.backfill)
    stream = command(commands.stream)
    publish = command(commands.publish)
    land.add_argument("source", choices=["all", *SHOP.sources])
    land.add_argument(
        "--all-columns",
        action="store_true",
        help="of a single source, keep every column as text",
    )
    increment.add_argument("job", choices=["mart", *commands.INCREMENTAL_JOBS])
    increment.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="take only rows received before this UTC time",
    )
    publish.add_argument(
        "build_no", type=int, help="a rising number; giving it again resumes that build"
    )
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    stream.add_argument("job", choices=commands.STREAMING_JOBS)
    stream.add_argument(
        "--every",
        help="an interval such as '1 minute'; without, it stops once it has caught up",
    )
    for from_folder in (land, changes, stream):
        from_folder.add_argument(
            "--staged", required=True, help="the folder of the staged Parquet tables"
        )
    for from_either in (increment, backfill, publish):
        from_either.add_argument("--staged", help=STAGED_HELP)
    for returning in (increment, changes, stream):
        _add_output_options(returning)


def _add_report_parsers(parser: argparse.ArgumentParser) -> None:
    """A choice for each report, with an option for each of its parameters."""
    choices = parser.add_subparsers(required=True, dest="name", metavar="REPORT")
    for name, report in commands.REPORTS.items():
        choice = choices.add_parser(
            name, help=_get_help_summary(report), description=report.__doc__
        )
        choice.add_argument("--staged", help=STAGED_HELP)
        _add_output_options(choice)
        for parameter in list(inspect.signature(report).parameters.values())[2:]:
            kind = type(parameter.default)
            option = "--" + parameter.name.replace("_", "-")
            parse = getattr(kind, "fromisoformat", kind)
            choice.add_argument(
                option,
                type=parse,
                default=parameter.default,
                help="by default %(default)s",
            )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without, its first rows are printed",
    )
    parser.add_argument(
        "--output-format", choices=["parquet", "csv", "json"], default="parquet"
    )


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", "%%")


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _read_model(path: str) -> Model:
    return Model.from_toml(Path(path).read_text(encoding="utf-8"))
