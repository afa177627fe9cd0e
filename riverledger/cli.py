"""Command-line interface: `python -m riverledger <query> --data-dir <folder>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from riverledger.plans.catalog import COMMANDS
from riverledger.session import build_session


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_STRICT_RUN_COMMAND = "strict_update_run"
_ARG_PARSERS: dict[object, Callable] = {
    int: int,
    date: date.fromisoformat,
    datetime: _parse_utc_datetime,
}


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"required": True}
    default = "now" if parameter.name == "as_of" else parameter.default
    return {
        "type": _ARG_PARSERS.get(parameter.annotation, str),
        "default": default,
        "help": "default: %(default)s",
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per query parameter."""
    parser = argparse.ArgumentParser(
        prog="riverledger",
        description="Run a job or query on a river-discharge archive.",
    )
    commands = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in COMMANDS.items():
        summary = inspect.getdoc(query)
        command = commands.add_parser(
            name, help=summary.splitlines()[0].replace("%", "%%"), description=summary
        )
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        for parameter in list(inspect.signature(query).parameters.values())[1:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
    commands.choices["weekly_update_run"].add_argument(
        "--strict",
        action="store_true",
        help=f"stop at any finding and exit with 1, as {_STRICT_RUN_COMMAND} does",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query, write or show its result, and return the exit code: 1 if a strict run failed a check, else 0."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riverledger").setLevel(logging.INFO)
    query, output, master = (
        options.pop(name) for name in ("query", "output", "master")
    )
    if options.pop("strict", False):
        query = _STRICT_RUN_COMMAND
    result = COMMANDS[query](build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    return int(
        query == _STRICT_RUN_COMMAND
        and not result.filter("verdict = 'failed'").isEmpty()
    )
