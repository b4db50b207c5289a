"""CLI that exposes the functions in ``commands`` as subcommands and their parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from firstlight import catalog, commands
from firstlight.operators.routing import ROUTING_RULES
from firstlight.session import build_session
from firstlight.sources.requests import REQUEST_FORMATS
from firstlight.sources.topics import STARTING_POSITIONS
from firstlight.sources.warehouse import parse_warehouse
from firstlight.streaming.recorder import RULES

OPTIONS = {
    "archive": {"help": "folder of the daily text archive"},
    "before_day": {"help": "first day to keep, yyyy-MM-dd"},
    "catch_up": {"help": "handle what has arrived, then stop", "action": "store_true"},
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "data": {"help": "folder that holds the input tables as NAME.parquet"},
    "devices": {"help": "Parquet file or folder with the column mid"},
    "feeds": {
        "help": "each feed, launches first: kafka://host:port/name, topic:FOLDER or a typed FOLDER",
        "nargs": "+",
    },
    "first_day": {"help": "first day to include, yyyy-MM-dd"},
    "forget_after": {
        "help": "for online-gauge: age at which windows close, such as '2 days'"
    },
    "interval": {"help": "seconds between micro-batches", "type": int},
    "job": {"help": "the job to run", "choices": commands.FEED_JOBS},
    "kafka_servers": {
        "help": "also publish both topics to these brokers, host:port,..."
    },
    "kafka_topics": {"help": "names of the startup and the event topic", "nargs": 2},
    "keep_days": {"help": "number of latest days to keep", "type": int},
    "last_day": {"help": "last day to include, yyyy-MM-dd"},
    "lines": {"help": "folder that receives the lines of orders"},
    "logs": {"help": "Parquet file or folder of launches"},
    "max_days_late": {"help": "for late-limit: days of delay to accept", "type": int},
    "orders": {"help": "folder that receives new orders"},
    "output": {
        "help": "new folder for the result as Parquet; without it, a preview is printed"
    },
    "query": {"help": "one of the names that 'list' prints", "metavar": "NAME"},
    "request": {
        "help": "name of the erasure in the audit; give the same one to resume it"
    },
    "routing_rule": {"help": "what makes a message a launch", "choices": ROUTING_RULES},
    "rule": {"help": "which launches of a device and day to keep", "choices": RULES},
    "side": {
        "help": "what to run behind the collector",
        "choices": commands.PIPELINE_STARTERS,
    },
    "source": {
        "help": "folder to read as a stream; a topic may also be kafka://host:port/name"
    },
    "source_format": {"help": "form of the request files", "choices": REQUEST_FORMATS},
    "starting": {
        "help": "where to begin without saved progress",
        "choices": STARTING_POSITIONS,
    },
    "statement": {"help": "a query that names tables such as dau_detail"},
    "store": {"help": "folder of the output tables"},
    "table": {"help": "name of a stored table, such as dau_detail", "metavar": "NAME"},
    "time_zone": {"help": "zone whose midnight ends a day"},
    "topics": {
        "help": "folder that gets the topics startup and event, and the rejected requests"
    },
    "warehouse": {
        "help": "outside table: parquet?path=..., orc?path=... or jdbc?url=...&dbtable=...",
        "type": parse_warehouse,
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="firstlight")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Print the name and purpose of every query.")
    catalog_choices = {
        "query": {"choices": catalog.discover_queries()},
        "table": {"choices": catalog.discover_tables()},
    }
    for command in commands.COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=_get_docstring_summary(command),
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            option = OPTIONS[parameter.name] | catalog_choices.get(parameter.name, {})
            _add_option(subparser, parameter, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command", None)
    if command is None:
        for name, query in sorted(catalog.discover_queries().items()):
            print(f"{name:30} {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("firstlight").setLevel(logging.INFO)
    command(build_session(), **options)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, spec: dict
) -> None:
    required = parameter.default is parameter.empty
    if parameter.default and not required:
        spec = spec | {"help": f"{spec['help']} (default: %(default)s)"}
    flag = f"--{_to_kebab_case(parameter.name)}"
    parser.add_argument(flag, required=required, default=parameter.default, **spec)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]
