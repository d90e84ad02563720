"""CLI argument parsing. Each command's options are derived from its keyword-only parameters."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Iterable
from datetime import date, datetime

from squadledger.catalog import get_table_jobs


def location(text: str) -> str:
    """Parse a path or URI, rejecting blanks so an unset shell variable can't resolve to the cwd."""
    if not text.strip():
        raise ArgumentTypeError("the location is blank")
    return text.strip()


_LOCATIONS = {
    "source": "the delivered files: a file, a folder or a glob",
    "feed": "Parquet files with feed rows",
    "mapping": "the lookup: a URL, a .json file, a log of responses or a Parquet table of pairs",
    "target": "the dataset to work on",
    "output": "a new folder for the result",
    "quarantine": "the table of rows that were held back",
    "archive": "the table of expired rows",
    "requests": "a Parquet table with the player_id of each request to be forgotten",
    "receipts": "the table that records what each erasure removed",
    "copy": "the copy to keep in step, on any file system",
    "refused": "the table that records refused files",
    "sightings": "the table in which the job keeps each player's club per snapshot",
    "checkpoint": "a folder on shared storage for the stream's progress",
    "tables": "the folder with the input tables, each named <table>.parquet",
    "url": "the address of the mapping service",
    "spec": "a JSON file with the settings of a LoadSpec",
}

_OPTIONS = {
    **{name: {"type": location, "help": text} for name, text in _LOCATIONS.items()},
    "at": {
        "type": datetime.fromisoformat,
        "help": "the load time, UTC if it has no zone",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "the UTC load day, by default the last",
    },
    "snapshot": {
        "type": date.fromisoformat,
        "help": "add just the snapshot of this date",
    },
    "continents": {"nargs": "+", "help": "by default all"},
    "keep_days": {
        "type": int,
        "help": "how long superseded versions stay (%(default)s)",
    },
    "columns": {
        "choices": ("standard", "open", "inferred"),
        "help": "accept just the standard columns, any columns, or one header with inferred types",
    },
    "file_format": {"choices": ("parquet", "csv"), "help": "by default %(default)s"},
    "rerunnable": {
        "action": "store_true",
        "help": "null equals null, and no row is dropped",
    },
    "strict_money": {"action": "store_true", "help": "unreadable money fails the run"},
    "interval": {
        "help": "such as '5 minutes'; without it the job stops once it has caught up"
    },
    "job": {
        "choices": sorted(get_table_jobs()),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
}


def build_parser(commands: Iterable[Callable[..., object]]) -> ArgumentParser:
    """Build a parser that returns the selected ``command`` and its keyword arguments."""
    parser = ArgumentParser(
        "squadledger", description="Load and maintain a store of rosters."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=is_required,
        default=None if is_required else parameter.default,
        **_OPTIONS[parameter.name],
    )
