"""Shared CLI options and command registration."""

import argparse
import os
from collections.abc import Callable
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame

from tillhouse.sources.buffer import FILES_PER_PASS, BufferFolder
from tillhouse.storage.compaction import TARGET_FILE_BYTES
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.runner import StreamJob

Arguments = argparse.Namespace
Result = DataFrame | dict[str, DataFrame] | StreamJob | None
Handler = Callable[[Lakehouse, Arguments], Result]


def location(path: str) -> str:
    """Strip trailing slashes from a URI, or make a local path absolute."""
    return path.rstrip("/") if urlsplit(path).scheme else os.path.abspath(path)


def assignment(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


OPTIONS = {
    "--data": {
        "type": location,
        "required": True,
        "help": "folder of NAME.parquet tables",
    },
    "--dumps": {
        "type": location,
        "required": True,
        "help": "folder with one dump per resource",
    },
    "--fetched-at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the load's time",
    },
    "--buffer": {"type": location, "help": "default: ROOT/lake/raw/stream_buffer"},
    "--captured": {
        "action": "store_true",
        "help": "the buffer files hold captured lines",
    },
    "--files-per-pass": {"type": int, "default": FILES_PER_PASS},
    "--archive": {
        "type": location,
        "help": "for consumed buffer files; default: BUFFER_archive",
    },
    "--servers": {"required": True, "help": "Kafka bootstrap servers"},
    "--source": {
        "default": "order_events",
        "help": "order_events or order_topic in the data folder, or kafka://SERVERS/TOPIC",
    },
    "--lake": {"type": location, "help": "default: ROOT/lake"},
    "--target-mib": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "size of a file",
    },
    "--topic": {"help": "default: the shop's topic for this kind of record"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--retention": {
        "help": "forget rows this much older than the newest, such as '7 days'"
    },
    "--rebuild": {
        "action": "store_true",
        "help": "start the result afresh from the order table",
    },
    "--report": {
        "action": "store_true",
        "help": "account for the lines of all consumed files",
    },
    "--strict": {"action": "store_true", "help": "exit with an error if a check fails"},
    "--param": {
        "type": assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--output": {
        "type": location,
        "help": "write the result to this new Parquet folder",
    },
    "--to": {
        "type": location,
        "required": True,
        "help": "a new folder for the JSONL files",
    },
    "statement": {"help": "a query, with :NAME markers for its parameters"},
    "name": {
        "help": "a function of a data folder, such as reports.dashboard.daily_trend"
    },
}
BUFFER_OPTIONS = ("--buffer", "--captured", "--files-per-pass", "--archive")


class CommandGroup:
    """A registry of CLI commands. Each handler's docstring is used as its help text."""

    def __init__(self) -> None:
        self._declared: dict[str, tuple[Handler, tuple[str, ...]]] = {}

    def add(self, name: str, *options: str) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a handler as the command `name` with `options`."""

        def register(handler: Handler) -> Handler:
            self._declared[name] = handler, options
            return handler

        return register

    def declare(self, add_parser: Callable[..., argparse.ArgumentParser]) -> None:
        """Add a subparser for each registered command."""
        for name, (handler, options) in self._declared.items():
            parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
            parser.set_defaults(handler=handler, output=None)
            for option in options:
                parser.add_argument(option, **OPTIONS[option])


def get_buffer_folder(house: Lakehouse, args: Arguments) -> BufferFolder:
    """Build a `BufferFolder` from the parsed `BUFFER_OPTIONS`."""
    path = args.buffer or house.buffer_path
    return BufferFolder(path, args.captured, args.files_per_pass, args.archive)
