"""Helpers for declaring a subcommand's arguments alongside its handler."""

from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Argument = tuple[str, dict[str, Any]]
Runner = Callable[[SparkSession, Namespace], DataFrame | None]


def arg(name: str, description: str, **options: Any) -> Argument:
    """Define a CLI argument; ``options`` are passed to ``ArgumentParser.add_argument``."""
    return name, {"help": description, **options}


OUTPUT_ARG = arg(
    "--output", "new folder for the whole result as plain Parquet, besides showing some"
)


class CommandRegistry:
    """Decorator that registers subcommands using each handler's name and docstring."""

    def __init__(self) -> None:
        self._arguments: dict[Runner, tuple[Argument, ...]] = {}

    def __call__(self, *arguments: Argument) -> Callable[[Runner], Runner]:
        """Register the decorated function as a subcommand with ``arguments``."""

        def register(handler: Runner) -> Runner:
            self._arguments[handler] = arguments
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add an argparse subparser for each registered handler."""
        for handler, arguments in self._arguments.items():
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flag, options in arguments:
                parser.add_argument(flag, **options)
