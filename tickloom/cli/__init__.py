"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.cli import batch, streams
from tickloom.session import build_session
from tickloom.sinks.parquet import write_table

PREVIEW_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tickloom",
        description="Market price tables on Spark. A location is a file, folder or name pattern "
        "of raw files, or a landed table if it ends in .parquet.",
    )
    parser.set_defaults(output=None)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    batch.commands.add_to(subcommands)
    streams.commands.add_to(subcommands)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, and show the first rows of its report if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    report = args.run(spark or build_session(f"tickloom {args.run.__name__}"), args)
    if args.output:
        report = write_table(report, args.output)
    if report is not None:
        report.show(PREVIEW_ROWS, truncate=False)
