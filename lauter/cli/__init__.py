"""Command-line interface for running the jobs from cron, a workflow scheduler or ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from lauter.cli import query, reload, streams, tables
from lauter.session import build_session


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the arguments. Call ``options.run(spark, options)`` to execute the selected subcommand."""
    parser = argparse.ArgumentParser(
        "lauter", description="Keep raw, clean and counted tables of a listing service."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (reload, tables, streams, query):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)
    if options.run is reload.reload and (
        missing := reload.get_missing_options(options)
    ):
        parser.error(f"this run needs {' and '.join(missing)}")
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, logging progress to stderr. Exit with a non-zero status on failure."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lauter").setLevel(logging.INFO)
    options.run(build_session(), options)
