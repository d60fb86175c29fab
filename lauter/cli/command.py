"""Helper for registering CLI subcommands."""

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession


def add_subcommand(
    subparsers: Action, run: Callable[[SparkSession, Namespace], None], **paths: str
) -> ArgumentParser:
    """Register ``run`` as a subcommand using its name and docstring. ``paths`` maps required options to help text."""
    name = run.__name__.replace("_", "-")
    summary = run.__doc__.splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=run.__doc__)
    parser.set_defaults(run=run)
    for option, help_text in paths.items():
        parser.add_argument(
            f"--{option}", metavar="PATH", required=True, help=help_text
        )
    return parser
