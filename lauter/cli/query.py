"""Subcommand for running a predefined job from the query catalog."""

from argparse import Action, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from lauter.cli.command import add_subcommand
from lauter.queries.catalog import all_queries


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined job and show the result or write it to Parquet."""
    result_df = all_queries()[options.job](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def add_commands(subparsers: Action) -> None:
    """Register the ``query`` subcommand and list the available jobs in its help."""
    parser = add_subcommand(subparsers, query)
    jobs = all_queries()
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="holds one <table>.parquet per input table"
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for the result as Parquet; default: show it",
    )
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser.epilog, parser.formatter_class = (
        "\n".join(["jobs:", *summaries]),
        RawDescriptionHelpFormatter,
    )
