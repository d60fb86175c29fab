"""Entry point for running a predefined corpus job: ``python -m lauter.llm JOB DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from lauter.llm import queries
from lauter.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to Parquet."""
    jobs = {job.__name__: job for job in queries.JOBS}
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "lauter.llm",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="holds documents, labels and pages as <table>.parquet",
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="a new folder for the result as Parquet"
    )
    options = parser.parse_args(argv)
    jobs[options.job](build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
