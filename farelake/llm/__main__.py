"""Run one corpus job on a directory of tables, and show or write its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farelake.llm import jobs

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="farelake.llm",
        description=__doc__,
        epilog="jobs:"
        + "".join(f"\n  {name}\n      {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of corpus tables")
    parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    options = parser.parse_args(argv)

    result_df = JOBS[options.job](
        SparkSession.builder.appName("farelake").getOrCreate(), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
