"""Command-line interface for listing and running the built-in jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from keyfold.queries import (
    casts,
    connections,
    extraction,
    histories,
    merges,
    reports,
    streams,
    syncs,
    upkeep,
)
from keyfold.session import get_session

_MODULES = (
    merges,
    syncs,
    connections,
    streams,
    upkeep,
    extraction,
    casts,
    histories,
    reports,
)


def find_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return jobs by name: the public functions defined in `modules` with the signature `(spark, data_dir)`."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    }


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the named job, or list all jobs with their descriptions if no name is given."""
    jobs = find_jobs(modules)
    parser = argparse.ArgumentParser(
        f"python -m {modules[0].__package__}", description=main.__doc__
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="job")
    parser.add_argument(
        "data_dir",
        nargs="?",
        default=".",
        help="the folder that holds the input tables",
    )
    parser.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    options = parser.parse_args(arguments)
    if options.job is None:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    result_df = jobs[options.job](get_session(), options.data_dir)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=60)
