"""Registry of the predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yearling.queries import (
    fits,
    observations,
    run_logs,
    stored_models,
    streams,
    text_jobs,
    tuning,
)

TOPICS = (text_jobs, observations, stored_models, run_logs, fits, tuning, streams)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
