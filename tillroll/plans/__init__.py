"""Job entry points. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Keyword arguments are the job's parameters. Jobs that write output take a `target`, which defaults to a
scratch directory that exists until the application ends. No job modifies the data directory.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from tillroll.plans import (
    checks,
    merging,
    modelling,
    normalizing,
    profiling,
    reporting,
    streams,
    upkeep,
)

Job = Callable[..., DataFrame]

_MODULES = (
    normalizing,
    merging,
    upkeep,
    checks,
    profiling,
    reporting,
    modelling,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name. A job is a public function defined in one of this package's modules."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
