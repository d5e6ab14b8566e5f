"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from churnsift.jobs import (
    churn,
    cleaning,
    deliveries,
    engagement,
    predictions,
    publishing,
    quality,
    revenue,
    stand_ins,
    steps,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    publishing,
    quality,
    cleaning,
    churn,
    revenue,
    engagement,
    deliveries,
    streams,
    predictions,
    stand_ins,
    steps,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in get_module_jobs(module).items()
    }
