"""Registry of built-in jobs, keyed by name."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame

from roadpulse.plans import (
    alerts,
    anomalies,
    archive,
    chain,
    dimensions,
    driving,
    enrichment,
    fleet,
    ingestion,
    learning,
    quality,
)

_MODULES = (
    dimensions,
    ingestion,
    enrichment,
    alerts,
    anomalies,
    chain,
    archive,
    quality,
    driving,
    fleet,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the summary line of the job's docstring."""
    return JOBS[name].__doc__.splitlines()[0]


def takes_folder(name: str) -> bool:
    """Return whether the job accepts a ``folder`` argument for its tables or checkpoints."""
    return "folder" in signature(JOBS[name]).parameters
