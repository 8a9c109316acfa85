"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar.plans import (
    curation,
    diagnostics,
    evaluation,
    exploration,
    features,
    learning,
    loading,
    maintenance,
    modelling,
    neighbourhood,
    overview,
    rankings,
    replay,
    report,
    sketches,
    splitting,
    study,
    tuning,
)
from halfstar.streaming import feeds, scoring

JOB_MODULES = (
    study,
    report,
    loading,
    splitting,
    features,
    curation,
    overview,
    exploration,
    sketches,
    modelling,
    evaluation,
    diagnostics,
    replay,
    tuning,
    rankings,
    learning,
    neighbourhood,
    maintenance,
    feeds,
    scoring,
)


def _is_job(member: object, module_name: str) -> bool:
    """Check for a public function defined in the module that takes `spark, data_dir` first."""
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module.__name__)
    }


JOBS = discover_jobs(*JOB_MODULES)
