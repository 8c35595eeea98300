"""Registry of runnable jobs."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.session import with_sql_defaults

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job and wrap it to run with the library's SQL defaults."""
    _JOBS[function.__name__] = with_sql_defaults(function)
    return _JOBS[function.__name__]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, sorted by the module that defines them."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith("_sql"):
            import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))
