"""Discovery of jobs that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from dewline import models, plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return functions in the job packages that take `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
