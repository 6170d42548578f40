"""Job discovery. A job is a public function that takes ``(spark, source)`` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "analytics",
    "extracts",
    "identity",
    "plans",
    "quality",
    "reports",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs on the college tables, keyed by name and ordered by module."""
    jobs = {}
    for package in (
        importlib.import_module(f"quadrangle.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: f
                for name, f in functions
                if f.__module__ == module_info.name and _is_job(f)
            }
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
