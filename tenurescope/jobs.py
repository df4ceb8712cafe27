"""Job discovery. A job is a public function that takes `spark, folder` and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tenurescope import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: obj
        for name, obj in vars(module).items()
        if _is_job(obj) and obj.__module__ == module.__name__
    }


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
        return False
    signature = inspect.signature(obj)
    has_job_params = list(signature.parameters)[:2] == ["spark", "folder"]
    return has_job_params and signature.return_annotation is DataFrame
