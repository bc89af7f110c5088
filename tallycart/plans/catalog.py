"""Registry of jobs by name, discovered from the public functions of this package's modules."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tallycart import plans

_NON_JOB_MODULES = {"catalog", "inputs", "sql"}


def _discover_jobs(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    module = import_module(f"{plans.__name__}.{module_name}")
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: job
        for name, job in functions.items()
        if job.__module__ == module.__name__ and name[0] != "_"
    }


JOBS = {
    name: job
    for module in pkgutil.iter_modules(plans.__path__)
    if module.name not in _NON_JOB_MODULES
    for name, job in _discover_jobs(module.name).items()
}
