"""Discovery of jobs and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

import seekframe.jobs


@dataclass(frozen=True)
class Job:
    """A job function and its DuckDB reference SQL, if the result can be expressed in SQL."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The summary line of the job's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def stores(self) -> bool:
        """Whether the job takes a ``database_dir``."""
        return "database_dir" in inspect.signature(self.run).parameters


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is any function in this package whose first parameters are ``spark, data_dir``."""
    module_names = [
        module.name for module in pkgutil.iter_modules(seekframe.jobs.__path__)
    ]
    modules = {
        name: importlib.import_module(f"{seekframe.jobs.__name__}.{name}")
        for name in module_names
    }
    return {
        name: Job(
            function, getattr(modules.get(f"{module_name}_sql"), name.upper(), None)
        )
        for module_name, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
