"""Job discovery."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from viewmill import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `viewmill.plans` modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{module_info.name}")
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = job
    return jobs
