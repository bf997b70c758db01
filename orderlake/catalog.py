"""Query registry: discovers public functions whose first parameters are ``spark`` and ``data`` or ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderlake import jobs, ml, quality, reports

_QUERY_PARAMETERS = (("spark", "data"), ("spark", "data_dir"))


def queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (jobs, quality, reports, ml)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and tuple(inspect.signature(function).parameters)[:2] in _QUERY_PARAMETERS
    }
