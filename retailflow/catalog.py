"""Job discovery: find public functions in ``jobs`` modules that take ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from retailflow import models, plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    module_infos = (
        module
        for package in (models, plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    modules = (
        importlib.import_module(m.name)
        for m in module_infos
        if m.name.endswith(".jobs")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
