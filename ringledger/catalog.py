"""Discovery of the built-in plans and models by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ringledger import models, plans


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `plans` and `models` that take ``(spark, data_dir, ...)``."""
    plans_by_name = {}
    for package in (plans, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and inspect.getfullargspec(function).args[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    plans_by_name[name] = function
    return plans_by_name
