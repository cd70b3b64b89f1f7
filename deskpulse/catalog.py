"""Discover queries that can be run by name: public functions whose first parameters are `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deskpulse import jobs, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, jobs, models, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    list(inspect.signature(function).parameters)[:2]
                    == ["spark", "data_dir"]
                    and name[0] != "_"
                ):
                    queries[name] = function
    return queries
