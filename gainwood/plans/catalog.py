"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gainwood.plans import (
    estimates,
    files,
    preparation,
    scoring,
    screening,
    statistics,
    streams,
    training,
    traits,
    upkeep,
    validation,
)

_MODULES = (
    files,
    preparation,
    statistics,
    screening,
    training,
    validation,
    scoring,
    traits,
    upkeep,
    estimates,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
