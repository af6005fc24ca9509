"""Registry of reports by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from callfloor.plans import (
    agents,
    attendance,
    calls,
    cleaning,
    live,
    models,
    privacy,
    workforce,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        cleaning,
        calls,
        privacy,
        attendance,
        agents,
        workforce,
        models,
        live,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
