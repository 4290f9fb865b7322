"""Built-in jobs, one package per dataset.

A job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that also write
outputs take an ``out_dir``; rerunning with the same directory reuses completed outputs. If it is omitted, they
write to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job is its DuckDB reference implementation, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job so that the CLI can run it by name."""
    _JOBS[function.__name__] = function
    return function


def find_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(
        sorted(_JOBS.items(), key=lambda entry: (entry[1].__module__, entry[0]))
    )


def stores_outputs(function: Job) -> bool:
    """Return whether a job accepts an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(function).parameters
