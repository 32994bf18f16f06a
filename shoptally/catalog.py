"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from shoptally import plans, streaming

Job = Callable[..., DataFrame]

_PREFIX = "run_"


@cache
def all_jobs() -> dict[str, Job]:
    """Return all `run_<name>(spark, data_dir, ...)` entry points, keyed by job name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(import_module(module_info.name))
    return dict(sorted(jobs.items()))


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name.removeprefix(_PREFIX): function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_PREFIX)
    }


def read_reference_sql(job: Job) -> str | None:
    """Return the job's reference DuckDB query, or None if it has none.

    The query runs on the exported tables and reproduces the job's output with default arguments.
    Queries are stored in `sql/` next to the job's module and serve as both documentation and test
    oracles. Jobs with approximate or model-based output have no reference query.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = (
        resources.files(package) / "sql" / f"{job.__name__.removeprefix(_PREFIX)}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
