"""Registry of jobs that run on a ledger directory, with reference SQL for their expected results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "analysis",
    "audits",
    "changes",
    "deliveries",
    "models",
    "plans",
    "streaming",
)
_JOBS: dict[str, Job] = {}
_INCLUDE = re.compile(r"\$\{(\w+)\}")


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` in the catalog under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def expected_sql(function: Job) -> str | None:
    """Return a job's DuckDB reference query, or None if its result has no exact SQL equivalent.

    The query is read from ``sql/<job name>.sql`` next to the job's module. ``${name}`` expands to the shared
    subquery in this package's ``sql/<name>.sql``.
    """
    sql_path = (
        Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    )
    return (
        _expand_includes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def _expand_includes(sql: str) -> str:
    def load_subquery(match: re.Match) -> str:
        sql_path = resources.files(__package__) / "sql" / f"{match[1]}.sql"
        return f"(\n{_expand_includes(sql_path.read_text(encoding='utf-8'))})"

    return _INCLUDE.sub(load_subquery, sql)
