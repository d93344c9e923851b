"""Predefined jobs that run on a directory of input tables.

Each job is a function `(spark, data_dir)` in a subpackage's `jobs` module, and returns a DataFrame
whose timestamps are UTC `timestamp_ntz`. Jobs that write also take an `output_dir` for their tables
and checkpoints, which defaults to a new directory under `spark.checkpoint.dir`. Given the same
directory again, a job resumes or reruns idempotently.

Most jobs have an accompanying `<job>.sql` that defines the same result in plain DuckDB SQL.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    packages = (info.name for info in pkgutil.iter_modules(__path__) if info.ispkg)
    modules = [
        importlib.import_module(f"{__name__}.{package}.jobs") for package in packages
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def writes_tables(job: Job) -> bool:
    """Return whether a job writes its own tables, indicated by an `output_dir` parameter."""
    return "output_dir" in inspect.signature(job).parameters


def load_sql_definition(name: str) -> str | None:
    """Load `<name>.sql`, inlining each `{{other}}` as a subquery. Return None if not found."""
    for path in Path(__file__).parent.rglob(f"{name}.sql"):
        sql = path.read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
        )
    return None
