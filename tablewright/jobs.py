"""Finding the ready-made jobs by name."""

from __future__ import annotations

import inspect
import json
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from tablewright import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the jobs that the packages under ``plans``, and ``streaming``, export."""
    found = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        *(import_module(module.name) for module in found if module.ispkg),
        streaming,
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_job_summary(job: Job) -> str:
    """Say in one line what a job does."""
    return inspect.getdoc(job).splitlines()[0]


def get_option_names(job: Job) -> list[str]:
    """Name what a job takes besides the session and the data folder."""
    return list(inspect.signature(job).parameters)[2:]


def parse_option(text: str) -> tuple[str, object]:
    """Split ``NAME=VALUE``. The value is read as JSON where it is that, and as plain text otherwise."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def read_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB statement that lies beside a job and states its result, if there is one."""
    file = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return file.read_text(encoding="utf-8") if file.is_file() else None
