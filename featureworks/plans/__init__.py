"""End-to-end jobs: each is a function of (spark, location, **parameters) returning a DataFrame.

``location`` is a folder holding ``<table>.parquet`` files, or a mapping from
table name to path.  ``catalog()`` lists every job by name for the command
line (``python -m featureworks``).  Where plain SQL can state a job's result,
``reference_sql(name)`` returns a DuckDB query over the same tables (kept in
``plans/sql/<name>.sql``); the tests compare the Spark job with it.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

_MODULES = ["corpus", "examples", "text_files", "scores", "svm", "bayes", "trees", "word_vectors", "streams"]


def reference_sql(name: str) -> str | None:
    """The DuckDB query stating the result of job ``name``, if there is one."""
    path = files(__package__) / "sql" / f"{name}.sql"
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference query."""
    return sorted(p.name[:-4] for p in (files(__package__) / "sql").iterdir() if p.name.endswith(".sql"))


def catalog() -> dict[str, Callable]:
    """Every public job function, by name."""
    jobs: dict[str, Callable] = {}
    for mod_name in _MODULES:
        try:
            mod = import_module(f"{__package__}.{mod_name}")
        except ModuleNotFoundError as exc:
            if exc.name != f"{__package__}.{mod_name}":
                raise
            continue
        for name in getattr(mod, "JOBS", []):
            jobs[name] = getattr(mod, name)
    return jobs
