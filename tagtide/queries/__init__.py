"""Named jobs over a folder of the service's tables.

Each job is a function ``fn(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (one ``<name>.parquet`` per table), runs
the operators of this package, and returns the result lazily.  Jobs that
write (sinks, streams, stores) write under the session's checkpoint root
and return what a reader of their output sees.

Where a job's result can be stated in plain SQL, ``reference_sql(name)``
returns that statement (DuckDB dialect, tables as views under their names);
the test suite compares the job against it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Plain-SQL statement of what job ``name`` returns, if one exists."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a plain-SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
