"""Reference SQL for the exactly specified reports.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over
views named like the tables) what the report of the same name returns.
The test suite runs both and compares them; the SQL is a specification,
not an execution path.
"""

from __future__ import annotations

from importlib import resources


def _folder():
    return resources.files("mostrador.operators").joinpath("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.name[: -len(".sql")] for p in _folder().iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return _folder().joinpath(f"{name}.sql").read_text()
