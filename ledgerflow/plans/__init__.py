"""Runnable jobs: each takes a session and a folder of warehouse tables.

Every function here reads the tables it needs from ``tables_dir`` and
returns a DataFrame; jobs that publish tables also write them under the
session's checkpoint root.  Reference SQL for the exactly specified
reports sits beside this module as ``.sql`` files and is used by the tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
