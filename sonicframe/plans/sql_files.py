"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/NAME.sql`` file is a self-contained query over views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("sonicframe.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("sonicframe.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
