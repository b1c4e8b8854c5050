"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` computes the result of the job of that name straight
from the raw tables, by a different method (plain SQL aggregation and
windows instead of the DataFrame operators).  The tests run both and
compare.  Tables are referred to by their raw names.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
