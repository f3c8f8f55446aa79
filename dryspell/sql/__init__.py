"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file reads the input tables as views named after them and returns the
rows of the job of the same name.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
