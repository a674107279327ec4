"""SQL statements of what several jobs return, runnable on DuckDB over the input tables. Tests run them beside the jobs."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.name.removesuffix(".sql") for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
