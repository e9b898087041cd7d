"""Loads the reference SQL kept beside the jobs (DuckDB dialect, one view per landed table)."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``postweave/plans/sql/<name>.sql``."""
    return resources.files("postweave.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
