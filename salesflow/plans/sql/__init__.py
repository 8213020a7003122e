"""Reference SQL for the plans, written for DuckDB over the raw tables.

Each ``<name>.sql`` states in plain SQL what the plan of the same name
returns; the test suite runs both and compares them.  Tables are referenced
by their names (``order_msgs``, ``sales_msgs``, ...), registered as views.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the plans that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one plan."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
