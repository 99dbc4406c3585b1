"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<job>.sql`` file beside this module is a query over the input tables registered as
views under their names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every .sql file in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
