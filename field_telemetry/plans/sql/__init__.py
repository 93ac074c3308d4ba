"""DuckDB statements that state independently what some queries return.

Each ``<query>.sql`` file reads the tables as views named after them; the
test suite runs it next to the Spark job and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name to SQL text for every statement in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
