"""DuckDB statements of what several jobs return, used to test them.

Each file is named for the job it restates and runs over views named after
the tables.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Every statement by job name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
