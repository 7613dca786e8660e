"""DuckDB SQL stating what some jobs return, over the landed tables
registered as views under their own names.  The tests compare the Spark
jobs with these statements.

A file whose first line is ``-- uses: <name>`` continues the ``WITH`` chain
of ``<name>.sql``, which is placed in front of it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Complete SQL text of ``<name>.sql``."""
    text = (_HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return load(first.split(":", 1)[1].strip()) + "\n" + text
    return text


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
