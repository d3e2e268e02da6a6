"""DuckDB SQL stating what several queries return, used to check them on small tables."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, from the ``sql`` folder beside this module."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
