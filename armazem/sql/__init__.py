"""DuckDB statements that state, independently of Spark, what some jobs return.

Each ``NAME.sql`` file computes the result of the job ``NAME`` over views
named after the source tables; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement file in this folder."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
