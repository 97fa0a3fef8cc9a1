"""DuckDB SQL stating what the jobs of this folder return.

Each ``<job>.sql`` file beside the jobs computes, over the input tables
registered as views under their names, the rows its job must return; the
test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path


def oracle_sql() -> dict[str, str]:
    folder = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
