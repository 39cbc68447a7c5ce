"""SQL statements of what a query returns, one ``<query>.sql`` file each.

They are written for DuckDB over the same tables registered as views under
their names, and serve as independent statements of the expected result in
tests. Queries whose result SQL cannot state (estimates, streams) have none.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
