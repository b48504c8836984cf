"""DuckDB SQL that states what a query returns, kept beside the query's code.

Each ``<query>.sql`` file is a single SELECT over the tables registered as
views under their own names (``rx_txn``, ``rx_feed``, ...). The test suite
runs it in DuckDB and compares the result with the Spark query.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_index())


def sql_for(name: str) -> str:
    """The SQL text stating the result of the named query."""
    return _index()[name].read_text()
