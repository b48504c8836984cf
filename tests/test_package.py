"""The package imports on its own and ships its SQL files."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import salesengine
from salesengine.reference_sql import names, sql_for


def test_reference_sql_files_are_single_selects():
    assert len(names()) >= 50
    for name in names():
        text = sql_for(name).strip()
        assert text.startswith("--") and ("SELECT" in text)
        code = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
        assert ";" not in code, name
