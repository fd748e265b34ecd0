"""DuckDB statements that state what each query returns, for testing.

Each ``.sql`` file beside the code it checks computes one query with its
default parameters over tables registered under their own names
(``access_log``, ``legacy_access_log`` ...).  The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "sources" / "sql"]


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out = {}
    for folder in _FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
