"""Plain DuckDB statements of what the queries return, against which the tests compare them.

Each package keeps them in its `sql` folder, one file per query. They favour the obvious over the
efficient, and read the tables of a data folder as views of the same names.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Named subqueries that any statement may use: records, staged, valid and messages.
_SHARED_SQL_PATH = _PACKAGE_DIR / "sources" / "sql" / "shared_subqueries.sql"


def load_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """The complete statement of each query that has one in a package under `root`."""
    shared = _SHARED_SQL_PATH.read_text()
    return {
        path.stem: f"{shared}SELECT * FROM (\n{path.read_text()})"
        for path in sorted(root.glob("*/sql/*.sql"))
        if path != _SHARED_SQL_PATH
    }
