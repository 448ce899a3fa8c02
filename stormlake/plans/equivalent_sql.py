"""Reference DuckDB SQL for the named queries, written independently of their Spark implementations.

Each query's statement is stored next to it as ``<query name>.sql``. Statements reference the input
tables by name and may use the shared views defined in ``plans/shared``. Result timestamps are
timezone-naive UTC.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "shared"


def load_statements() -> dict[str, str]:
    """Load all reference SQL statements with their shared views resolved, keyed by query name."""
    sql_paths = sorted(
        path for path in _PACKAGE_DIR.rglob("*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: complete(path.read_text()) for path in sql_paths}


def complete(statement: str) -> str:
    """Prepend the shared views that a statement depends on as CTEs, in dependency order."""
    shared_views = {
        path.stem: path.read_text() for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    required_views: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_views and name not in required_views:
                collect_dependencies(shared_views[name])
                required_views[name] = shared_views[name]

    collect_dependencies(statement)
    if not required_views:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in required_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
