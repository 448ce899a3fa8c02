"""Spark SQL expression builders for domain-specific formats and measurements.

Every helper takes a SQL string, usually a column name, and returns a SQL string, so the same
definition works in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. The expressions never
raise on malformed values and do not depend on ANSI mode or the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expensive expression so that predicate pushdown does not evaluate it again.

    Spark pushes a filter below a projection by inlining the projected expression, but cannot
    push it past a generator. A projection may contain only one such column.
    """
    return f"explode(array({expression}))"
