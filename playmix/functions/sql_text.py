"""Spark SQL string builders. A wide expression is parsed in one call, where the Column API would need hundreds."""

from collections.abc import Iterable, Sequence


def sql_literal(value: str | int | None) -> str:
    """Format a label or code as a SQL literal."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(exprs: Iterable[object]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(map(str, exprs))})"


def sql_rows(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> str:
    """Build a ``stack`` call that expands each input row into ``rows``, each holding expressions for ``columns``."""
    rows = list(rows)
    return f"stack({len(rows)}, {', '.join(str(expr) for row in rows for expr in row)}) AS ({', '.join(columns)})"
