"""Spark SQL fragments for expressions that are applied to dozens of columns.

A ``selectExpr`` over SQL strings is built in a single JVM call, whereas each Column operation
needs a separate call.
"""

from collections.abc import Iterable

INFINITY = "double('Infinity')"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a double literal that round-trips exactly; a bare ``1.1`` would parse as a decimal."""
    return f"double('{float(value)!r}')"


def double_array(columns: Iterable[str]) -> str:
    """Return SQL that combines ``columns`` into an array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def is_finite(value: str) -> str:
    """Return a finiteness predicate: false for NaN (Spark sorts it above infinity), null for null."""
    return f"abs({value}) < {INFINITY}"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def evaluate_once(value: str) -> str:
    """Wrap an expensive expression in a generator so predicate pushdown does not duplicate it."""
    return f"explode(array({value}))"
