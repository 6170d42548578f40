"""Helpers for building SQL expression strings."""

from collections.abc import Iterable


def to_sql_list(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals. The strings must not contain quotes."""
    return ", ".join(f"'{value}'" for value in values)


def to_sql_array(expressions: Iterable[str]) -> str:
    """Wrap the expressions in a SQL ``array(...)`` call."""
    return f"array({', '.join(expressions)})"


def bind_sql_variable(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once.

    SQL has no local variables, but the argument of a lambda over a one-element array acts as one.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
