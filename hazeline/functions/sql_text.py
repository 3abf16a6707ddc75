"""Helpers for formatting identifiers and numeric literals in SQL expressions."""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(quote_identifier(name) for name in names)


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double without losing precision. A bare literal would be parsed as a decimal."""
    return "double(null)" if value is None else f"double('{value}')"
