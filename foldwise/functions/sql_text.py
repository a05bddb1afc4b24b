"""Expressions with many terms are built as SQL text, which takes one call to the JVM in all."""

from __future__ import annotations


def quote_identifier(name: str) -> str:
    """A column name as it stands in SQL."""
    return "`" + name.replace("`", "``") + "`"
