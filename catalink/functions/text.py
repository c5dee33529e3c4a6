"""Text-matching helpers for the name search."""

from __future__ import annotations

from pyspark.sql import Column


def like_literal(text: str) -> str:
    """``text`` as a LIKE pattern body where only ``_`` stays a wildcard.

    Backslash and ``%`` are escaped, so they match themselves.
    """
    return text.replace("\\", "\\\\").replace("%", "\\%")


def contains_ignore_case(col: Column, text: str) -> Column:
    """``col`` contains ``text`` with both lower-cased by Unicode rules; ``_`` matches one character."""
    return col.ilike("%" + like_literal(text) + "%")
