"""Normalised text keys used when grouping loosely written values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """Text with leading and trailing white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def folded(c) -> Column:
    """Trimmed and lower-cased text (null stays null)."""
    return F.lower(stripped(c))


def folded_or_unknown(c) -> Column:
    """Trimmed, lower-cased text; null becomes 'unknown'."""
    return F.coalesce(folded(c), F.lit("unknown"))


def collapsed(c) -> Column:
    """Trimmed, white-space runs collapsed to one space, lower-cased."""
    return F.lower(stripped(F.regexp_replace(_col(c), r"\s+", " ")))
