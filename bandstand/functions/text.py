"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_pattern(s: Column, regex: str) -> Column:
    """Remove every match of an unanchored pattern."""
    return F.regexp_replace(s, regex, "")


def split_item(s: Column, sep: str, index: int) -> Column:
    """Item ``index`` of ``s`` split at ``sep`` (a literal), or NULL when there is no such item."""
    return F.get(F.split(s, _literal_regex(sep)), index)


def _literal_regex(sep: str) -> str:
    import re

    return re.escape(sep)
