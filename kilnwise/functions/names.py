"""The project's name-cleaning rule for channel display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_name(name: str) -> str:
    """Space and '/' become '_'; '.', '(' and ')' are deleted; nothing else changes."""
    out = name.replace(" ", "_").replace("/", "_")
    for ch in ".()":
        out = out.replace(ch, "")
    return out


def clean_name_col(col: Column) -> Column:
    """The same rule as a JVM-side column expression (``translate`` deletes unmatched chars)."""
    return F.translate(col, " /.()", "__")
