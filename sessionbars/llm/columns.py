"""Names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, name: str) -> str:
    """The name, made longer until no column of df starts with it in any case."""
    while any(c.lower().startswith(name.lower()) for c in df.columns):
        name += "_"
    return name
