"""Small DataFrame helpers shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Bag union of DataFrames by column name (one plan, no shuffle)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), parts)
