"""Bag union of alert records by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_history(*frames: DataFrame) -> DataFrame:
    """All rows of all frames, matched by column name; a column missing on one side is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
