"""Columns that are costly to work out and read several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_values(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace columns whose values are worked out once per row, whatever filters and joins read them.

    Spark repeats the expression of a plain column in every filter on it. It never does so with the
    output of a generator, so the values come from a generator of one row.
    """
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))
