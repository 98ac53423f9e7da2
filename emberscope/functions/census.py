"""Area keys from census geography labels.

A block-group label reads ``Block Group d, Census Tract t[.tt], <county>, <state>``.
The tract key used everywhere else is the tract number times 100, computed
in decimal so that 4096.02 gives exactly 409602.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_GROUP_LABEL = r"Block Group (\d), Census Tract (\d+(?:\.\d+)?)"
DECIMAL_NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def is_block_group_label(label: Column) -> Column:
    return F.coalesce(label.rlike(BLOCK_GROUP_LABEL), F.lit(False))


def block_group_from_label(label: Column) -> Column:
    return F.when(is_block_group_label(label),
                  F.regexp_extract(label, BLOCK_GROUP_LABEL, 1).try_cast("int"))


def tract_from_label(label: Column) -> Column:
    tract = F.regexp_extract(label, BLOCK_GROUP_LABEL, 2).try_cast("decimal(24,6)")
    return F.when(is_block_group_label(label), (tract * F.lit(100)).try_cast("int"))


def numeric_value(text: Column) -> Column:
    """A value written as a decimal number; null for anything else, such as ``'1d'`` or ``'NaN'``."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
