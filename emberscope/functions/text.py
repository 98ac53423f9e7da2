"""Text clean-up expressions for addresses, codes and violation lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode white space, no-break spaces included.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Texts deleted from streets, in this order: city tags, then any remaining comma.
STREET_TAGS = (", PGH", ", P", ",")
UNIT_MARK = "#"

# Separator between violations in one inspection's VIOLATION text.
VIOLATION_SEPARATOR = " :: "


def strip_spaces(c: Column) -> Column:
    """Remove whitespace at both ends; null stays null."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def scrub_street(c: Column) -> Column:
    """Delete city tags, stray commas and a unit mark with all that follows it, then strip.

    ``'OAK, PGH'`` -> ``'OAK'``, ``'OAK#2'`` -> ``'OAK'``, ``'OAK ,PGH'`` -> ``'OAK PGH'``. Addresses are
    cleaned for every incident, so this uses plain text functions, which cost far less than patterns.
    """
    out = c
    for tag in STREET_TAGS:
        out = F.replace(out, F.lit(tag), F.lit(""))
    return strip_spaces(F.substring_index(out, UNIT_MARK, 1))


def leading_digit(c: Column) -> Column:
    """First character of a number's decimal text as an integer (2013 -> 2); null on null."""
    return F.substring(c.cast("string"), 1, 1).try_cast("int")


def code_starts_with_fire(c: Column) -> Column:
    """1 when an incident code's text starts with '1' (fires), else 0; null gives 0."""
    return F.when(c.startswith("1"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def violation_tokens(c: Column) -> Column:
    """Distinct non-empty violations of one inspection; an empty array for null text."""
    tokens = F.array_distinct(F.array_remove(F.split(c, VIOLATION_SEPARATOR), ""))
    return F.coalesce(tokens, F.array().cast("array<string>"))
