r"""Headed CSV folders for handing area tables to other tools.

The options make text survive a round trip: values are quoted when needed
with doubled quotes inside, leading and trailing spaces are written as they
are, an empty string is written as ``""`` and a null as the marker ``\N``,
and reading back with the declared schema turns them into ``''`` and null
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Text written for a null value, so that it differs from the empty string.
NULL_MARKER = "\\N"
# Texts may hold line breaks, so one task reads a whole file; files of this many rows keep every task small.
ROWS_PER_FILE = 500_000

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

WRITE_OPTIONS = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "quoteAll": "false", "escapeQuotes": "true"}
READ_OPTIONS = {**_COMMON, "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "mode": "FAILFAST"}


def write_area_csv(df: DataFrame, path: str) -> None:
    """Write a table as a headed CSV folder of many small files, replacing that folder's previous content."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_area_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_area_csv` with its declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
