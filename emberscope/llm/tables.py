"""Helpers shared by the corpus operators: reading, writing and folds."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.session import new_run_dir

SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it from there.

    Later steps start from the written files, so neither a lost executor nor
    a second reader repeats the work before this point.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no model learns from (a quarter of all ids)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def text_slices(batch: pa.RecordBatch, column: str, max_chars: int = 4_000_000):
    """Row ranges ``(start, texts)`` of a batch holding about ``max_chars`` bytes of text each.

    A text is never cut: one longer than the bound comes alone.
    """
    texts, start, size = [], 0, 0
    for i, value in enumerate(batch.column(column)):
        text = value.as_py() or ""
        if texts and size + len(text) > max_chars:
            yield start, texts
            texts, start, size = [], i, 0
        texts.append(text)
        size += len(text)
    if texts:
        yield start, texts
