"""Loading raw exports: headed CSV files into typed tables, with a profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.session import new_run_dir
from emberscope.sources.tables import RAW_SCHEMAS, read_raw


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: ``rows``, ``nulls`` and the number of its distinct non-null values, all from one pass.

    Equal values are counted together before they are shuffled, so a frequent one costs one row per task. Texts
    are compared exactly; NaN is one value, and so are zero and minus zero.
    """
    text = lambda name, kind: (F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)).cast("string").alias(name)
    values = table.select(*[text(*c) for c in table.dtypes]).unpivot([], table.columns, "column", "value")
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    # An empty table has columns too.
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return names.join(found, "column", "left").select("column", count("rows"), count("nulls"), count("distinct_values"))


def raw_csv_intake(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw inputs from ``<csv_dir>/<table>.csv``, write them as Parquet and profile their columns.

    The written folder can be read like any other folder of raw inputs.
    """
    out = out_dir or new_run_dir(spark, "raw-tables")
    profiles = []
    for name, schema in RAW_SCHEMAS.items():
        path = f"{out}/{name}.parquet"
        read_raw(spark, csv_dir, name, "csv").write.parquet(path)
        written = spark.read.schema(schema).parquet(path)
        profiles.append(column_profile(written).select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.union, profiles)
