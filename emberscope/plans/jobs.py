"""Jobs that write tables: the cleaning run, its CSV hand-off, and the end-to-end run.

Outputs go under a folder the caller names. Each table is written with
Spark's overwrite mode through the file commit protocol, so a rerun, or a
run restarted after a stop, replaces the table wholesale: readers never see
rows of two runs mixed, and a stopped run leaves no committed partial table
once the rerun finishes.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.operators import metrics
from emberscope.operators.panel import CELL, LABEL, PANEL_CTE
from emberscope.plans.context import AreaTables, StoredAreaTables
from emberscope.plans.model import RiskModel
from emberscope.session import job_output_dir
from emberscope.sources.delimited import read_area_csv, write_area_csv

AREA_TABLES = ("area_profile", "inspections_by_area", "incidents_by_area")


def default_output_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """A stable folder for one job over one data folder, under the shared checkpoint root."""
    slug = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(os.path.normpath(data_dir)))
    slug += f"-{zlib.crc32(os.path.normpath(data_dir).encode()):08x}"  # folders of one name stay apart
    return job_output_dir(spark, f"{job}/{slug}")


def write_area_tables(tables: AreaTables, out_dir: str) -> dict[str, str]:
    """Write the three area tables as Parquet folders; returns table -> path."""
    paths = {}
    for name in AREA_TABLES:
        path = f"{out_dir.rstrip('/')}/{name}"
        getattr(tables, name).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def _row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
              for n, p in paths.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


def area_tables_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all raw inputs into the three area tables and write them; returns their row counts."""
    out_dir = out_dir or default_output_root(spark, data_dir, "area_tables")
    paths = write_area_tables(AreaTables(spark, data_dir), out_dir)
    return _row_counts(spark, paths)


def _compare_copy(original: DataFrame, copy: DataFrame) -> tuple[int, bool]:
    """The rows of ``copy``, and whether both tables hold the same rows equally often.

    Rows of one table count up and those of the other down, so one shuffle settles it.
    """
    balance = (original.withColumn("_copy", F.lit(0)).unionByName(copy.withColumn("_copy", F.lit(1)))
               .groupBy(*original.columns)
               .agg(F.sum("_copy").alias("copies"), F.count(F.lit(1)).alias("rows")))
    found = balance.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
                        F.count_if(F.col("rows") != 2 * F.col("copies")).alias("unequal")).first()
    return found["rows"], found["unequal"] == 0


def area_tables_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three area tables as headed CSV folders and check each reads back unchanged."""
    out_dir = out_dir or default_output_root(spark, data_dir, "area_tables_csv")
    tables = AreaTables(spark, data_dir)
    results = []
    for name in AREA_TABLES:
        df = getattr(tables, name).checkpoint(eager=True)  # written, then compared
        path = f"{out_dir.rstrip('/')}/{name}"
        write_area_csv(df, path)
        back = read_area_csv(spark, path, df.schema)
        results.append((name, *_compare_copy(df, back)))
    return spark.createDataFrame(results, "table string, rows bigint, read_back_equal boolean")


def fire_risk_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         rounds: int = 65) -> DataFrame:
    """Raw inputs to written area tables, panel, fitted model, written predictions and the report.

    The model stage reads the written area tables back, so it starts from
    files rather than from the cleaning lineage. The fitted stumps and the
    holdout predictions are written next to the area tables, and the report
    is computed from the written predictions.
    """
    out_dir = (out_dir or default_output_root(spark, data_dir, "fire_risk")).rstrip("/")
    write_area_tables(AreaTables(spark, data_dir), f"{out_dir}/area_tables")
    stored = StoredAreaTables(spark, data_dir, f"{out_dir}/area_tables")
    model = RiskModel(stored, rounds=rounds)
    model.ensemble.stumps_frame().write.mode("overwrite").parquet(f"{out_dir}/model")
    model.predictions().write.mode("overwrite").parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions").select(*CELL, LABEL, "prediction")
    return metrics.risk_report(predictions, actual=LABEL, predicted="prediction")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the row counts the cleaning run must report.

AREA_TABLES_BUILD_SQL = f"""
WITH {PANEL_CTE}
SELECT 'area_profile' AS "table", count(*) AS rows FROM area_profile
UNION ALL SELECT 'inspections_by_area', count(*) FROM inspections_by_area
UNION ALL SELECT 'incidents_by_area', count(*) FROM incidents_by_area"""

AREA_TABLES_CSV_EXPORT_SQL = f"""
WITH {PANEL_CTE}
SELECT 'area_profile' AS "table", count(*) AS rows, true AS read_back_equal FROM area_profile
UNION ALL SELECT 'inspections_by_area', count(*), true FROM inspections_by_area
UNION ALL SELECT 'incidents_by_area', count(*), true FROM incidents_by_area"""
