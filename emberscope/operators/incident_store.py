"""A stored table of incidents per quarter and area that new extracts are added to.

Extracts overlap and hold late rows, so an incident that the table already has
must not count again, and old quarters change. The store keeps the incidents
themselves next to the counts, both partitioned by quarter. Adding an extract
appends the incidents that are new and replaces the counts of the quarters that
the extract touches; all other quarters stay as they are.

The counts come from the stored incidents every time. If a run stops halfway,
adding the same extract again completes it, and adding it once more changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.functions import quarter_end
from emberscope.operators.panel import AREA, CELL, PANEL_CTE

INCIDENT_SCHEMA = "alm_dttm timestamp_ntz, inci_type string, fire int, TRACTCE10 int, BLOCKCE10 int, period date"
CELL_SCHEMA = "TRACTCE10 int, BLOCKCE10 int, incidents bigint, fire int, period date"


class QuarterlyIncidents:
    """The stored table below ``path``, a folder of its own that every executor can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.incidents_path = f"{path.rstrip('/')}/incidents"
        self.cells_path = f"{path.rstrip('/')}/cells"

    def create(self) -> "QuarterlyIncidents":
        """Write the empty table; raises if there is one already."""
        for schema, path in ((INCIDENT_SCHEMA, self.incidents_path), (CELL_SCHEMA, self.cells_path)):
            self.spark.createDataFrame([], schema).write.partitionBy("period").parquet(path)
        return self

    def cells(self) -> DataFrame:
        """``(area, incidents, fire, period)``: the incidents of each quarter and area, and whether one was a fire."""
        return self.spark.read.schema(CELL_SCHEMA).parquet(self.cells_path)

    def add(self, incidents_by_area: DataFrame, universe: DataFrame) -> DataFrame:
        """Add an extract's resolved incidents in ``universe`` areas; returns every cell whose count changed.

        Incidents are equal if they have the same alarm time, code and area; null codes are equal.
        """
        stored = self.spark.read.schema(INCIDENT_SCHEMA).parquet(self.incidents_path)
        given = (incidents_by_area.join(universe, AREA, "left_semi").distinct()
                                  .withColumn("period", quarter_end(F.col("alm_dttm"))).checkpoint(eager=True))
        # The quarters of an extract are few, so the scans below skip all other partitions.
        touched = F.col("period").isin([r["period"] for r in given.select("period").distinct().collect()])
        known = stored.filter(touched)
        same = [given[c].eqNullSafe(known[c]) for c in ("alm_dttm", "inci_type", *AREA)]
        fresh = given.join(known, same, "left_anti").checkpoint(eager=True)
        counts = (known.unionByName(fresh).groupBy(*CELL)
                       .agg(F.count(F.lit(1)).alias("incidents"), F.max("fire").alias("fire")).checkpoint(eager=True))
        before = self.cells().filter(touched).select(*CELL, F.col("incidents").alias("had"), F.col("fire").alias("had_fire"))
        none = F.lit(0)
        changes = (counts.join(before, CELL, "left").filter(~F.col("incidents").eqNullSafe(F.col("had")))
                         .select(*CELL, F.coalesce("had", none).cast("bigint").alias("incidents_before"),
                                 F.col("incidents").alias("incidents_after"),
                                 F.coalesce("had_fire", none).cast("int").alias("fire_before"),
                                 F.col("fire").alias("fire_after")).checkpoint(eager=True))
        fresh.write.mode("append").partitionBy("period").parquet(self.incidents_path)
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("period").parquet(self.cells_path))
        return changes


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the cells that change when the newer extract joins the older one.

PANEL_REFRESH_REVISIONS_SQL = f"""
WITH {PANEL_CTE},
older AS (
  SELECT DISTINCT t.alarm_time AS alm_dttm, t.inci_type, t.fire, c.TRACTCE10, c.BLOCKCE10
  FROM timed_keys t
  JOIN residential_address_book b ON b.PROPERTYADDRESS = t.street AND b.PROPERTYHOUSENUM = t.number
  JOIN parcel_crosswalk c ON c.PIN = b.PARID
  WHERE t.extract = 'pre14' AND t.alarm_time IS NOT NULL),
counted AS (
  SELECT last_day(CAST(date_trunc('quarter', alm_dttm) AS DATE) + INTERVAL 2 MONTH) AS period, TRACTCE10, BLOCKCE10,
         count(*) FILTER (WHERE which = 'older') AS incidents_before, count(*) FILTER (WHERE which = 'both') AS incidents_after,
         coalesce(max(fire) FILTER (WHERE which = 'older'), 0) AS fire_before,
         coalesce(max(fire) FILTER (WHERE which = 'both'), 0) AS fire_after
  FROM (SELECT 'older' AS which, * FROM older UNION ALL SELECT 'both', * FROM incidents_by_area)
  SEMI JOIN area_universe USING (TRACTCE10, BLOCKCE10)
  GROUP BY ALL)
SELECT * FROM counted WHERE incidents_after <> incidents_before"""
