"""Area profile: residential parcels rolled up to block groups.

Per area, the six category columns take their most frequent value and the
four measures their mean, over residential parcels that carry a house
number. Only areas the census also covers are kept; they form the *area
universe* that the quarterly panel is built over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberscope.operators.parcels import CROSSWALK_CTE, residential_with_number
from emberscope.functions import numeric_value
from emberscope.operators.census import KEYED_CENSUS_CTE, CENSUS_AREAS_CTE, CENSUS_TABLES, data_rows, estimate_columns
from emberscope.sources.tables import RAW_SCHEMAS

AREA = ["TRACTCE10", "BLOCKCE10"]
CATEGORY_COLUMNS = ("MUNIDESC", "SCHOOLDESC", "NEIGHCODE", "TAXDESC", "OWNERDESC", "USEDESC")
MEASURE_COLUMNS = ("LOTAREA", "SALEPRICE", "FAIRMARKETBUILDING", "FAIRMARKETLAND")
# Order in which the model encodes the category columns as indicators.
ENCODED_CATEGORIES = ("OWNERDESC", "MUNIDESC", "SCHOOLDESC", "TAXDESC", "USEDESC", "NEIGHCODE")


def residential_area_rows(assessments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Residential assessment rows with a house number, one per crosswalk match, with a full area key."""
    rows = residential_with_number(assessments)
    return (rows.join(crosswalk, rows["PARID"] == crosswalk["PIN"], "inner")
                .filter(F.col("TRACTCE10").isNotNull() & F.col("BLOCKCE10").isNotNull()))


def area_rollup(assessments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Modes, means and row counts per area, before the census filter.

    A mode is the most frequent non-null value, the smallest one on ties. Every row counts once under each of its
    categories and once, with its measures, under none. These counts are plain numbers, combined per task, where
    Spark's own ``mode`` would pass a table of values between tasks for every area and column.
    """
    rows = residential_area_rows(assessments, crosswalk)
    no_measures = [F.lit(None).cast("double").alias(c) for c in MEASURE_COLUMNS]
    items = [F.struct(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("level"), *MEASURE_COLUMNS)]
    items += [F.struct(F.lit(c).alias("column"), F.col(c).alias("level"), *no_measures) for c in CATEGORY_COLUMNS]
    counts = (rows.select(*AREA, F.inline(F.array(*items))).groupBy(*AREA, "column", "level")
                  .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in MEASURE_COLUMNS]))
    whole = F.col("column").isNull()
    # Highest count first, then the smallest level: the minimum of (-n, level).
    mode = lambda c: F.min(F.when((F.col("column") == c) & F.col("level").isNotNull(),
                                  F.struct((-F.col("n")).alias("neg_n"), "level")))["level"]
    return counts.groupBy(*AREA).agg(*[mode(c).alias(c) for c in CATEGORY_COLUMNS],
                                     *[F.max(F.when(whole, F.col(c))).alias(c) for c in MEASURE_COLUMNS],
                                     F.max(F.when(whole, F.col("n"))).alias("residential_rows"))


def area_profile(assessments: DataFrame, crosswalk: DataFrame, census_areas: DataFrame) -> DataFrame:
    """One row per area with residential parcels that the census also covers."""
    rollup = area_rollup(assessments, crosswalk)
    return (rollup.join(census_areas, AREA, "left_semi")
                  .select(*AREA, *CATEGORY_COLUMNS, *MEASURE_COLUMNS))


def area_profile_with_census(profile: DataFrame, census: dict[str, DataFrame]) -> DataFrame:
    """Each profile row with the area's census estimates, one column per table and estimate.

    All tables are stacked and averaged per area in one pass. An estimate that a table lacks for an area, or
    doesn't give as a number, is null; it affects neither the area nor its other estimates.
    """
    names = {source: estimate_columns(df) for source, df in census.items()}
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        data_rows(df).select(*AREA, *[numeric_value(F.col(c)).alias(f"{source}_{c}") for c in names[source]])
        for source, df in census.items()])
    columns = [f"{source}_{c}" for source, of_table in names.items() for c in of_table]
    return profile.join(stacked.groupBy(*AREA).agg(*[F.avg(c).alias(c) for c in columns]), AREA, "left")


def area_universe(profile: DataFrame) -> DataFrame:
    """The area keys of the profile: the areas the quarterly panel covers."""
    return profile.select(*AREA)


def profile_census_overlap(assessments: DataFrame, crosswalk: DataFrame,
                           census_areas: DataFrame) -> DataFrame:
    """Areas found through residential parcels, through the census, or both."""
    parcels_side = area_rollup(assessments, crosswalk).select(*AREA, "residential_rows")
    census_side = census_areas.withColumn("in_census", F.lit(True))
    joined = parcels_side.join(census_side, AREA, "full")
    return joined.select(*AREA,
                         F.col("residential_rows").isNotNull().alias("in_parcels"),
                         F.coalesce(F.col("in_census"), F.lit(False)).alias("in_census"),
                         F.coalesce(F.col("residential_rows"), F.lit(0)).cast("bigint").alias("residential_rows"))


def profile_category_levels(profile: DataFrame) -> DataFrame:
    """Distinct non-null values of each profile category with the number of areas taking each."""
    long = profile.unpivot(AREA, list(ENCODED_CATEGORIES), "category", "level")
    return (long.filter(F.col("level").isNotNull())
                .groupBy("category", "level").agg(F.count(F.lit(1)).alias("areas")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

AREA_ROLLUP_ONLY = """residential_rows AS (
  SELECT a.*, c.TRACTCE10, c.BLOCKCE10
  FROM assessments a JOIN parcel_crosswalk c ON c.PIN = a.PARID
  WHERE a.STATEDESC = 'RESIDENTIAL' AND a.PROPERTYHOUSENUM IS DISTINCT FROM '0'
    AND c.TRACTCE10 IS NOT NULL AND c.BLOCKCE10 IS NOT NULL),
""" + ",\n".join(
    f"""mode_{c} AS (
  SELECT TRACTCE10, BLOCKCE10, v AS {c} FROM (
    SELECT TRACTCE10, BLOCKCE10, {c} AS v,
           row_number() OVER (PARTITION BY TRACTCE10, BLOCKCE10 ORDER BY count(*) DESC, {c}) AS rn
    FROM residential_rows WHERE {c} IS NOT NULL GROUP BY TRACTCE10, BLOCKCE10, {c}) WHERE rn = 1)"""
    for c in CATEGORY_COLUMNS) + """,
area_rollup AS (
  SELECT m.TRACTCE10, m.BLOCKCE10, """ + ", ".join(f"mode_{c}.{c}" for c in CATEGORY_COLUMNS) + ", " + \
    ", ".join(f"m.{c}" for c in MEASURE_COLUMNS) + """, m.residential_rows
  FROM (SELECT TRACTCE10, BLOCKCE10, """ + ", ".join(f"avg({c}) AS {c}" for c in MEASURE_COLUMNS) + """,
               count(*) AS residential_rows
        FROM residential_rows GROUP BY TRACTCE10, BLOCKCE10) m
""" + "\n".join(f"  LEFT JOIN mode_{c} USING (TRACTCE10, BLOCKCE10)" for c in CATEGORY_COLUMNS) + ")"

AREA_ROLLUP_CTE = CROSSWALK_CTE + ",\n" + AREA_ROLLUP_ONLY

AREA_PROFILE_ONLY = f"""{KEYED_CENSUS_CTE},
{CENSUS_AREAS_CTE},
area_profile AS (
  SELECT r.TRACTCE10, r.BLOCKCE10, """ + ", ".join(f"r.{c}" for c in CATEGORY_COLUMNS + MEASURE_COLUMNS) + """
  FROM area_rollup r SEMI JOIN census_areas USING (TRACTCE10, BLOCKCE10))"""

AREA_PROFILE_CTE = AREA_ROLLUP_CTE + ",\n" + AREA_PROFILE_ONLY

AREA_PROFILE_SQL = f"WITH {AREA_PROFILE_CTE} SELECT * FROM area_profile"

AREA_UNIVERSE_SQL = f"WITH {AREA_PROFILE_CTE} SELECT TRACTCE10, BLOCKCE10 FROM area_profile"

PROFILE_CENSUS_OVERLAP_SQL = f"""
WITH {AREA_ROLLUP_CTE}, {KEYED_CENSUS_CTE}, {CENSUS_AREAS_CTE}
SELECT coalesce(r.TRACTCE10, c.TRACTCE10) AS TRACTCE10, coalesce(r.BLOCKCE10, c.BLOCKCE10) AS BLOCKCE10,
       r.TRACTCE10 IS NOT NULL AS in_parcels, c.TRACTCE10 IS NOT NULL AS in_census,
       CAST(coalesce(r.residential_rows, 0) AS BIGINT) AS residential_rows
FROM area_rollup r FULL JOIN census_areas c
  ON r.TRACTCE10 = c.TRACTCE10 AND r.BLOCKCE10 = c.BLOCKCE10"""

PROFILE_CATEGORY_LEVELS_SQL = f"""
WITH {AREA_PROFILE_CTE}
SELECT category, level, count(*) AS areas
FROM (SELECT TRACTCE10, BLOCKCE10, """ + ", ".join(ENCODED_CATEGORIES) + """ FROM area_profile)
     UNPIVOT INCLUDE NULLS (level FOR category IN (""" + ", ".join(ENCODED_CATEGORIES) + """))
WHERE level IS NOT NULL
GROUP BY category, level"""


def _census_means(table: str) -> str:
    means = ", ".join(f"avg(TRY_CAST({c} AS DOUBLE)) AS {table}_{c}" for c in RAW_SCHEMAS[table].names
                      if c.startswith("hd01_") and c != "hd01_vd01")
    return f"""(SELECT k.TRACTCE10, k.BLOCKCE10, {means} FROM {table} t
  JOIN (SELECT DISTINCT geo_display_label, TRACTCE10, BLOCKCE10 FROM keyed_census) k USING (geo_display_label)
  WHERE k.TRACTCE10 IS NOT NULL GROUP BY k.TRACTCE10, k.BLOCKCE10)"""


AREA_PROFILE_WITH_CENSUS_SQL = f"WITH {AREA_PROFILE_CTE} SELECT * FROM area_profile " + " ".join(
    f"LEFT JOIN {_census_means(t)} USING (TRACTCE10, BLOCKCE10)" for t in CENSUS_TABLES)
