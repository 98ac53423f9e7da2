"""Census survey tables: area keys, label dictionary and long-form estimates.

Each survey table has one row per block group, text values, and columns
``hdNN_vdMM`` whose human labels sit in one special row (its
``geo_display_label`` is ``'Geography'``). Column layouts differ between
tables, so every operator works per table and stacks the results in long
form ``(area, source, column, value)`` rather than joining wide tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberscope.functions import block_group_from_label, is_block_group_label, numeric_value, tract_from_label

AREA = ["TRACTCE10", "BLOCKCE10"]
ID_COLUMNS = ("geo_id", "geo_id2", "geo_display_label")
TOTAL_COLUMNS = ("hd01_vd01", "hd02_vd01")
LABEL_ROW_MARK = "Geography"
MARGIN_PREFIX = "Margin"


def _value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("hd")]


def estimate_columns(df: DataFrame) -> list[str]:
    """The columns of one table that hold estimates, totals left out."""
    return [c for c in df.columns if c.startswith("hd01_") and c not in TOTAL_COLUMNS]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _keyed(source: str, df: DataFrame) -> DataFrame:
    label = F.col("geo_display_label")
    return df.withColumns({"source": F.lit(source),
                           "TRACTCE10": tract_from_label(label),
                           "BLOCKCE10": block_group_from_label(label)})


def census_geography_keys(census: dict[str, DataFrame]) -> DataFrame:
    """Every census row with the tract and block group parsed from its label (null if none)."""
    return _union_all([_keyed(src, df).select("source", "geo_id", "geo_display_label", *AREA)
                       for src, df in census.items()])


def data_rows(df: DataFrame) -> DataFrame:
    """Block-group rows of one table (drops the label row and tract-only rows), with keys."""
    label = F.col("geo_display_label")
    return (df.filter(is_block_group_label(label))
              .withColumns({"TRACTCE10": tract_from_label(label),
                            "BLOCKCE10": block_group_from_label(label)}))


def census_label_dictionary(census: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table with its label-row text, position and kind."""
    frames = []
    for src, df in census.items():
        is_label_row = F.col("geo_display_label") == LABEL_ROW_MARK
        # One global aggregate pulls the label row out as a single row; it plans as
        # a partial aggregate per task, so no table is gathered in one place.
        labels = df.agg(*[F.max(F.when(is_label_row, F.col(c))).alias(c) for c in df.columns])
        entries = F.array(*[F.struct(F.lit(c).alias("code"), F.lit(i + 1).alias("position"),
                                     F.col(c).alias("label"))
                            for i, c in enumerate(df.columns)])
        frames.append(labels.select(F.lit(src).alias("source"), F.inline(entries)))
    out = _union_all(frames)
    kind = (F.when(F.col("code").isin(*ID_COLUMNS), F.lit("id"))
            .when(F.col("code").isin(*TOTAL_COLUMNS), F.lit("total"))
            .when(F.col("label").startswith(MARGIN_PREFIX), F.lit("margin"))
            .otherwise(F.lit("estimate")))
    return out.select("source", "code", F.col("position").cast("int"), "label", kind.alias("kind"))


def _long_values(census: dict[str, DataFrame], estimates_only: bool) -> DataFrame:
    frames = []
    for src, df in census.items():
        cols = _value_columns(df)
        if estimates_only:
            cols = [c for c in cols if c.startswith("hd01_") and c not in TOTAL_COLUMNS]
        rows = data_rows(df).withColumn("source", F.lit(src))
        frames.append(rows.unpivot(["source", *AREA], cols, "code", "raw"))
    return _union_all(frames)


def census_estimates_long(census: dict[str, DataFrame]) -> DataFrame:
    """One row per block-group data row and estimate column, with its label and numeric value.

    The label dictionary is bounded by the number of columns, so it is
    broadcast to the long table instead of shuffling the long side.
    """
    labels = (census_label_dictionary(census)
              .filter(F.col("kind") == "estimate")
              .select("source", "code", "label"))
    values = _long_values(census, estimates_only=True)
    return (values.join(F.broadcast(labels), ["source", "code"], "inner")
                  .select(*AREA, "source", "label", numeric_value(F.col("raw")).alias("estimate")))


def census_areas(census: dict[str, DataFrame]) -> DataFrame:
    """Distinct areas with at least one block-group data row in any census table."""
    return _union_all([data_rows(df).select(*AREA) for df in census.values()]).distinct()


def census_area_coverage(census: dict[str, DataFrame]) -> DataFrame:
    """Per area, which of the four tables carry it and how many."""
    tagged = _union_all([data_rows(df).select(*AREA, F.lit(src).alias("source"))
                         for src, df in census.items()])
    flags = {f"in_{src.removeprefix('acs_')}": F.max(F.col("source") == src).alias(f"in_{src.removeprefix('acs_')}")
             for src in census}
    grouped = tagged.groupBy(*AREA).agg(*flags.values())
    tables = sum((F.col(name).cast("int") for name in flags), F.lit(0))
    return grouped.withColumn("tables", tables.cast("int"))


def census_value_quality(census: dict[str, DataFrame]) -> DataFrame:
    """Per table and value column, data rows and values that do not read as a number."""
    values = _long_values(census, estimates_only=False)
    return (values.groupBy("source", "code")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(numeric_value(F.col("raw")).isNull()).alias("non_numeric")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CENSUS_TABLES = ("acs_income", "acs_occupancy", "acs_year_built", "acs_year_moved")

_LABEL_RE = r"Block Group (\d), Census Tract (\d+(?:\.\d+)?)"

KEYED_CENSUS_CTE = "keyed_census AS (" + " UNION ALL ".join(
    f"""SELECT '{t}' AS source, geo_id, geo_display_label,
       CASE WHEN regexp_matches(geo_display_label, '{_LABEL_RE}')
            THEN CAST(CAST(regexp_extract(geo_display_label, '{_LABEL_RE}', 2) AS DECIMAL(24,6)) * 100 AS INTEGER) END AS TRACTCE10,
       CASE WHEN regexp_matches(geo_display_label, '{_LABEL_RE}')
            THEN CAST(regexp_extract(geo_display_label, '{_LABEL_RE}', 1) AS INTEGER) END AS BLOCKCE10
FROM {t}""" for t in CENSUS_TABLES) + ")"

CENSUS_GEOGRAPHY_KEYS_SQL = f"WITH {KEYED_CENSUS_CTE} SELECT * FROM keyed_census"

CENSUS_AREAS_CTE = """census_areas AS (
  SELECT DISTINCT TRACTCE10, BLOCKCE10 FROM keyed_census WHERE TRACTCE10 IS NOT NULL)"""

CENSUS_AREA_COVERAGE_SQL = f"""
WITH {KEYED_CENSUS_CTE}
SELECT TRACTCE10, BLOCKCE10,
       bool_or(source = 'acs_income') AS in_income,
       bool_or(source = 'acs_occupancy') AS in_occupancy,
       bool_or(source = 'acs_year_built') AS in_year_built,
       bool_or(source = 'acs_year_moved') AS in_year_moved,
       CAST(count(DISTINCT source) AS INTEGER) AS tables
FROM keyed_census WHERE TRACTCE10 IS NOT NULL
GROUP BY TRACTCE10, BLOCKCE10"""

# Long form of every value cell of every table, with the row's keys and the
# column's label-row text and position.
CENSUS_CELLS_CTE = "census_cells AS (" + " UNION ALL ".join(
    f"""SELECT '{t}' AS source, u.code, u.raw, u.geo_display_label
FROM (SELECT * FROM {t}) UNPIVOT INCLUDE NULLS (raw FOR code IN (COLUMNS('^hd'))) u"""
    for t in CENSUS_TABLES) + ")"

LABELS_CTE = "census_labels AS (" + " UNION ALL ".join(
    f"""SELECT '{t}' AS source, u.code, u.label, p.position
FROM (SELECT * FROM {t} WHERE geo_display_label = 'Geography')
     UNPIVOT INCLUDE NULLS (label FOR code IN (COLUMNS(*))) u
JOIN (SELECT column_name AS code, CAST(ordinal_position AS INTEGER) AS position
      FROM information_schema.columns WHERE table_name = '{t}') p USING (code)"""
    for t in CENSUS_TABLES) + ")"

CENSUS_LABEL_DICTIONARY_SQL = f"""
WITH {LABELS_CTE}
SELECT source, code, position, label,
       CASE WHEN code IN ('geo_id', 'geo_id2', 'geo_display_label') THEN 'id'
            WHEN code IN ('hd01_vd01', 'hd02_vd01') THEN 'total'
            WHEN starts_with(label, 'Margin') THEN 'margin'
            ELSE 'estimate' END AS kind
FROM census_labels"""

CENSUS_ESTIMATES_LONG_SQL = f"""
WITH {LABELS_CTE}, {CENSUS_CELLS_CTE}
SELECT CAST(CAST(regexp_extract(c.geo_display_label, '{_LABEL_RE}', 2) AS DECIMAL(24,6)) * 100 AS INTEGER) AS TRACTCE10,
       CAST(regexp_extract(c.geo_display_label, '{_LABEL_RE}', 1) AS INTEGER) AS BLOCKCE10,
       c.source, l.label, TRY_CAST(c.raw AS DOUBLE) AS estimate
FROM census_cells c JOIN census_labels l ON l.source = c.source AND l.code = c.code
WHERE regexp_matches(c.geo_display_label, '{_LABEL_RE}')
  AND starts_with(c.code, 'hd01_') AND c.code <> 'hd01_vd01'
  AND NOT coalesce(starts_with(l.label, 'Margin'), false)"""

CENSUS_VALUE_QUALITY_SQL = f"""
WITH {CENSUS_CELLS_CTE}
SELECT source, code, count(*) AS rows, count(*) FILTER (WHERE TRY_CAST(raw AS DOUBLE) IS NULL) AS non_numeric
FROM census_cells
WHERE regexp_matches(geo_display_label, '{_LABEL_RE}')
GROUP BY source, code"""
