"""Model inputs: per-cell panel features and per-area static features, in long form or one row per cell.

Cells are the lagged panel rows (quarters whose previous quarter is in the
panel). Per-cell features are the event features of the quarter and their
previous-quarter copies (``<name>_prev``). Per-area features are the profile
means, the census estimates and one indicator per profile category level;
they are kept keyed by area and never repeated over quarters, because the
booster aggregates cell weights per area before touching them.
"""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberscope.operators.panel import AREA, CELL, LABEL, HOLDOUT_CUTOFF, PANEL_CTE, split_name
from emberscope.operators.profile import ENCODED_CATEGORIES, MEASURE_COLUMNS

PREV_SUFFIX = "_prev"


def cell_features(event_features: DataFrame, lagged_only: bool = False) -> DataFrame:
    """``(period, area, feature, value)`` of nonzero per-cell features.

    Same-quarter values are features too unless ``lagged_only``; the label's
    same-quarter value never is.
    """
    entries = [F.struct(F.concat(F.col("feature"), F.lit(PREV_SUFFIX)).alias("feature"), F.col("prev_value").alias("value"))]
    if not lagged_only:
        current = F.when(F.col("feature") != LABEL, F.col("value")).otherwise(F.lit(0.0))
        entries.append(F.struct(F.col("feature").alias("feature"), current.alias("value")))
    # Both come from one pass, so the event features are made once.
    return event_features.select(*CELL, F.inline(F.array(*entries))).filter(F.col("value") != 0)


def area_features(profile: DataFrame, estimates_long: DataFrame) -> DataFrame:
    """``(area, feature, value)`` of nonzero static features of each profile area.

    Means and census estimates that are null count as 0 (absent); a repeated
    census row is averaged. Each non-null category level gives an indicator
    named ``<column>=<level>``.
    """
    means = profile.unpivot(AREA, list(MEASURE_COLUMNS), "feature", "value").select(
        *AREA, F.concat(F.lit("profile:"), F.col("feature")).alias("feature"), F.col("value"))
    levels = (profile.unpivot(AREA, list(ENCODED_CATEGORIES), "column", "level")
                     .filter(F.col("level").isNotNull())
                     .select(*AREA, F.concat(F.col("column"), F.lit("="), F.col("level")).alias("feature"),
                             F.lit(1.0).alias("value")))
    census = (estimates_long.join(profile.select(*AREA), AREA, "left_semi")
                            .groupBy(*AREA, F.concat(F.lit("census:"), F.col("source"), F.lit(":"),
                                                     F.col("label")).alias("feature"))
                            .agg(F.avg("estimate").alias("value")))
    out = means.unionByName(levels).unionByName(census)
    return out.filter(F.col("value").isNotNull() & (F.col("value") != 0))


def _feature_map():
    """The features of one group as a map from name to value, in the order of their names."""
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct("feature", "value"))))


def model_matrix(cells: DataFrame, cell_feats: DataFrame, area_feats: DataFrame,
                 cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """The training and test matrix: one row per cell with its split, label and ``features``.

    ``features`` is a sparse row, a map from feature name to nonzero value, empty for a cell
    without any. It holds the cell's own features and those of its area. One cell's map is
    bounded by the number of features, so no group grows with the data.
    """
    # One shuffle by cell serves both groupings. The first adds up features whose names coincide.
    own = (cell_feats.repartition(*CELL)
                     .groupBy(*CELL, "feature").agg(F.sum("value").alias("value"))
                     .groupBy(*CELL).agg(_feature_map().alias("own")))
    static = area_feats.groupBy(*AREA).agg(_feature_map().alias("static"))
    none = F.create_map().cast(own.schema["own"].dataType)
    return (cells.select(*CELL, split_name(cutoff).alias("split"), LABEL)
                 .join(own, CELL, "left")
                 .join(static, AREA, "left")
                 .select(*CELL, "split", LABEL,
                         F.map_concat(F.coalesce("own", none), F.coalesce("static", none)).alias("features")))


def feature_names(cell_feats: DataFrame, area_feats: DataFrame) -> list[str]:
    """The names of all features in the fixed order of the matrix; as many as the vocabulary has."""
    return [r["feature"] for r in cell_feats.select("feature").union(area_feats.select("feature")).distinct()
                                             .orderBy("feature").collect()]


def vector_matrix(cells: DataFrame, cell_feats: DataFrame, area_feats: DataFrame, names: list[str],
                  cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """The matrix of :func:`model_matrix` with ``features`` as a sparse vector, for Spark's own learners.

    Position ``i`` of every vector belongs to ``names[i]``; absent features are 0. Every cell has a row.
    """
    places = cells.sparkSession.createDataFrame(list(zip(names, range(len(names)))), "feature string, place int")
    placed = [f.join(places, "feature").drop("feature").withColumnRenamed("place", "feature") for f in (cell_feats, area_feats)]
    rows = model_matrix(cells, *placed, cutoff)
    size = len(names)
    vector = F.udf(lambda at, values: Vectors.sparse(size, at, values), VectorUDT())
    entries = F.array_sort(F.map_entries("features"))
    return rows.withColumn("features", vector(entries["key"], entries["value"]))


def profile_over_panel(profile: DataFrame, lagged: DataFrame) -> DataFrame:
    """Profile measures repeated over each area's lagged panel rows; areas without rows keep one row."""
    joined = profile.join(lagged, AREA, "left")
    return joined.select("period", *AREA, LABEL, "fire_prev",
                         *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MEASURE_COLUMNS])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PROFILE_OVER_PANEL_SQL = f"""
WITH {PANEL_CTE}
SELECT l.period, p.TRACTCE10, p.BLOCKCE10, l.fire, l.fire_prev,
       coalesce(p.LOTAREA, 0.0) AS LOTAREA, coalesce(p.SALEPRICE, 0.0) AS SALEPRICE,
       coalesce(p.FAIRMARKETBUILDING, 0.0) AS FAIRMARKETBUILDING,
       coalesce(p.FAIRMARKETLAND, 0.0) AS FAIRMARKETLAND
FROM area_profile p LEFT JOIN label_with_previous_quarter l
  ON l.TRACTCE10 = p.TRACTCE10 AND l.BLOCKCE10 = p.BLOCKCE10"""
