"""The dense area-by-quarter panel and its long-form event features.

A quarter is a calendar quarter named by its last day. The panel holds one
row per quarter and universe area over the contiguous span of quarters that
hold any timed incident or inspection. Functions that take ``months`` build
the same panel over calendar periods of another length. Event features stay in long form,
``(period, area, feature, value)``, holding only nonzero cells: the panel is
sparse (most areas see no given code in a quarter), so the long form grows
with events rather than with areas x quarters x vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberscope.operators.parcels import CROSSWALK_CTE, ADDRESS_BOOK_CTE
from emberscope.operators.profile import AREA_ROLLUP_ONLY, AREA_PROFILE_ONLY
from emberscope.operators.inspections import INSPECTIONS_BY_AREA_ONLY
from emberscope.operators.incidents import INCIDENT_UNION_CTE, ADDRESS_KEYS_CTE, INCIDENTS_BY_AREA_ONLY
from emberscope.operators.metrics import METRICS_FROM_COUNTS_SQL
from emberscope.functions import QUARTER, next_quarter_end, period_end, period_ends, shifted_period, violation_tokens

AREA = ["TRACTCE10", "BLOCKCE10"]
CELL = ["period", *AREA]
LABEL = "fire"
MIN_FEATURE_TOTAL = 20
HOLDOUT_CUTOFF = "2016-06-30"


def panel_span(incidents_by_area: DataFrame, inspections_by_area: DataFrame):
    """First and last quarter end holding a timed incident or inspection (areas of any kind).

    Two scalars reach the driver; the min/max aggregate is partial per task.
    """
    times = (incidents_by_area.select(F.col("alm_dttm").alias("t"))
             .unionByName(inspections_by_area.select(F.col("INSPECTION_DATE").alias("t"))))
    row = times.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"].date(), row["hi"].date()


def quarter_grid(universe: DataFrame, span, months: int = QUARTER) -> DataFrame:
    """Every universe area repeated over every quarter of ``span``.

    Each area row expands into its own quarters, so the grid is built where
    the universe partitions already are, with no join.
    """
    if span is None:
        return universe.select(F.lit(None).cast("date").alias("period"), *AREA).limit(0)
    first, last = span
    return universe.select(F.explode(period_ends(first, last, months)).alias("period"), *AREA)


def quarter_label_panel(incidents_by_area: DataFrame, inspections_by_area: DataFrame,
                        universe: DataFrame, months: int = QUARTER) -> DataFrame:
    """One row per quarter and universe area with ``fire`` = 1 if a residential fire happened there."""
    grid = quarter_grid(universe, panel_span(incidents_by_area, inspections_by_area), months)
    fires = (incidents_by_area.filter(F.col("fire") == 1)
             .select(period_end(F.col("alm_dttm"), months).alias("period"), *AREA)
             .distinct()
             .withColumn("hit", F.lit(1)))
    return (grid.join(fires, CELL, "left")
                .select(*CELL, F.coalesce(F.col("hit"), F.lit(0)).cast("int").alias(LABEL)))


def _nonfire_cells(incidents_by_area: DataFrame, universe: DataFrame, months: int = QUARTER) -> DataFrame:
    """Incidents per (quarter, universe area, non-fire code), counted before the areas are looked up."""
    return (incidents_by_area.filter((F.col("fire") == 0) & F.col("inci_type").isNotNull())
            .groupBy(period_end(F.col("alm_dttm"), months).alias("period"), *AREA, "inci_type")
            .agg(F.count(F.lit(1)).alias("incidents"))
            .join(universe, AREA, "left_semi"))


def nonfire_code_panel(incidents_by_area: DataFrame, universe: DataFrame, months: int = QUARTER) -> DataFrame:
    """Distinct (quarter, area, code) of non-fire incidents in universe areas."""
    return _nonfire_cells(incidents_by_area, universe, months).select(*CELL, "inci_type")


def nonfire_code_totals(incidents_by_area: DataFrame, universe: DataFrame) -> DataFrame:
    """Per non-fire code: the area-quarters where it occurred and its resolved incidents."""
    return (_nonfire_cells(incidents_by_area, universe)
            .groupBy("inci_type")
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("incidents").alias("incidents")))


def inspection_count_panel(inspections_by_area: DataFrame, universe: DataFrame, months: int = QUARTER) -> DataFrame:
    """Per quarter and universe area, the count of each inspection result and violation.

    The result, at place 0, and the violation tokens after it are exploded
    together so a single partial aggregate counts both; only the counts meet
    the universe.
    """
    values = F.concat(F.array("INSPECTION_RESULT"), violation_tokens(F.col("VIOLATION")))
    items = (inspections_by_area
             .filter(F.col("INSPECTION_DATE").isNotNull())
             .select(period_end(F.col("INSPECTION_DATE"), months).alias("period"), *AREA,
                     F.posexplode(values).alias("place", "value")))
    kind = F.when(F.col("place") == 0, F.lit("result")).otherwise(F.lit("violation"))
    return (items.filter(F.col("value").isNotNull())
                 .groupBy(*CELL, kind.alias("kind"), "value").agg(F.count(F.lit(1)).alias("count"))
                 .join(universe, AREA, "left_semi")
                 .select(*CELL, "kind", "value", "count"))


def merged_counts(counts: DataFrame, months: int) -> DataFrame:
    """The rows of :func:`inspection_count_panel` for longer periods, added up from those of shorter ones."""
    return (counts.groupBy(period_end(F.col("period"), months).alias("period"), *AREA, "kind", "value")
                  .agg(F.sum("count").alias("count")))


def feature_cells(label_panel: DataFrame, code_panel: DataFrame, count_panel: DataFrame) -> DataFrame:
    """All nonzero panel features in long form: the label, code presence and inspection counts."""
    fire = label_panel.filter(F.col(LABEL) == 1).select(*CELL, F.lit(LABEL).alias("feature"),
                                                        F.lit(1.0).alias("value"))
    codes = code_panel.select(*CELL, F.concat(F.lit("code:"), F.col("inci_type")).alias("feature"),
                              F.lit(1.0).alias("value"))
    counts = count_panel.select(*CELL, F.concat(F.col("kind"), F.lit(":"), F.col("value")).alias("feature"),
                                F.col("count").cast("double").alias("value"))
    return fire.unionByName(codes).unionByName(counts)


def feature_pruning_report(cells: DataFrame, min_total: int = MIN_FEATURE_TOTAL,
                           label_panel: DataFrame | None = None) -> DataFrame:
    """Total of every candidate feature over all cells; kept when at least ``min_total``.

    The label is always a candidate and always kept; given ``label_panel``,
    its row is reported even when the panel holds no fire at all.
    """
    others = (cells.filter(F.col("feature") != LABEL)
                   .groupBy("feature").agg(F.sum("value").cast("bigint").alias("total"))
                   .withColumn("kept", F.col("total") >= min_total))
    if label_panel is not None:
        label = label_panel.agg(F.lit(LABEL).alias("feature"),
                                F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("total"))
    else:
        label = (cells.filter(F.col("feature") == LABEL)
                      .groupBy("feature").agg(F.sum("value").cast("bigint").alias("total")))
    return others.unionByName(label.withColumn("kept", F.lit(True)))


def lagged_periods(label_panel: DataFrame, months: int = QUARTER) -> DataFrame:
    """Panel periods whose preceding quarter is also a panel period."""
    periods = label_panel.select("period").distinct()
    following = periods.select(shifted_period(F.col("period"), months).alias("period"))
    return following.join(periods, "period", "left_semi")


def kept_features(cells: DataFrame, min_total: int = MIN_FEATURE_TOTAL) -> DataFrame:
    """The features whose total reaches ``min_total``, and the label if there is any fire."""
    return (cells.groupBy("feature").agg(F.sum("value").cast("bigint").alias("total"))
                 .filter((F.col("total") >= min_total) | (F.col("feature") == LABEL)).select("feature"))


def pruned_feature_cells(cells: DataFrame, min_total: int = MIN_FEATURE_TOTAL) -> DataFrame:
    """The feature cells whose feature total reaches ``min_total``; the label is always kept."""
    # One row per feature: small, so adaptive execution broadcasts it to the semi-join.
    return cells.join(kept_features(cells, min_total), "feature", "left_semi")


def feature_totals_before(cells: DataFrame, periods: list) -> dict:
    """``{period: {feature: total}}`` over all earlier quarters. One number per feature and quarter is collected."""
    per_quarter = cells.groupBy("feature", "period").agg(F.sum("value").alias("total")).collect()
    totals: dict = {p: {} for p in periods}
    for row in per_quarter:
        for p in periods:
            totals[p][row["feature"]] = totals[p].get(row["feature"], 0.0) + (row["total"] if row["period"] < p else 0.0)
    return totals


def next_quarter_features(label_panel: DataFrame, cells: DataFrame, last_period,
                          min_total: int = MIN_FEATURE_TOTAL) -> DataFrame:
    """Previous-quarter features of the quarter after ``last_period`` (the panel's last quarter).

    Rows have the shape of :func:`event_feature_panel`: the pruned features
    of ``last_period`` moved one quarter forward as ``prev_value``, with
    ``value`` 0 because the quarter has not happened yet. Pruning is the
    panel's own, and only universe areas of the label panel appear.
    """
    last = F.lit(last_period).cast("date")
    areas = label_panel.filter(F.col("period") == last).select(*AREA)
    return (pruned_feature_cells(cells, min_total)
            .filter(F.col("period") == last)
            .join(areas, AREA, "left_semi")
            .select(next_quarter_end(F.col("period")).alias("period"), *AREA, "feature",
                    F.lit(0.0).alias("value"), F.col("value").alias("prev_value"))
            .filter(F.col("prev_value") != 0))


def event_feature_panel(label_panel: DataFrame, cells: DataFrame,
                        min_total: int = MIN_FEATURE_TOTAL, months: int = QUARTER) -> DataFrame:
    """Pruned long-form features with their previous-quarter values.

    The lag pairs each cell with a copy shifted one quarter forward, both
    made in one pass over the pruned cells, and sums them per (cell,
    feature): one partial aggregate instead of a self-join. Only cells whose
    preceding quarter is a panel period appear.

    The sums are kept per number of a feature, not per name, which takes a task far less memory. The numbered
    names, as many as the vocabulary has, are collected once, so that both joins see the same numbers.
    """
    names = sorted(r["feature"] for r in kept_features(cells, min_total).collect())
    numbers = F.broadcast(cells.sparkSession.createDataFrame(list(enumerate(names)), "number int, feature string"))
    pruned = cells.join(numbers, "feature")
    as_is = F.struct(F.col("period").alias("period"), F.col("value").alias("value"),
                     F.lit(0.0).alias("prev_value"))
    shifted = F.struct(shifted_period(F.col("period"), months).alias("period"), F.lit(0.0).alias("value"),
                       F.col("value").alias("prev_value"))
    # At most one row per calendar quarter of the panel span, so it is broadcast
    # rather than shuffling the feature rows by quarter (a handful of keys).
    both = (pruned.select(*AREA, "number", F.inline(F.array(as_is, shifted)))
                  .join(F.broadcast(lagged_periods(label_panel, months)), "period", "left_semi"))
    summed = both.groupBy(*CELL, "number").agg(F.sum("value").alias("value"),
                                               F.sum("prev_value").alias("prev_value"))
    return (summed.filter((F.col("value") != 0) | (F.col("prev_value") != 0)).join(numbers, "number")
                  .select(*CELL, "feature", "value", "prev_value"))


def prior_feature_fire_rates(cells: DataFrame, lagged: DataFrame, pruning: DataFrame) -> DataFrame:
    """Per kept feature: how often a fire followed in the quarter after it was present, and when it was absent.

    Only present features have rows in ``cells``, one per cell and feature. Each row moves one quarter forward and meets
    the fires there, so no values are summed per cell. What happened in the quarters after absent features is the
    difference to all quarters, so the panel is never filled with zeros.
    """
    everything = lagged.agg(F.count(F.lit(1)).alias("cells"), F.coalesce(F.sum(LABEL), F.lit(0)).alias("fires")).first()
    periods = F.broadcast(lagged.select("period").distinct())
    after = cells.filter(F.col("value") > 0).select(next_quarter_end(F.col("period")).alias("period"), *AREA, "feature")
    present = (after.join(periods, "period", "left_semi").join(lagged.filter(F.col(LABEL) == 1).select(*CELL, LABEL), CELL, "left")
                    .groupBy("feature").agg(F.count(F.lit(1)).alias("cells"), F.count(LABEL).alias("fires")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    rows = pruning.filter("kept").select("feature").join(present, "feature", "left").select(
        "feature", count("cells").alias("present_cells"), count("fires").alias("present_fires"),
        (F.lit(everything["cells"]) - count("cells")).alias("absent_cells"),
        (F.lit(everything["fires"]) - count("fires")).alias("absent_fires"))
    share = lambda kind: F.try_divide(F.col(f"{kind}_fires").cast("double"), F.col(f"{kind}_cells"))
    return rows.withColumn("ratio", F.try_divide(share("present"), share("absent")))


def feature_drift_report(event_features: DataFrame, lagged: DataFrame, pruning: DataFrame,
                         cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Per kept feature: its mean in the training and the test cells, and how far its distribution shifted.

    ``shift`` is the largest difference between the shares of training and test cells that reach any one
    value. Features are never negative, so the cells without a feature never need to be written out: they are
    the ones that reach none of its values. Rows are counted per value first, which leaves the running sums
    one row per distinct value of a feature.
    """
    in_training = F.col("period") <= F.lit(cutoff).cast("date")
    sizes = lagged.agg(F.count_if(in_training).alias("train"), F.count_if(~in_training).alias("test")).first()
    counts = (event_features.filter(F.col("value") != 0).groupBy("feature", "value")
                            .agg(F.count_if(in_training).alias("train"), F.count_if(~in_training).alias("test")))
    share = lambda c, part: F.try_divide(c.cast("double"), F.lit(sizes[part]))
    reaching = Window.partitionBy("feature").orderBy(F.col("value").desc()).rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs(share(F.sum("train").over(reaching), "train") - share(F.sum("test").over(reaching), "test"))
    found = (counts.withColumn("gap", gap).groupBy("feature")
                   .agg(F.sum(F.col("value") * F.col("train")).alias("train"),
                        F.sum(F.col("value") * F.col("test")).alias("test"), F.max("gap").alias("gap")))
    # A feature without rows is 0 in every cell; a part without cells has neither means nor shifts.
    mean = lambda part: share(F.coalesce(F.col(part), F.lit(0.0)), part)
    both = F.lit(sizes["train"] > 0 and sizes["test"] > 0)
    return pruning.filter("kept").select("feature").join(found, "feature", "left").select(
        "feature", mean("train").alias("train_mean"), mean("test").alias("test_mean"),
        F.when(both, F.coalesce("gap", F.lit(0.0))).alias("shift"))


def label_with_previous_quarter(label_panel: DataFrame, months: int = QUARTER) -> DataFrame:
    """Panel rows with the same area's label one quarter earlier; the first quarter has none.

    The window is partitioned by area, so each task holds one area's quarters.
    """
    w = Window.partitionBy(*AREA).orderBy("period")
    lagged = label_panel.select(*CELL, LABEL,
                                F.lag(LABEL).over(w).alias("fire_prev"),
                                F.lag("period").over(w).alias("prev_period"))
    return (lagged.filter(F.col("prev_period") == shifted_period(F.col("period"), -months))
                  .select(*CELL, LABEL, F.col("fire_prev").cast("int")))


def split_name(cutoff: str = HOLDOUT_CUTOFF):
    return F.when(F.col("period") <= F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))


def holdout_split_summary(lagged: DataFrame, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """Cells, fires and period range of the training and test parts."""
    return (lagged.groupBy(split_name(cutoff).alias("split"))
                  .agg(F.count(F.lit(1)).alias("cells"),
                       F.count_if(F.col(LABEL) == 1).alias("fires"),
                       F.min("period").alias("first_period"),
                       F.max("period").alias("last_period")))


def quarterly_fire_rate(label_panel: DataFrame) -> DataFrame:
    """Per quarter: areas, areas with a fire, and their share."""
    return (label_panel.groupBy("period")
                       .agg(F.count(F.lit(1)).alias("areas"),
                            F.count_if(F.col(LABEL) == 1).alias("fire_areas"))
                       .withColumn("fire_share", F.try_divide(F.col("fire_areas").cast("double"),
                                                              F.col("areas"))))


def area_fire_history(label_panel: DataFrame, incidents_by_area: DataFrame, universe: DataFrame) -> DataFrame:
    """Per universe area: quarters with fire, fire incidents, and first and last fire times."""
    quarters = label_panel.groupBy(*AREA).agg(F.count_if(F.col(LABEL) == 1).alias("fire_quarters"))
    fires = (incidents_by_area.filter(F.col("fire") == 1)
             .groupBy(*AREA).agg(F.count(F.lit(1)).alias("fire_incidents"),
                                 F.min("alm_dttm").alias("first_fire"),
                                 F.max("alm_dttm").alias("last_fire")))
    return (universe.join(quarters, AREA, "left").join(fires, AREA, "left")
                    .select(*AREA,
                            F.coalesce("fire_quarters", F.lit(0)).cast("bigint").alias("fire_quarters"),
                            F.coalesce("fire_incidents", F.lit(0)).cast("bigint").alias("fire_incidents"),
                            "first_fire", "last_fire"))


def top_fire_areas(history: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` areas by fire quarters, then fire incidents, then keys."""
    order = [F.col("fire_quarters").desc(), F.col("fire_incidents").desc(),
             F.col("TRACTCE10").asc(), F.col("BLOCKCE10").asc()]
    leaders = history.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          *AREA, "fire_quarters", "fire_incidents")


def quarter_index(period):
    """Consecutive integer per calendar quarter, so quarter windows can use ranges."""
    return F.year(period) * 4 + F.quarter(period)


def prior_fire_score(label_panel: DataFrame, quarters: int = 4) -> DataFrame:
    """Each panel cell with the number of its area's fire quarters among the ``quarters`` before it."""
    w = Window.partitionBy(*AREA).orderBy(quarter_index(F.col("period"))).rangeBetween(-quarters, -1)
    return label_panel.withColumn("score", F.coalesce(F.sum(LABEL).over(w), F.lit(0)).cast("int"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). These build on the cleaning fragments of the other modules.

def _qend(expr: str) -> str:
    return f"last_day(CAST(date_trunc('quarter', {expr}) AS DATE) + INTERVAL 2 MONTH)"


PANEL_CTE = f"""{CROSSWALK_CTE},
{ADDRESS_BOOK_CTE},
{AREA_ROLLUP_ONLY},
{AREA_PROFILE_ONLY},
{INSPECTIONS_BY_AREA_ONLY},
{INCIDENT_UNION_CTE},
{ADDRESS_KEYS_CTE},
{INCIDENTS_BY_AREA_ONLY},
area_universe AS (SELECT TRACTCE10, BLOCKCE10 FROM area_profile),
panel_bounds AS (
  SELECT min(t) AS lo, max(t) AS hi FROM (
    SELECT alm_dttm AS t FROM incidents_by_area UNION ALL SELECT INSPECTION_DATE FROM inspections_by_area)),
periods AS (
  SELECT last_day(CAST(d AS DATE) + INTERVAL 2 MONTH) AS period
  FROM (SELECT unnest(generate_series(CAST(date_trunc('quarter', lo) AS TIMESTAMP),
                                      CAST(date_trunc('quarter', hi) AS TIMESTAMP), INTERVAL 3 MONTH)) AS d
        FROM panel_bounds WHERE lo IS NOT NULL)),
fire_cells AS (
  SELECT DISTINCT {_qend('alm_dttm')} AS period, TRACTCE10, BLOCKCE10 FROM incidents_by_area WHERE fire = 1),
quarter_label_panel AS (
  SELECT p.period, u.TRACTCE10, u.BLOCKCE10, CASE WHEN f.period IS NULL THEN 0 ELSE 1 END AS fire
  FROM periods p CROSS JOIN area_universe u
  LEFT JOIN fire_cells f ON f.period = p.period AND f.TRACTCE10 = u.TRACTCE10 AND f.BLOCKCE10 = u.BLOCKCE10),
label_with_previous_quarter AS (
  SELECT c.period, c.TRACTCE10, c.BLOCKCE10, c.fire, p.fire AS fire_prev
  FROM quarter_label_panel c JOIN quarter_label_panel p
    ON p.period = last_day(c.period - INTERVAL 3 MONTH) AND p.TRACTCE10 = c.TRACTCE10 AND p.BLOCKCE10 = c.BLOCKCE10)"""

QUARTER_LABEL_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM quarter_label_panel"

LABEL_WITH_PREVIOUS_QUARTER_SQL = f"WITH {PANEL_CTE} SELECT * FROM label_with_previous_quarter"

NONFIRE_PANEL_CTE = """nonfire_code_panel AS (
  SELECT DISTINCT """ + _qend("i.alm_dttm") + """ AS period, i.TRACTCE10, i.BLOCKCE10, i.inci_type
  FROM incidents_by_area i SEMI JOIN area_universe u USING (TRACTCE10, BLOCKCE10)
  WHERE i.fire = 0 AND i.inci_type IS NOT NULL)"""

NONFIRE_CODE_PANEL_SQL = f"WITH {PANEL_CTE}, {NONFIRE_PANEL_CTE} SELECT * FROM nonfire_code_panel"

NONFIRE_CODE_TOTALS_SQL = f"""
WITH {PANEL_CTE}, {NONFIRE_PANEL_CTE},
incidents AS (
  SELECT inci_type, count(*) AS incidents
  FROM incidents_by_area SEMI JOIN area_universe USING (TRACTCE10, BLOCKCE10)
  WHERE fire = 0 AND inci_type IS NOT NULL GROUP BY inci_type)
SELECT inci_type, count(*) AS cells, any_value(incidents) AS incidents
FROM nonfire_code_panel JOIN incidents USING (inci_type) GROUP BY inci_type"""

COUNT_PANEL_CTE = """located_inspections AS (
  SELECT """ + _qend("INSPECTION_DATE") + """ AS period, TRACTCE10, BLOCKCE10, INSPECTION_RESULT,
         list_distinct(list_filter(string_split(VIOLATION, ' :: '), lambda t: t <> '')) AS tokens
  FROM inspections_by_area SEMI JOIN area_universe USING (TRACTCE10, BLOCKCE10)
  WHERE INSPECTION_DATE IS NOT NULL),
inspection_count_panel AS (
  SELECT period, TRACTCE10, BLOCKCE10, 'result' AS kind, INSPECTION_RESULT AS value, count(*) AS count
  FROM located_inspections WHERE INSPECTION_RESULT IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT period, TRACTCE10, BLOCKCE10, 'violation' AS kind, token AS value, count(*) AS count
  FROM (SELECT period, TRACTCE10, BLOCKCE10, unnest(tokens) AS token FROM located_inspections)
  GROUP BY ALL)"""

INSPECTION_COUNT_PANEL_SQL = f"WITH {PANEL_CTE}, {COUNT_PANEL_CTE} SELECT * FROM inspection_count_panel"

FEATURE_CTE = f"""{NONFIRE_PANEL_CTE}, {COUNT_PANEL_CTE},
feature_cells AS (
  SELECT period, TRACTCE10, BLOCKCE10, 'fire' AS feature, 1.0 AS value FROM quarter_label_panel WHERE fire = 1
  UNION ALL
  SELECT period, TRACTCE10, BLOCKCE10, 'code:' || inci_type, 1.0 FROM nonfire_code_panel
  UNION ALL
  SELECT period, TRACTCE10, BLOCKCE10, kind || ':' || value, CAST(count AS DOUBLE) FROM inspection_count_panel),
feature_totals AS (
  SELECT feature, CAST(sum(value) AS BIGINT) AS total, sum(value) >= 20 AS kept
  FROM feature_cells WHERE feature <> 'fire' GROUP BY feature
  UNION ALL
  SELECT 'fire', CAST(coalesce(sum(fire), 0) AS BIGINT), true FROM quarter_label_panel)"""

FEATURE_PRUNING_REPORT_SQL = f"WITH {PANEL_CTE}, {FEATURE_CTE} SELECT * FROM feature_totals"

EVENT_FEATURE_PANEL_SQL = f"""
WITH {PANEL_CTE}, {FEATURE_CTE},
kept_cells AS (SELECT * FROM feature_cells SEMI JOIN (SELECT feature FROM feature_totals WHERE kept) USING (feature)),
lag_periods AS (SELECT DISTINCT period FROM label_with_previous_quarter),
both_sides AS (
  SELECT period, TRACTCE10, BLOCKCE10, feature, value, 0.0 AS prev_value FROM kept_cells
  UNION ALL
  SELECT last_day(period + INTERVAL 3 MONTH), TRACTCE10, BLOCKCE10, feature, 0.0, value FROM kept_cells)
SELECT period, TRACTCE10, BLOCKCE10, feature, sum(value) AS value, sum(prev_value) AS prev_value
FROM both_sides SEMI JOIN lag_periods USING (period)
GROUP BY ALL HAVING sum(value) <> 0 OR sum(prev_value) <> 0"""

PRIOR_FEATURE_FIRE_RATES_SQL = f"""
WITH {PANEL_CTE}, {FEATURE_CTE},
dense AS (
  SELECT t.feature, l.fire, coalesce(c.value, 0) > 0 AS present
  FROM feature_totals t CROSS JOIN label_with_previous_quarter l
  LEFT JOIN feature_cells c ON c.feature = t.feature AND c.TRACTCE10 = l.TRACTCE10 AND c.BLOCKCE10 = l.BLOCKCE10
    AND last_day(c.period + INTERVAL 3 MONTH) = l.period
  WHERE t.kept),
counts AS (
  SELECT feature, count(*) FILTER (WHERE present) AS present_cells,
         count(*) FILTER (WHERE present AND fire = 1) AS present_fires,
         count(*) FILTER (WHERE NOT present) AS absent_cells,
         count(*) FILTER (WHERE NOT present AND fire = 1) AS absent_fires
  FROM dense GROUP BY feature)
SELECT *, present_fires / nullif(present_cells, 0) / nullif(absent_fires / nullif(absent_cells, 0), 0) AS ratio FROM counts"""

FEATURE_DRIFT_REPORT_SQL = f"""
WITH {PANEL_CTE}, {FEATURE_CTE},
dense AS (
  SELECT t.feature, l.period <= DATE '2016-06-30' AS training, coalesce(c.value, 0) AS value
  FROM feature_totals t CROSS JOIN label_with_previous_quarter l
  LEFT JOIN feature_cells c ON c.feature = t.feature AND c.TRACTCE10 = l.TRACTCE10 AND c.BLOCKCE10 = l.BLOCKCE10
    AND c.period = l.period
  WHERE t.kept),
per_value AS (
  SELECT feature, value, count(*) FILTER (WHERE training) AS train, count(*) FILTER (WHERE NOT training) AS test
  FROM dense GROUP BY feature, value),
shares AS (
  SELECT feature, sum(train) OVER upto / nullif(sum(train) OVER whole, 0) AS train_share,
         sum(test) OVER upto / nullif(sum(test) OVER whole, 0) AS test_share
  FROM per_value WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)),
shifts AS (SELECT feature, max(abs(train_share - test_share)) AS shift FROM shares GROUP BY feature),
means AS (
  SELECT feature, avg(value) FILTER (WHERE training) AS train_mean, avg(value) FILTER (WHERE NOT training) AS test_mean
  FROM dense GROUP BY feature)
SELECT t.feature, train_mean, test_mean, shift
FROM feature_totals t LEFT JOIN means USING (feature) LEFT JOIN shifts USING (feature) WHERE t.kept"""

HOLDOUT_SPLIT_SUMMARY_SQL = f"""
WITH {PANEL_CTE}
SELECT CASE WHEN period <= DATE '2016-06-30' THEN 'train' ELSE 'test' END AS split,
       count(*) AS cells, count(*) FILTER (WHERE fire = 1) AS fires,
       min(period) AS first_period, max(period) AS last_period
FROM label_with_previous_quarter GROUP BY 1"""

QUARTERLY_FIRE_RATE_SQL = f"""
WITH {PANEL_CTE}
SELECT period, count(*) AS areas, count(*) FILTER (WHERE fire = 1) AS fire_areas,
       (count(*) FILTER (WHERE fire = 1)) / count(*) AS fire_share
FROM quarter_label_panel GROUP BY period"""

AREA_FIRE_HISTORY_CTE = """area_fire_history AS (
  SELECT u.TRACTCE10, u.BLOCKCE10,
         CAST(coalesce(q.fire_quarters, 0) AS BIGINT) AS fire_quarters,
         CAST(coalesce(f.fire_incidents, 0) AS BIGINT) AS fire_incidents,
         f.first_fire, f.last_fire
  FROM area_universe u
  LEFT JOIN (SELECT TRACTCE10, BLOCKCE10, count(*) FILTER (WHERE fire = 1) AS fire_quarters
             FROM quarter_label_panel GROUP BY ALL) q USING (TRACTCE10, BLOCKCE10)
  LEFT JOIN (SELECT TRACTCE10, BLOCKCE10, count(*) AS fire_incidents, min(alm_dttm) AS first_fire,
                    max(alm_dttm) AS last_fire
             FROM incidents_by_area WHERE fire = 1 GROUP BY ALL) f USING (TRACTCE10, BLOCKCE10))"""

AREA_FIRE_HISTORY_SQL = f"WITH {PANEL_CTE}, {AREA_FIRE_HISTORY_CTE} SELECT * FROM area_fire_history"

TOP_FIRE_AREAS_SQL = f"""
WITH {PANEL_CTE}, {AREA_FIRE_HISTORY_CTE}
SELECT CAST(row_number() OVER (ORDER BY fire_quarters DESC, fire_incidents DESC, TRACTCE10, BLOCKCE10) AS INTEGER) AS rank,
       TRACTCE10, BLOCKCE10, fire_quarters, fire_incidents
FROM area_fire_history
ORDER BY fire_quarters DESC, fire_incidents DESC, TRACTCE10, BLOCKCE10 LIMIT 20"""

PERSISTENCE_COUNTS_CTE = """counts AS (
  SELECT count(*) FILTER (WHERE fire = 0 AND fire_prev = 0) AS tn,
         count(*) FILTER (WHERE fire = 0 AND fire_prev = 1) AS fp,
         count(*) FILTER (WHERE fire = 1 AND fire_prev = 0) AS fn,
         count(*) FILTER (WHERE fire = 1 AND fire_prev = 1) AS tp
  FROM label_with_previous_quarter WHERE period > DATE '2016-06-30')"""

PERSISTENCE_CONFUSION_MATRIX_SQL = f"WITH {PANEL_CTE}, {PERSISTENCE_COUNTS_CTE} SELECT * FROM counts"

PERSISTENCE_METRICS_SQL = f"WITH {PANEL_CTE}, {PERSISTENCE_COUNTS_CTE} {METRICS_FROM_COUNTS_SQL}"

PRIOR_SCORE_CTE = """scored AS (
  SELECT c.period, c.TRACTCE10, c.BLOCKCE10, c.fire,
         (SELECT coalesce(sum(p.fire), 0) FROM quarter_label_panel p
          WHERE p.TRACTCE10 = c.TRACTCE10 AND p.BLOCKCE10 = c.BLOCKCE10
            AND p.period < c.period AND p.period >= last_day(c.period - INTERVAL 12 MONTH)) AS score
  FROM quarter_label_panel c WHERE c.period > DATE '2016-06-30'),
score_counts AS (
  SELECT score AS threshold, count(*) FILTER (WHERE fire = 1) AS pos, count(*) FILTER (WHERE fire = 0) AS neg
  FROM scored GROUP BY score)"""

PRIOR_FIRE_ROC_POINTS_SQL = f"""
WITH {PANEL_CTE}, {PRIOR_SCORE_CTE},
points AS (
  SELECT * FROM score_counts
  UNION ALL
  SELECT max(threshold) + 1, 0, 0 FROM score_counts HAVING count(*) > 0)
SELECT CAST(threshold AS INTEGER) AS threshold,
       sum(neg) OVER (ORDER BY threshold DESC) / nullif(sum(neg) OVER (), 0) AS fpr,
       sum(pos) OVER (ORDER BY threshold DESC) / nullif(sum(pos) OVER (), 0) AS tpr
FROM points"""

PRIOR_FIRE_ROC_AUC_SQL = f"""
WITH {PANEL_CTE}, {PRIOR_SCORE_CTE},
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY threshold ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS neg_below
  FROM score_counts)
SELECT sum(pos * (neg_below + neg / 2.0)) / nullif(CAST(sum(pos) AS DOUBLE) * sum(neg), 0) AS auc FROM ranked"""
