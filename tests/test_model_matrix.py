"""One matrix row per cell, holding exactly the cell's and its area's nonzero features."""

from __future__ import annotations

from datetime import date

from emberscope.operators.model_matrix import cell_features, model_matrix
from emberscope.operators.panel import event_feature_panel, prior_feature_fire_rates

CELLS = "period date, TRACTCE10 int, BLOCKCE10 int, fire int, fire_prev int"
CELL_FEATURES = "period date, TRACTCE10 int, BLOCKCE10 int, feature string, value double"
AREA_FEATURES = "TRACTCE10 int, BLOCKCE10 int, feature string, value double"
Q1, Q3 = date(2016, 3, 31), date(2016, 9, 30)


def test_each_cell_has_one_row_with_its_features(spark):
    # Made-up cells: area 2 has no features of its own in either quarter, area 3 none at all.
    cells = spark.createDataFrame([(q, a, 1, int(a == 1), 0) for q in (Q1, Q3) for a in (1, 2, 3)], CELLS)
    own = spark.createDataFrame([(Q1, 1, 1, "code:300", 1.0), (Q1, 1, 1, "result:Abated", 4.0),
                                 (Q3, 1, 1, "code:300_prev", 1.0), (Q3, 9, 1, "code:300", 1.0)], CELL_FEATURES)
    static = spark.createDataFrame([(1, 1, "profile:LOTAREA", 50.0), (2, 1, "profile:LOTAREA", 70.0)], AREA_FEATURES)
    rows = {(r["period"], r["TRACTCE10"]): r for r in model_matrix(cells, own, static).collect()}
    assert len(rows) == 6
    assert rows[Q1, 1]["features"] == {"code:300": 1.0, "result:Abated": 4.0, "profile:LOTAREA": 50.0}
    assert rows[Q3, 1]["features"] == {"code:300_prev": 1.0, "profile:LOTAREA": 50.0}
    assert rows[Q3, 2]["features"] == {"profile:LOTAREA": 70.0}
    assert rows[Q1, 3]["features"] == {}
    assert {k[0]: r["split"] for k, r in rows.items()} == {Q1: "train", Q3: "test"}


def test_features_of_one_name_are_added_up(spark):
    # Made-up: a result that ends in "_prev" meets the earlier value of another one.
    cells = spark.createDataFrame([(Q1, 1, 1, 0, 0)], CELLS)
    own = spark.createDataFrame([(Q1, 1, 1, "result:x_prev", 2.0), (Q1, 1, 1, "result:x_prev", 3.0)], CELL_FEATURES)
    [row] = model_matrix(cells, own, spark.createDataFrame([], AREA_FEATURES)).collect()
    assert row["features"] == {"result:x_prev": 5.0}


def test_cell_features_read_the_event_features_once(spark):
    events = spark.createDataFrame([(Q1, 1, 1, "fire", 1.0, 1.0), (Q1, 1, 1, "code:300", 2.0, 0.0)],
                                   "period date, TRACTCE10 int, BLOCKCE10 int, feature string, value double, prev_value double")
    both = cell_features(events)
    assert {(r.feature, r.value) for r in both.collect()} == {("fire_prev", 1.0), ("code:300", 2.0)}
    assert [r.feature for r in cell_features(events, lagged_only=True).collect()] == ["fire_prev"]
    assert both._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_event_features_are_summed_without_their_names(spark):
    cells = spark.createDataFrame([(q, 1, 1, "code:300", 20.0) for q in (Q1, date(2016, 6, 30))], CELL_FEATURES)
    labels = spark.createDataFrame([(q, 1, 1, 0) for q in (Q1, date(2016, 6, 30))], "period date, TRACTCE10 int, BLOCKCE10 int, fire int")
    found = event_feature_panel(labels, cells)
    assert [tuple(r) for r in found.collect()] == [(date(2016, 6, 30), 1, 1, "code:300", 20.0, 20.0)]
    [sums] = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines()
              if "Aggregate [" in line and "prev_value" in line]
    assert "feature" not in sums


def test_fires_after_a_feature_need_no_sums_per_cell(spark):
    """Two quarters of two areas, made up: the code of the first quarter comes before a fire in one area only."""
    later = date(2016, 6, 30)
    cells = spark.createDataFrame([(q, t, 1, "code:300", 20.0) for q in (Q1, later) for t in (1, 2)], CELL_FEATURES)
    lagged = spark.createDataFrame([(later, 1, 1, 1), (later, 2, 1, 0), (later, 3, 1, 1)],
                                   "period date, TRACTCE10 int, BLOCKCE10 int, fire int")
    pruning = spark.createDataFrame([("code:300", True), ("fire", True), ("code:1", False)], "feature string, kept boolean")
    found = prior_feature_fire_rates(cells, lagged, pruning)
    assert {tuple(r) for r in found.collect()} == {("code:300", 2, 1, 1, 1, 0.5), ("fire", 0, 0, 3, 2, None)}
    sums = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert not any("TRACTCE10" in line for line in sums)
