"""Panels over periods other than quarters, and reports on the model's errors and on changed features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberscope.functions import period_end, period_ends
from emberscope.operators import metrics, panel
from emberscope.plans import model
from emberscope.plans.context import AreaTables


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return AreaTables(spark, sf0001)


def test_period_ends(spark):
    days = [dt.date(2015, m, d) for m in range(1, 13) for d in (1, 28)] + [dt.date(2016, 2, 29), dt.date(2015, 8, 31)]
    frame = spark.createDataFrame([(d,) for d in days], "day date")
    for months in (1, 3, 6):
        for r in frame.select("day", period_end(F.col("day"), months).alias("end")).collect():
            last = (r.day.month - 1) // months * months + months
            assert r.end == dt.date(r.day.year + last // 12, last % 12 + 1, 1) - dt.timedelta(1)
    ends = spark.range(1).select(period_ends(dt.date(2015, 8, 31), dt.date(2016, 7, 1), 6).alias("ends")).first().ends
    assert ends == [dt.date(2015, 12, 31), dt.date(2016, 6, 30), dt.date(2016, 12, 31)]


def test_longer_periods_hold_the_fires_of_the_shorter_ones(tables):
    labels = {months: {(r.period, r.TRACTCE10, r.BLOCKCE10): r.fire for r in tables.with_periods(months).label_panel.collect()}
              for months in (1, 3, 6)}
    assert labels[3] == {(r.period, r.TRACTCE10, r.BLOCKCE10): r.fire for r in tables.label_panel.collect()}
    for months in (3, 6):
        merged = {}
        for (period, *area), fire in labels[1].items():
            last = (period.month - 1) // months * months + months
            end = dt.date(period.year + last // 12, last % 12 + 1, 1) - dt.timedelta(1)
            merged[end, *area] = max(fire, merged.get((end, *area), 0))
        assert {k for k, fire in merged.items() if fire} == {k for k, fire in labels[months].items() if fire}


def test_inspections_are_counted_once_for_all_lengths(spark, sf0001, monkeypatch):
    tables, count, calls = AreaTables(spark, sf0001), panel.inspection_count_panel, []
    monkeypatch.setattr(panel, "inspection_count_panel", lambda *args, **named: calls.append(1) or count(*args, **named))
    found = {months: sorted(map(tuple, tables.with_periods(months).count_panel.collect())) for months in (1, 3, 6)}
    assert len(calls) == 1
    for months, rows in found.items():
        assert rows == sorted(map(tuple, count(tables.inspections_by_area, tables.universe, months).collect()))


def test_one_report_per_period_length(tables):
    rows = {r.period_length: r for r in model.report_by_period_length(tables, rounds=3).collect()}
    assert set(rows) == {"month", "quarter", "half-year"}
    split = {r.split: r for r in panel.holdout_split_summary(tables.lagged_labels).collect()}
    quarter = rows["quarter"]
    assert (quarter.train_cells, quarter.cells, quarter.fires) == (split["train"].cells, split["test"].cells, split["test"].fires)
    for r in rows.values():
        assert r.tp + r.fn == r.fires and r.tn + r.fp == r.cells - r.fires
    assert rows["month"].cells > quarter.cells > rows["half-year"].cells


def test_errors_by_category(spark):
    scored = spark.createDataFrame([(1, 0, 0), (1, 0, 1), (1, 1, 1), (2, 1, 0), (2, 1, 1), (3, 0, 0)],
                                   "area int, fire int, prediction int")
    profile = spark.createDataFrame([(1, "x", None), (2, "x ", None), (3, "x", "n")], "area int, town string, school string")
    found = metrics.errors_by_category(scored, profile, ["area"], ["town", "school"])
    assert {tuple(r) for r in found.collect()} == {
        ("town", "x", 4, 1, 2, 1, 0, 1, 1.0, 1 / 3), ("town", "x ", 2, 2, 0, 0, 1, 1, 0.5, None),
        ("school", None, 5, 3, 1, 1, 1, 2, 2 / 3, 0.5), ("school", "n", 1, 0, 1, 0, 0, 0, None, 0.0)}


def test_errors_add_up_to_the_report(tables):
    m = model.RiskModel(tables, rounds=3)
    predictions = m.predictions().checkpoint(eager=True)
    total = metrics.confusion_matrix(predictions).first()
    found = metrics.errors_by_category(predictions, tables.area_profile, panel.AREA, ["OWNERDESC", "NEIGHCODE"])
    for r in found.groupBy("category").agg(*[F.sum(c).alias(c) for c in metrics.CONFUSION]).collect():
        assert tuple(r)[1:] == tuple(total)


def test_drift_without_test_cells(spark):
    cells = [(dt.date(2015, 3, 31), 1, 1, fire) for fire in (0, 1)]
    lagged = spark.createDataFrame(cells, "period date, TRACTCE10 int, BLOCKCE10 int, fire int")
    features = lagged.filter("fire = 1").selectExpr("period", "TRACTCE10", "BLOCKCE10", "'fire' AS feature", "1D AS value")
    pruning = spark.createDataFrame([("fire", True), ("code:300", True), ("rare", False)], "feature string, kept boolean")
    found = panel.feature_drift_report(features, lagged, pruning)
    assert {tuple(r) for r in found.collect()} == {("fire", 0.5, None, None), ("code:300", 0.0, None, None)}
