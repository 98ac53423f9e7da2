"""Jobs around the risk model: backtest, further learners, backlog feature and saved models."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from emberscope.operators import inspections, metrics, model_matrix
from emberscope.plans import model
from emberscope.plans.context import AreaTables

CELL = ["period", "TRACTCE10", "BLOCKCE10"]
AREA = CELL[1:]


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return AreaTables(spark, sf0001)


def test_area_under_the_curve_equals_all_pairs(spark):
    draw = random.Random(4)
    rows = [(g, int(draw.random() < 0.3), round(draw.random(), draw.choice([1, 3]))) for g in "ab" for _ in range(300)]
    rows += [("c", 1, 0.5), ("d", 0, 0.5)]  # one kind is missing
    frame = spark.createDataFrame(rows, "g string, fire int, score double")
    found = {r.g: r.auc for r in metrics.auc_by_group(frame, "g", ranges=5).collect()}
    for group in "ab":
        pos, neg = ([s for g, y, s in rows if g == group and y == kind] for kind in (1, 0))
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert found[group] == pytest.approx(wins / len(pos) / len(neg))
    assert found["c"] is None and found["d"] is None


def test_backtest_laws_and_no_look_ahead(spark, tables):
    forecast = model.RollingForecast(tables, rounds=4)
    rows = sorted(forecast.report().collect(), key=lambda r: r.period)
    assert [r.period for r in rows] == forecast.periods
    for r, following in zip(rows, rows[1:]):
        assert r.tp <= r.fires and r.fp <= r.cells - r.fires
        assert r.train_cells + r.cells == following.train_cells
    # Without anything that happened in or after the second test quarter, the first two are predicted alike.
    cut = AreaTables(spark, tables.inputs.root)
    known = F.col("period") < F.lit(forecast.periods[1])
    cut.__dict__["feature_cells"] = tables.feature_cells.filter(known)
    cut.__dict__["label_panel"] = tables.label_panel.withColumn("fire", F.when(known, F.col("fire")).otherwise(0))
    blind = model.RollingForecast(cut, rounds=4)
    score = lambda f: {tuple(r[k] for k in CELL): r.score for r in f.scored().filter(F.col("period") <= forecast.periods[1]).collect()}
    assert score(blind) == pytest.approx(score(forecast))


def test_balance_carries_over_quiet_quarters(spark):
    ends = [dt.date(2015, 3, 31), dt.date(2015, 6, 30), dt.date(2015, 9, 30), dt.date(2015, 12, 31)]
    backlog = spark.createDataFrame([(ends[0], 1, 1, 5, 1), (ends[2], 1, 1, 0, 6)],
                                    "period date, TRACTCE10 int, BLOCKCE10 int, violations_found long, abated long")
    cells = spark.createDataFrame([(p, t, 1) for p in ends[1:] for t in (1, 2)], "period date, TRACTCE10 int, BLOCKCE10 int")
    found = {(r.TRACTCE10, r.period): r.open_prev for r in inspections.open_balance_before(backlog, cells).collect()}
    assert [found[1, p] for p in ends[1:]] == [4, 4, -2]
    assert [found[2, p] for p in ends[1:]] == [0, 0, 0]


def test_backlog_rows_and_reports(spark, sf0001, tables, tmp_path):
    out = str(tmp_path / "run")
    rows = model.inspection_backlog_features(spark, sf0001, out)
    assert rows.count() == tables.lagged_labels.count()
    later = F.col("period") > "2016-06-30"
    assert rows.filter(later != F.col("prediction_with").isNotNull()).isEmpty()
    reports = spark.read.parquet(f"{out}/report").collect()
    assert {r.open_balance for r in reports} == {"without", "with"}
    assert {r.tp + r.fn for r in reports} == {rows.filter(later & (F.col("fire") == 1)).count()}
