"""The distributed booster against a brute-force dense NumPy version of the same method."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from emberscope.operators import metrics
from emberscope.plans import model
from emberscope.plans.context import AreaTables

KEYS = ["period", "TRACTCE10", "BLOCKCE10"]
AREA = ["TRACTCE10", "BLOCKCE10"]


def made_up_panel(seed: int = 7, areas: int = 12, quarters: int = 8):
    """Invented cells with a planted signal: fire mostly follows 'a' above 2 or area attribute 'g'."""
    rng = np.random.default_rng(seed)
    rows, cell_entries, area_entries = [], [], []
    g_of = {}
    for t in range(areas):
        g = float(rng.integers(0, 3))
        g_of[t] = g
        if g:
            area_entries.append((100 + t, 1, "g", g))
        area_entries.append((100 + t, 1, "h", float(rng.integers(0, 4))))
    for q in range(quarters):
        period = dt.date(2015 + q // 4, 3 * (q % 4) + 1, 1)
        for t in range(areas):
            a = float(rng.integers(0, 5))
            b = float(rng.integers(0, 3))
            signal = (a > 2) or (g_of[t] == 2)
            fire = int(signal if rng.random() > 0.1 else not signal)
            rows.append((period, 100 + t, 1, fire))
            for name, v in (("a", a), ("b", b)):
                if v:
                    cell_entries.append((period, 100 + t, 1, name, v))
    # An odd row: a cell with no entries at all.
    rows.append((dt.date(2017, 1, 1), 100, 1, 1))
    return rows, cell_entries, area_entries


@pytest.fixture(scope="module")
def panel_frames(spark):
    rows, cells, areas = made_up_panel()
    rows_df = spark.createDataFrame(rows, "period date, TRACTCE10 int, BLOCKCE10 int, fire int")
    cells_df = spark.createDataFrame(cells, "period date, TRACTCE10 int, BLOCKCE10 int, feature string, value double")
    areas_df = spark.createDataFrame(areas, "TRACTCE10 int, BLOCKCE10 int, feature string, value double")
    return (rows, cells, areas), (rows_df, cells_df, areas_df)


def test_report_laws_on_real_tables(spark, sf0001):
    m = model.RiskModel(AreaTables(spark, sf0001), rounds=5)
    predictions = m.predictions()
    test = m.test_cells()
    report = metrics.risk_report(predictions).first()
    assert report["tn"] + report["fp"] + report["fn"] + report["tp"] == test.count()
    assert report["tp"] + report["fn"] == test.filter("fire = 1").count()
    assert predictions.count() == predictions.select(*KEYS).distinct().count()
    stumps = m.ensemble.stumps_frame().collect()
    assert [s["round"] for s in stumps] == list(range(1, len(stumps) + 1))


def test_latest_quarter_ranking_laws(spark, sf0001):
    m = model.RiskModel(AreaTables(spark, sf0001), rounds=6, lagged_only=True)
    ranked = m.latest_quarter_ranking().collect()
    latest = m.cells.agg({"period": "max"}).first()[0]
    areas = m.cells.filter(m.cells.period == latest).count()
    assert len(ranked) == areas and {r["period"] for r in ranked} == {latest}
    scores = [r["score"] for r in ranked]
    for r in ranked:
        assert r["rank"] == 1 + sum(1 for s in scores if s > r["score"])
    # Each score equals the ensemble's own sum of stump values for that area.
    scored = m.ensemble.transform(m.cells.filter(m.cells.period == latest).select(*KEYS), KEYS,
                                  m.cell_features, AREA, m.area_features)
    want = {tuple(r[k] for k in AREA): r["score"] for r in scored.collect()}
    assert {tuple(r[k] for k in AREA): r["score"] for r in ranked} == pytest.approx(want)


def test_next_quarter_forecast_matches_hand_scoring(spark, sf0001):
    import datetime as _dt
    from emberscope.operators.panel import MIN_FEATURE_TOTAL
    t = AreaTables(spark, sf0001)
    f = model.NextQuarterForecast(t, rounds=6)
    last = f.last_period
    assert last == t.label_panel.agg({"period": "max"}).first()[0]
    month = last.month + 4
    target = _dt.date(last.year + (month > 12), (month - 1) % 12 + 1, 1) - _dt.timedelta(days=1)
    # The model trains on every lagged panel quarter.
    assert f.model.train_cells().count() == f.model.cells.count()

    # Brute force: totals over all cells decide pruning; the last quarter's kept cells become *_prev.
    cells = t.feature_cells.collect()
    totals = {}
    for r in cells:
        totals[r["feature"]] = totals.get(r["feature"], 0.0) + r["value"]
    kept = {k for k, v in totals.items() if k == "fire" or v >= MIN_FEATURE_TOTAL}
    areas = {tuple(r[k] for k in AREA) for r in t.label_panel.filter(t.label_panel.period == last).collect()}
    want_cells = {}
    for r in cells:
        key = tuple(r[k] for k in AREA)
        if r["period"] == last and r["feature"] in kept and key in areas and r["value"] != 0:
            want_cells.setdefault(key, {})[r["feature"] + "_prev"] = r["value"]
    got_cells = {}
    for r in f.features().collect():
        assert r["period"] == target
        got_cells.setdefault(tuple(r[k] for k in AREA), {})[r["feature"]] = r["value"]
    assert got_cells == want_cells

    area_feats = {}
    for r in f.model.area_features.collect():
        area_feats.setdefault(tuple(r[k] for k in AREA), {})[r["feature"]] = r["value"]
    stumps = f.model.ensemble.stumps
    rows = f.forecast().collect()
    assert len(rows) == len(areas) and {tuple(r[k] for k in AREA) for r in rows} == areas
    for r in rows:
        key = tuple(r[k] for k in AREA)
        x = {**area_feats.get(key, {}), **want_cells.get(key, {})}
        score = sum(s.value_below if x.get(s.feature, 0.0) <= s.threshold else s.value_above for s in stumps)
        assert r["period"] == target
        assert r["score"] == pytest.approx(score)
        assert r["prediction"] == int(r["score"] > 0)
    scores = [r["score"] for r in rows]
    for r in rows:
        assert r["rank"] == 1 + sum(1 for s in scores if s > r["score"])
