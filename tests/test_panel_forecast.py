"""The forecast quarter's features are the last panel quarter's pruned features, one quarter later."""

from __future__ import annotations

import datetime as dt

from emberscope.operators import panel


def test_next_quarter_features_on_made_up_cells(spark):
    q1, q2, q3 = dt.date(2016, 9, 30), dt.date(2016, 12, 31), dt.date(2017, 3, 31)
    # Made-up panel: two areas over two quarters; area (9, 9) is not in the panel.
    labels = spark.createDataFrame([(q1, 1, 1, 0), (q1, 1, 2, 1), (q2, 1, 1, 1), (q2, 1, 2, 0)],
                                   "period date, TRACTCE10 int, BLOCKCE10 int, fire int")
    cells = spark.createDataFrame([
        (q1, 1, 2, "fire", 1.0),
        (q2, 1, 1, "fire", 1.0),
        (q1, 1, 1, "code:A", 15.0),   # same feature earlier: counts toward the total only
        (q2, 1, 1, "code:A", 5.0),    # total 20 -> kept
        (q2, 1, 2, "code:B", 19.0),   # total 19 -> pruned
        (q2, 1, 2, "code:C", 0.0),    # kept by total, but a zero value is no entry
        (q2, 1, 2, "code:C", 0.0),
        (q1, 1, 2, "code:C", 25.0),
        (q2, 9, 9, "code:A", 30.0),   # area outside the panel
    ], "period date, TRACTCE10 int, BLOCKCE10 int, feature string, value double")
    got = sorted(tuple(r) for r in panel.next_quarter_features(labels, cells, q2, min_total=20).collect())
    assert got == [(q3, 1, 1, "code:A", 0.0, 5.0), (q3, 1, 1, "fire", 0.0, 1.0)]
