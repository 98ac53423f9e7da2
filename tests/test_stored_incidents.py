"""Adding extracts to the stored quarterly table, on made-up incidents."""

import datetime as dt

import pytest

from emberscope.operators.incident_store import QuarterlyIncidents

INCIDENTS = "alm_dttm timestamp_ntz, inci_type string, fire int, TRACTCE10 int, BLOCKCE10 int"
Q1, Q2 = dt.date(2015, 3, 31), dt.date(2015, 6, 30)


def at(month, code, tract=1):
    return dt.datetime(2015, month, 2, 10), code, int((code or "").startswith("1")), tract, 1


@pytest.fixture
def frames(spark):
    universe = spark.createDataFrame([(1, 1), (2, 1)], "TRACTCE10 int, BLOCKCE10 int")
    return lambda rows: (spark.createDataFrame(rows, INCIDENTS), universe)


def test_late_and_repeated_rows(spark, frames, tmp_path):
    store = QuarterlyIncidents(spark, str(tmp_path / "table")).create()
    store.add(*frames([at(1, "300"), at(2, None), at(4, "300", tract=2), at(1, "300", tract=9)]))
    newer = [at(2, None), at(3, "111"), at(4, "111", tract=2), at(5, "500"), at(5, "500")]
    changes = {tuple(r) for r in store.add(*frames(newer)).collect()}
    assert changes == {(Q1, 1, 1, 2, 3, 0, 1), (Q2, 2, 1, 1, 2, 0, 1), (Q2, 1, 1, 0, 1, 0, 0)}
    table = sorted(map(tuple, store.cells().collect()))
    assert store.add(*frames(newer)).isEmpty()
    assert sorted(map(tuple, store.cells().collect())) == table
    rebuilt = QuarterlyIncidents(spark, str(tmp_path / "rebuilt")).create()
    rebuilt.add(*frames([at(1, "300"), at(4, "300", tract=2), *newer]))
    assert sorted(map(tuple, rebuilt.cells().collect())) == table


def test_a_run_that_stopped_halfway_is_completed(spark, frames, tmp_path):
    store = QuarterlyIncidents(spark, str(tmp_path / "table")).create()
    given, universe = frames([at(1, "300"), at(3, "111")])
    # As if the run had ended after storing the incidents and before counting them.
    given.selectExpr("*", "date'2015-03-31' AS period").write.mode("append").partitionBy("period").parquet(store.incidents_path)
    assert [tuple(r) for r in store.add(given, universe).collect()] == [(Q1, 1, 1, 0, 2, 0, 1)]


def test_empty_extract_and_existing_table(spark, frames, tmp_path):
    store = QuarterlyIncidents(spark, str(tmp_path / "table")).create()
    assert store.add(*frames([])).isEmpty() and store.cells().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        store.create()
