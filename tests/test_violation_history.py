"""Open violations over time, on made-up inspections and incidents."""

import datetime as dt

import pytest

from emberscope.operators import violation_history as history
from emberscope.operators.incidents import incident_extracts_union
from emberscope.sources.tables import RAW_SCHEMAS

FOUND, ABATED = "Violations Found", "Abated"


def day(n):
    return dt.date(2015, 1, n)


@pytest.fixture
def book(spark):
    rows = [("A", "OAK ST", "1"), ("A", "OAK ST", "1"), ("B", "OAK ST", "1"), ("C", "ELM ST", "2")]
    return spark.createDataFrame(rows, "PARID string, PROPERTYADDRESS string, PROPERTYHOUSENUM string")


def inspected(spark, rows):
    full = [(None, parcel, date, result, violation, None, None) for parcel, date, result, violation in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS["inspections"])


ROWS = [
    ("A", "2015-01-01", ABATED, "Roof"),  # nothing is open yet
    ("A", "2015-01-03", FOUND, "Roof :: Weeds"),
    ("A", "2015-01-03T10:00:00", ABATED, "Stairs"),  # the same day finds something, so it closes nothing
    ("A", "2015-01-05", FOUND, "Weeds :: éclair :: "),
    ("A", "2015-01-05", "Closed-No Violations", "Porch"),
    ("A", "2015-01-08", ABATED, None),
    ("A", "2015-01-09", ABATED, None),
    ("A", "2015-01-20", FOUND, None),
    ("A", "0000-00-00", FOUND, "Roof"), ("A", None, FOUND, "Roof"),
    ("C", "2015-01-02", "Closed-No Violations", None),
    (" A", "2015-01-04", FOUND, "Roof"), (None, "2015-01-04", FOUND, "Roof"), ("Z", "2015-01-04", FOUND, "Roof"),
]


def test_episodes_open_and_close(spark, book):
    want = [("A", day(3), day(8), 5, 2, ["Roof", "Weeds", "éclair"]), ("A", day(20), None, None, 1, [])]
    for rows in (ROWS, ROWS[::-1] * 2):  # neither order nor repeats matter
        found = history.violation_episodes(inspected(spark, rows), book)
        assert sorted(map(tuple, found.collect())) == want


def test_no_inspections(spark, book):
    assert history.violation_episodes(inspected(spark, []), book).isEmpty()


def fires(spark, calls):
    rows = [(str(i), time, None, code, None, number, None, street, "ST")
            for i, (time, code, number, street) in enumerate(calls)]
    schema = RAW_SCHEMAS["incidents_new"]
    return incident_extracts_union(spark.createDataFrame(rows[:1], schema), spark.createDataFrame(rows, schema))


def test_what_was_known_before_a_fire(spark, book):
    calls = [("2015-01-08T23:00:00", "111", "1", "OAK"),  # on the day of the abatement, before which all was open
             ("2015-01-09T01:00:00", "111", "1", "OAK"), ("2015-01-03T01:00:00", None, "1", "OAK"),
             ("2015-01-25T01:00:00", "100", "1", "OAK"), ("2015-01-02T01:00:00", "100", "2", "ELM"),
             ("2015-01-30T01:00:00", "300", "2", "ELM"), ("NOT RECORDED", "111", "2", "ELM")]
    found = history.fires_with_inspection_history(fires(spark, calls), book, inspected(spark, ROWS))
    rows = {(r.PARID, r.alm_dttm.day): tuple(r)[3:] for r in found.collect()}
    assert rows == {
        ("A", 8): (day(5), 3, 3, day(3)), ("A", 9): (day(8), 1, 4, None), ("A", 25): (day(20), 5, 6, day(20)),
        ("B", 8): (None, None, 0, None), ("B", 9): (None, None, 0, None), ("B", 25): (None, None, 0, None),
        ("C", 2): (None, None, 0, None)}
    assert found.count() == len(rows)
