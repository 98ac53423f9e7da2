"""Odd spellings in the raw inputs, CSV inputs and streaming runs. All values here are made up for the tests."""

import shutil

import pytest
from pyspark.sql import functions as F

from emberscope import functions as f
from emberscope.plans.context import AreaTables
from emberscope.sources.tables import CENSUS_TABLES, read_raw
from emberscope.streaming.incidents import streaming_incidents_by_area


def values(spark, function, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[1] for r in rows.select("i", function(F.col("t"))).orderBy("i").collect()]


def test_street_ends_at_the_unit_mark_and_loses_all_outer_space(spark):
    assert values(spark, f.scrub_street, ["OAK #2\nREAR", " OAK ST ", "OAK, PGH\t", None]) == ["OAK", "OAK ST", "OAK", None]


def test_times_with_anything_after_them_are_null(spark):
    assert values(spark, f.parse_inspection_time, ["2015-01-02\n", "2015-01-02T03:04:05\n", "2015-01-02 "]) == [None] * 3
    assert values(spark, f.parse_alarm_time, ["01/02/2015 03:04\n", "2015-01-02T03:04:05\n"]) == [None] * 2
    assert values(spark, f.parse_inspection_time, ["2015-01-02"])[0].year == 2015


def test_only_decimal_numbers_are_estimates(spark):
    assert values(spark, f.numeric_value, ["12", "-1.5", "1e3", "1d", "NaN", "Infinity", "-", "(X)", None]) == [
        12.0, -1.5, 1000.0, None, None, None, None, None, None]


def test_oversized_tract_numbers_are_null(spark):
    labels = ["Block Group 1, Census Tract 12.01, x, y", "Block Group 1, Census Tract 99999999999, x, y"]
    assert values(spark, f.tract_from_label, labels) == [1201, None]


def test_csv_inputs_give_the_same_profile(spark, odd, tmp_path):
    for name in ("parcels", "assessments", *CENSUS_TABLES):
        table = read_raw(spark, odd, name)
        table.select(F.lit(1).alias("extra"), *reversed(table.columns)).write.csv(
            f"{tmp_path}/{name}.csv", header=True, escape='"', emptyValue='""',
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    from_csv = AreaTables(spark, str(tmp_path), "csv").area_profile
    expected = AreaTables(spark, odd).area_profile
    assert expected.count() > 0
    keys = [c for c, kind in expected.dtypes if kind != "double"]
    rows = lambda df: sorted(map(str, df.select(*keys, *[F.round(c, 6) for c in df.columns if c not in keys]).collect()))
    assert rows(from_csv) == rows(expected)


@pytest.mark.parametrize("same_path", [True, False])
def test_every_streaming_run_holds_its_own_input_alone(spark, odd, sf0001, tmp_path, same_path):
    counts = []
    for run, source in enumerate((odd, sf0001)):
        folder = tmp_path / ("input" if same_path else str(run)) / "tables"
        folder.mkdir(parents=True, exist_ok=True)
        for name in ("parcels", "assessments", "incidents_pre14", "incidents_new", "inspections"):
            shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")
        streamed = streaming_incidents_by_area(spark, str(folder))
        batch = AreaTables(spark, source).incidents_by_area.select(*streamed.columns)
        assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
        counts.append(streamed.count())
        spark.catalog.clearCache()
    assert counts[0] != counts[1]


def test_values_read_by_filters_are_worked_out_once(spark):
    rows = f.with_values(spark.createDataFrame([("a ",), (" ",), (None,)], "street string"), {"street": F.trim("street")})
    kept = rows.filter((F.col("street") != "") & (F.col("street") != "b"))
    assert [r.street for r in kept.collect()] == ["a"]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("trim(") == 1
