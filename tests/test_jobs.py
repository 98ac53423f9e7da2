"""Write jobs, the CSV hand-off and the streaming resolver."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from emberscope.operators import incidents, metrics, model_matrix
from emberscope.plans import jobs, model
from emberscope.plans.context import AreaTables
from emberscope.streaming.incidents import run_incident_stream, streaming_incidents_by_area
from emberscope.operators.parcels import address_areas
from tests.compare import assert_same_rows
from tests.conftest import duckdb_for


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="emberscope-test-")


def test_area_profile_over_panel(spark, sf001):
    assert_same_rows(model.area_profile_over_panel(spark, sf001), duckdb_for(sf001),
                     model_matrix.PROFILE_OVER_PANEL_SQL)


def test_area_tables_build_counts_and_rerun(spark, sf001):
    out = fresh_dir()
    first = jobs.area_tables_build(spark, sf001, out)
    assert_same_rows(first, duckdb_for(sf001), jobs.AREA_TABLES_BUILD_SQL)
    # A second run over the same input replaces the tables instead of adding to them.
    second = jobs.area_tables_build(spark, sf001, out)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    written = spark.read.parquet(f"{out}/incidents_by_area")
    assert_same_rows(written, duckdb_for(sf001), incidents.INCIDENTS_BY_AREA_SQL)


def test_end_to_end_run_writes_its_tables_and_can_be_repeated(spark, sf0001):
    out = fresh_dir()
    written = ("area_tables/inspections_by_area", "model", "predictions")

    def run():
        [report] = jobs.fire_risk_end_to_end(spark, sf0001, out, rounds=2).collect()
        return report, [sorted(map(str, spark.read.parquet(f"{out}/{name}").collect())) for name in written]

    report, tables = run()
    cells = spark.read.parquet(f"{out}/predictions")
    assert report["tn"] + report["fp"] + report["fn"] + report["tp"] == cells.count() > 0
    assert report["tp"] + report["fn"] == cells.filter(F.col("fire") == 1).count()
    assert run() == (report, tables)


def test_ratios_of_known_counts(spark):
    # Made-up counts with ratios worked out by hand; then a table without any positive.
    counts = spark.createDataFrame([(50, 10, 15, 25), (5, 0, 0, 0)], "tn long, fp long, fn long, tp long")
    mixed, negative = metrics.binary_metrics(counts).collect()
    assert [round(v, 6) for v in mixed] == [0.75, 0.468085, 0.729167, 0.625, 0.714286]
    assert tuple(negative) == (1.0, None, None, None, None)


def test_a_copy_with_another_row_count_is_noticed(spark):
    # Made-up rows: both tables hold the same distinct rows, one of them repeated in one table only.
    once = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    assert jobs._compare_copy(once, once) == (2, True)
    assert jobs._compare_copy(once, once.unionByName(once.filter("v = 1"))) == (3, False)
    assert jobs._compare_copy(once, once.filter("v = 1")) == (1, False)


def test_csv_export_round_trip(spark, odd):
    out = fresh_dir()
    result = jobs.area_tables_csv_export(spark, odd, out)
    rows = {r["table"]: r for r in result.collect()}
    assert set(rows) == set(jobs.AREA_TABLES)
    assert all(r["read_back_equal"] for r in rows.values())


def test_csv_keeps_spaces_quotes_empty_and_null(spark):
    from emberscope.sources.delimited import read_area_csv, write_area_csv
    # Made-up values chosen to stress quoting: commas, quotes, padding, empty text and null.
    df = spark.createDataFrame([(" a, b ", 'say "hi"'), ("", None), (None, "x\ny")], "s string, t string")
    path = f"{fresh_dir()}/t"
    write_area_csv(df, path)
    back = read_area_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_no_csv_file_grows_with_the_table(spark, monkeypatch):
    from emberscope.sources import delimited
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 10)
    df, path = spark.range(0, 95, numPartitions=1), f"{fresh_dir()}/t"
    delimited.write_area_csv(df, path)
    back = delimited.read_area_csv(spark, path, df.schema)
    assert sorted(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == [5] + 9 * [10]
    assert back.distinct().count() == 95


def test_streaming_matches_batch_and_restarts_cleanly(spark, odd):
    out = fresh_dir()
    result = streaming_incidents_by_area(spark, odd, out)
    assert_same_rows(result, duckdb_for(odd), incidents.INCIDENTS_BY_AREA_SQL)
    # Rerunning with the same checkpoint finds nothing new and keeps the table unchanged.
    again = streaming_incidents_by_area(spark, odd, out)
    assert again.count() == result.count()


def test_streaming_batches_do_not_change_the_result(spark, sf0001):
    # Split both extracts into many small files, stream them two at a time.
    landing = fresh_dir()
    union = AreaTables(spark, sf0001).incident_union.drop("extract")
    union.repartition(7).write.parquet(f"{landing}/incoming")
    t = AreaTables(spark, sf0001)
    lookup = address_areas(t.address_book, t.crosswalk)
    out = fresh_dir()
    run_incident_stream(spark, f"{landing}/incoming/*.parquet", lookup, f"{out}/sink", f"{out}/ck",
                        files_per_batch=2)
    got = spark.read.parquet(f"{out}/sink")
    assert_same_rows(got.select("alm_dttm", "inci_type", "fire", "TRACTCE10", "BLOCKCE10"),
                     duckdb_for(sf0001), incidents.INCIDENTS_BY_AREA_SQL)
    assert got.groupBy(*got.columns).count().filter(F.col("count") > 1).count() == 0
