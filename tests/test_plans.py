"""The physical plans that large inputs depend on: split hot keys, pushed filters and pruned columns."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from emberscope.operators import incidents, inspections, parcels
from emberscope.plans.context import AreaTables

# Thresholds low enough for a few thousand rows to count as a skewed partition.
SMALL_SKEW = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
}


@contextlib.contextmanager
def settings(spark, conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def made_up_parcels(spark):
    book = spark.range(200).select(F.concat(F.lit("P"), "id").alias("PARID"), F.lit("ELM ST").alias("PROPERTYADDRESS"),
                                   F.col("id").cast("string").alias("PROPERTYHOUSENUM"))
    crosswalk = spark.range(200).select(F.concat(F.lit("P"), "id").alias("PIN"), F.lit(100).alias("TRACTCE10"),
                                        F.lit(1).alias("BLOCKCE10"))
    return book, crosswalk


def test_a_busy_parcel_is_split_over_tasks(spark):
    # Made-up inspections: parcel P7 holds half of them.
    book, crosswalk = made_up_parcels(spark)
    rows = spark.range(0, 20000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, "P7").otherwise(F.concat(F.lit("P"), F.col("id") % 200)).alias("PARCEL"),
        F.lit("2015-01-02").alias("INSPECTION_DATE"), F.lit("Abated").alias("INSPECTION_RESULT"),
        F.sha2(F.col("id").cast("string"), 256).alias("VIOLATION"))
    with settings(spark, SMALL_SKEW):
        located = inspections.inspections_by_area(rows, book, crosswalk)
        assert "skew=true" in final_plan(located)
        assert located.count() == 20000


def test_a_busy_address_is_split_over_tasks(spark):
    # Made-up incidents: house 7 has half of them, each at another time.
    book, crosswalk = made_up_parcels(spark)
    number = F.when(F.col("id") % 2 == 0, "7").otherwise((F.col("id") % 200).cast("string"))
    rows = spark.range(0, 20000, 1, 8).select(
        F.date_format(F.timestamp_seconds(F.col("id") + 1400000000), "yyyy-MM-dd'T'HH:mm:ss").alias("alm_dttm"),
        F.lit("111").alias("inci_type"), F.lit("new").alias("extract"), F.col("id").cast("string").alias("call_no"),
        number.alias("number"), F.lit("").alias("st_prefix"), F.lit("ELM").alias("street"), F.lit("ST").alias("st_type"))
    with settings(spark, SMALL_SKEW):
        resolved = incidents.incidents_by_area(rows, book, crosswalk)
        assert "skew=true" in final_plan(resolved)
        assert resolved.count() == 20000


def test_crosswalk_filter_reaches_the_scan(spark, odd):
    plan = parcels.parcel_crosswalk(AreaTables(spark, odd).inputs.parcels)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "IsNotNull(PIN)" in pushed and "COMMON GROUND" in pushed


def test_label_panel_reads_no_violation_text(spark, odd):
    plan = AreaTables(spark, odd).inspection_range._jdf.queryExecution().executedPlan().toString()
    assert "INSPECTION_DATE" in plan and "VIOLATION" not in plan


def test_inspection_range_spans_the_inspections_by_area(spark, odd):
    tables = AreaTables(spark, odd)
    ends = [F.min("INSPECTION_DATE"), F.max("INSPECTION_DATE")]
    assert tables.inspection_range.agg(*ends).first() == tables.inspections_by_area.agg(*ends).first()
