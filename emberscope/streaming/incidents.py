"""Resolve incidents to areas as their files arrive.

The stream applies the same cleaning, address keys and parsing as the batch
job, joins each micro-batch to the static address -> area lookup, and
removes repeats with streaming de-duplication on the full output row. No
watermark is set: incidents may be filed years late, and a late copy must
still be recognised, so the de-duplication state holds every distinct
output row (the same size as the result itself, spread over the state
store's partitions). The file sink and the checkpoint make each micro-batch
commit exactly once, so a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.operators.incidents import ADDRESS_KEY, AREA, address_key, timed_address_keys
from emberscope.operators.parcels import address_areas
from emberscope.plans.context import AreaTables
from emberscope.session import new_run_dir
from emberscope.sources.tables import RAW_SCHEMAS

OUTPUT_COLUMNS = ["alm_dttm", "inci_type", "fire", *AREA]


def resolve_incident_stream(stream: DataFrame, lookup: DataFrame) -> DataFrame:
    """Streaming incidents -> distinct (time, code, fire, area) rows."""
    events = timed_address_keys(stream).select(F.col("alarm_time").alias("alm_dttm"), "inci_type", "fire",
                                               address_key("street", "number").alias(ADDRESS_KEY))
    keyed = lookup.select(address_key("PROPERTYADDRESS", "PROPERTYHOUSENUM").alias(ADDRESS_KEY), *AREA)
    return (events.join(keyed, ADDRESS_KEY, "inner")
                  .select(*OUTPUT_COLUMNS).dropDuplicates(OUTPUT_COLUMNS))


def run_incident_stream(spark: SparkSession, source_pattern: str, lookup: DataFrame, sink_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1000) -> None:
    """Process every file matching ``source_pattern`` that the checkpoint has not seen, then stop."""
    stream = (spark.readStream.schema(RAW_SCHEMAS["incidents_new"])
                   .option("maxFilesPerTrigger", files_per_batch)
                   .parquet(source_pattern))
    query = (resolve_incident_stream(stream, lookup)
             .writeStream.format("parquet")
             .outputMode("append")
             .option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def streaming_incidents_by_area(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream both incident extracts of ``data_dir`` through the resolver and return the sink table.

    Every run starts afresh in a folder of its own. A caller who names
    ``out_dir`` resumes the run in it: files that it has read before aren't
    read again, so the folder belongs to one input whose files only grow in number.
    """
    out_dir = (out_dir or new_run_dir(spark, "streaming-incidents")).rstrip("/")
    tables = AreaTables(spark, data_dir)
    # Worked out once; every micro-batch reads the result.
    lookup = address_areas(tables.address_book, tables.crosswalk).checkpoint(eager=True)
    pattern = f"{data_dir.rstrip('/')}/incidents_{{pre14,new}}.parquet"
    run_incident_stream(spark, pattern, lookup, f"{out_dir}/sink", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/sink").select(*OUTPUT_COLUMNS)
