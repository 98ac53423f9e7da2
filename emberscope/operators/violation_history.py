"""Violations of residential properties over time: when they were open, and what was known before a fire.

One property can hold a large share of all inspections, but not more days than the calendar has. So rows are
reduced to one per property and day first, and everything that follows one property through time runs over these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberscope.functions import parse_inspection_time, violation_tokens
from emberscope.operators.incidents import (ADDRESS_KEY, ADDRESS_KEYS_CTE, INCIDENT_UNION_CTE, ALARM_TIME_SQL_EXPR, address_key,
                                            timed_address_keys)
from emberscope.operators.inspections import ABATED, INSPECTION_TIME_SQL_EXPR, VIOLATIONS_FOUND
from emberscope.operators.parcels import ADDRESS_BOOK_CTE


def _dated_inspections(inspections: DataFrame) -> DataFrame:
    """Inspections with a readable date, their calendar day, and whether they ``found`` or ``abated`` violations."""
    result = F.col("INSPECTION_RESULT")
    return (inspections.select("PARCEL", parse_inspection_time(F.col("INSPECTION_DATE")).cast("date").alias("day"),
                               result.eqNullSafe(VIOLATIONS_FOUND).alias("found"),
                               result.eqNullSafe(ABATED).alias("abated"), "VIOLATION")
                       .filter(F.col("PARCEL").isNotNull() & F.col("day").isNotNull()))


def _before(last_day: int):
    """A property's rows up to ``last_day`` days after the current one (-1: only earlier days)."""
    return Window.partitionBy("PARCEL").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, last_day)


def _was_open() -> Column:
    """Whether violations were open when a day began. A day that found some counts as a finding, whatever was abated."""
    event = F.when(F.col("found"), F.lit(True)).when(F.col("abated"), F.lit(False))
    return F.coalesce(F.last(event, ignorenulls=True).over(_before(-1)), F.lit(False))


def _opening_day() -> Column:
    """The day itself if it found violations while none were open."""
    return F.when(F.col("found") & ~F.col("was_open"), F.col("day"))


def violation_episodes(inspections: DataFrame, address_book: DataFrame) -> DataFrame:
    """One row per residential property and stretch of time in which it had open violations.

    An episode opens on the day that finds violations while none are open, and closes on the next day that
    abates them without finding others. ``closed`` and ``days_open`` are null while it is open. ``findings``
    counts the days that found violations, and ``violations`` lists what they found.
    """
    events = _dated_inspections(inspections).filter(F.col("found") | F.col("abated"))
    days = (events.select("PARCEL", "day", "found", "abated",
                          F.explode_outer(F.when(F.col("found"), violation_tokens(F.col("VIOLATION")))).alias("violation"))
                  .groupBy("PARCEL", "day")
                  .agg(F.bool_or("found").alias("found"), F.bool_or("abated").alias("abated"),
                       F.collect_set("violation").alias("violations"))
                  .join(address_book, F.col("PARCEL") == F.col("PARID"), "left_semi"))
    marked = (days.withColumn("was_open", _was_open())
                  .withColumn("opened", F.max(_opening_day()).over(_before(0)))
                  .filter(F.col("opened").isNotNull()))
    # An abatement that follows another one finds nothing open and closes nothing.
    episodes = marked.groupBy("PARCEL", "opened").agg(
        F.min(F.when(~F.col("found"), F.col("day"))).alias("closed"),
        F.count_if("found").alias("findings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("violations")))).alias("violations"))
    return episodes.select("PARCEL", "opened", "closed", F.datediff("closed", "opened").alias("days_open"),
                           "findings", "violations")


def residential_fires(incidents: DataFrame, address_book: DataFrame) -> DataFrame:
    """Distinct ``(alm_dttm, inci_type, PARID)`` of fires; an address that several properties share gives each of them."""
    fires = (timed_address_keys(incidents).filter(F.col("fire") == 1)
             .select(F.col("alarm_time").alias("alm_dttm"), "inci_type", address_key("street", "number").alias(ADDRESS_KEY))
             .distinct())
    properties = address_book.select("PARID", address_key("PROPERTYADDRESS", "PROPERTYHOUSENUM").alias(ADDRESS_KEY)).distinct()
    return fires.join(properties, ADDRESS_KEY).select("alm_dttm", "inci_type", "PARID").distinct()


def fires_with_inspection_history(incidents: DataFrame, address_book: DataFrame, inspections: DataFrame) -> DataFrame:
    """Every residential fire with what inspections of the property had shown before that day.

    ``last_inspection``, ``days_since`` and ``inspection_days`` describe the earlier days with an inspection.
    ``open_since`` is the day on which violations were found that were still open; null if there were none.
    """
    fires = (residential_fires(incidents, address_book).withColumn("day", F.col("alm_dttm").cast("date"))
             .checkpoint(eager=True))
    fire_days = fires.select(F.col("PARID").alias("PARCEL"), "day").distinct()
    inspected = (_dated_inspections(inspections).groupBy("PARCEL", "day")
                 .agg(F.bool_or("found").alias("found"), F.bool_or("abated").alias("abated"))
                 .join(fire_days, "PARCEL", "left_semi"))
    # Fire days join the inspection days on one time line per property, so that no fire meets every inspection.
    no = F.lit(False)
    line = (inspected.select("PARCEL", "day", "found", "abated", F.col("day").alias("inspection"))
                     .unionByName(fire_days.select("PARCEL", "day", no.alias("found"), no.alias("abated"),
                                                   F.lit(None).cast("date").alias("inspection"))))
    known = (line.withColumn("was_open", _was_open()).withColumn("opening", _opening_day())
                 .select("PARCEL", "day", "inspection", F.max("inspection").over(_before(-1)).alias("last_inspection"),
                         F.count("inspection").over(_before(-1)).alias("inspection_days"),
                         F.when(F.col("was_open"), F.max("opening").over(_before(-1))).alias("open_since"))
                 .filter(F.col("inspection").isNull())
                 .select(F.col("PARCEL").alias("PARID"), "day", "last_inspection", "inspection_days", "open_since"))
    return fires.join(known, ["PARID", "day"], "left").select(
        "alm_dttm", "inci_type", "PARID", "last_inspection", F.datediff("day", "last_inspection").alias("days_since"),
        F.coalesce("inspection_days", F.lit(0)).cast("bigint").alias("inspection_days"), "open_since")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Each episode starts at a finding and looks for its end by itself.

EPISODES_CTE = f"""dated AS (
  SELECT PARCEL, CAST({INSPECTION_TIME_SQL_EXPR} AS DATE) AS day, INSPECTION_RESULT AS result,
         list_filter(string_split(VIOLATION, ' :: '), lambda t: t <> '') AS tokens
  FROM inspections WHERE PARCEL IN (SELECT PARID FROM residential_address_book)),
days AS (
  SELECT PARCEL, day, bool_or(result = 'Violations Found') AS found
  FROM dated WHERE day IS NOT NULL AND result IN ('Violations Found', 'Abated') GROUP BY ALL),
findings AS (
  SELECT f.PARCEL, f.day, (SELECT min(a.day) FROM days a WHERE a.PARCEL = f.PARCEL AND a.day > f.day AND NOT a.found) AS closed
  FROM days f WHERE f.found),
spans AS (
  SELECT PARCEL, min(day) AS opened, closed, count(*) AS findings FROM findings GROUP BY PARCEL, closed),
violation_episodes AS (
  SELECT s.PARCEL, s.opened, s.closed, CAST(s.closed - s.opened AS INTEGER) AS days_open, s.findings,
         coalesce((SELECT list_sort(list_distinct(flatten(list(d.tokens)))) FROM dated d
                   WHERE d.PARCEL = s.PARCEL AND d.result = 'Violations Found' AND d.tokens IS NOT NULL
                     AND d.day >= s.opened AND (s.closed IS NULL OR d.day < s.closed)), []) AS violations
  FROM spans s)"""

VIOLATION_EPISODES_SQL = f"WITH {ADDRESS_BOOK_CTE}, {EPISODES_CTE} SELECT * FROM violation_episodes"

FIRES_WITH_INSPECTION_HISTORY_SQL = f"""
WITH {INCIDENT_UNION_CTE}, {ADDRESS_KEYS_CTE}, {ADDRESS_BOOK_CTE}, {EPISODES_CTE},
fires AS (
  SELECT DISTINCT k.alarm_time AS alm_dttm, k.inci_type, b.PARID, CAST(k.alarm_time AS DATE) AS fire_day
  FROM (SELECT *, {ALARM_TIME_SQL_EXPR} AS alarm_time FROM address_keys) k
  JOIN residential_address_book b ON b.PROPERTYADDRESS = k.street AND b.PROPERTYHOUSENUM = k.number
  WHERE k.alarm_time IS NOT NULL AND starts_with(k.inci_type, '1')),
earlier AS (
  SELECT f.alm_dttm, f.inci_type, f.PARID, max(d.day) AS last_inspection, count(DISTINCT d.day) AS inspection_days
  FROM fires f JOIN dated d ON d.PARCEL = f.PARID AND d.day < f.fire_day GROUP BY ALL)
SELECT f.alm_dttm, f.inci_type, f.PARID, e.last_inspection, CAST(f.fire_day - e.last_inspection AS INTEGER) AS days_since,
       coalesce(e.inspection_days, 0) AS inspection_days, v.opened AS open_since
FROM fires f
LEFT JOIN earlier e ON e.alm_dttm = f.alm_dttm AND e.inci_type = f.inci_type AND e.PARID = f.PARID
LEFT JOIN violation_episodes v ON v.PARCEL = f.PARID AND v.opened < f.fire_day AND (v.closed IS NULL OR v.closed >= f.fire_day)"""
