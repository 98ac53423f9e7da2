"""Property code inspections: residential filter, dates, areas and violation summaries.

Inspections are the largest input and one residential complex can hold a
large share of them, so aggregations here always run with map-side partial
aggregation, and inspections meet their parcels' areas in a single join,
in which adaptive execution can split such a parcel over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberscope.functions import parse_inspection_time, quarter_end, next_quarter_end, violation_tokens
from emberscope.operators.parcels import CROSSWALK_CTE, ADDRESS_BOOK_CTE, residential_parcel_areas

AREA = ["TRACTCE10", "BLOCKCE10"]


def inspections_by_area(inspections: DataFrame, address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Inspections of residential parcels with parsed dates and their area (null when unmapped).

    One row per (inspection, address-book row with that parcel, crosswalk row
    with that parcel); a parcel listed twice doubles its inspections, as the
    record matching demands. Repeated inspection rows are kept.
    """
    located = inspections.join(residential_parcel_areas(address_book, crosswalk), "PARCEL", "inner")
    return located.select(parse_inspection_time(F.col("INSPECTION_DATE")).alias("INSPECTION_DATE"),
                          "INSPECTION_RESULT", "VIOLATION", *AREA)


def residential_inspection_range(inspections: DataFrame, address_book: DataFrame) -> DataFrame:
    """The first and last ``INSPECTION_DATE`` of every inspected residential parcel.

    Holds the same earliest and latest date as :func:`inspections_by_area`, from two columns of
    the inspections and one row per parcel in the join.
    """
    time = parse_inspection_time(F.col("INSPECTION_DATE"))
    per_parcel = inspections.groupBy("PARCEL").agg(F.min(time).alias("first"), F.max(time).alias("last"))
    return (per_parcel.join(address_book, per_parcel["PARCEL"] == address_book["PARID"], "left_semi")
                      .select(F.explode(F.array("first", "last")).alias("INSPECTION_DATE")))


def inspection_dates_parsed(inspections: DataFrame) -> DataFrame:
    """Each inspection's date text with its parsed timestamp (null when unreadable)."""
    return inspections.select("CASE_NUMBER", "INSPECTION_DATE",
                              parse_inspection_time(F.col("INSPECTION_DATE")).alias("inspection_time"))


def inspection_quarters(inspections: DataFrame) -> DataFrame:
    """Each inspection's calendar quarter (named by its last day) and the following quarter."""
    parsed = inspections.select("CASE_NUMBER",
                                parse_inspection_time(F.col("INSPECTION_DATE")).alias("inspection_time"))
    period = quarter_end(F.col("inspection_time"))
    return parsed.withColumn("period", period).withColumn("next_period", next_quarter_end(F.col("period")))


def inspection_results_by_year(by_area: DataFrame) -> DataFrame:
    """Residential inspections per calendar year and result; the null result is its own group."""
    return (by_area.filter(F.col("INSPECTION_DATE").isNotNull())
                   .groupBy(F.year("INSPECTION_DATE").alias("year"), "INSPECTION_RESULT")
                   .agg(F.count(F.lit(1)).alias("inspections")))


def most_inspected_parcels(inspections: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` parcels with the most inspection rows and their share of all rows.

    Counting is a partial aggregate; the ranking takes the top rows per
    partition before merging, so no step sees more than ``top`` rows per task.
    """
    all_rows = inspections.count()
    counts = (inspections.filter(F.col("PARCEL").isNotNull())
                         .groupBy("PARCEL").agg(F.count(F.lit(1)).alias("rows")))
    leaders = counts.orderBy(F.col("rows").desc(), F.col("PARCEL").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("PARCEL").asc()))
    return leaders.select(rank.cast("int").alias("rank"), "PARCEL", "rows",
                          F.try_divide(F.col("rows").cast("double"), F.lit(float(all_rows))).alias("share"))


def area_inspection_summary(by_area: DataFrame) -> DataFrame:
    """Per area: inspections, those with a violation, and the violation held by most rows.

    Every inspection counts once under a null token and once under each of its violations, so one
    pass over the inspections gives all three.
    """
    located = (by_area.filter(F.col("TRACTCE10").isNotNull() & F.col("BLOCKCE10").isNotNull())
                      .select(*AREA, violation_tokens(F.col("VIOLATION")).alias("tokens")))
    per_token = (located.select(*AREA, (F.size("tokens") > 0).alias("violated"),
                                F.explode(F.concat(F.array(F.lit(None).cast("string")), "tokens")).alias("token"))
                        .groupBy(*AREA, "token")
                        .agg(F.count(F.lit(1)).alias("n"), F.count_if("violated").alias("violated")))
    every = F.col("token").isNull()
    # Highest count first, then the smallest token: the minimum of (-n, token).
    best = F.min(F.when(~every, F.struct((-F.col("n")).alias("neg_n"), "token")))
    return (per_token.groupBy(*AREA)
                     .agg(F.max(F.when(every, F.col("n"))).alias("inspections"),
                          F.max(F.when(every, F.col("violated"))).alias("with_violation"),
                          best["token"].alias("top_violation")))


def violation_token_totals(by_area: DataFrame) -> DataFrame:
    """Each distinct violation with the number of residential inspection rows holding it."""
    return (by_area.select(F.explode(violation_tokens(F.col("VIOLATION"))).alias("token"))
                   .groupBy("token").agg(F.count(F.lit(1)).alias("rows")))


# Inspection results that open and close a violation.
VIOLATIONS_FOUND = "Violations Found"
ABATED = "Abated"


def inspection_backlog_by_area(by_area: DataFrame) -> DataFrame:
    """Per area and quarter with a timed residential inspection: violations found, abatements,
    and the open balance (violations found minus abatements through that quarter).

    Counts are partial aggregates per (quarter, area); the running balance is
    a window per area, whose size is bounded by the number of quarters.
    """
    located = by_area.filter(F.col("INSPECTION_DATE").isNotNull() & F.col("TRACTCE10").isNotNull()
                             & F.col("BLOCKCE10").isNotNull())
    result = F.col("INSPECTION_RESULT")
    per_quarter = (located.groupBy(quarter_end(F.col("INSPECTION_DATE")).alias("period"), *AREA)
                          .agg(F.count_if(result == VIOLATIONS_FOUND).alias("violations_found"),
                               F.count_if(result == ABATED).alias("abated")))
    so_far = Window.partitionBy(*AREA).orderBy("period").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    return per_quarter.withColumn("open_balance",
                                  F.sum(F.col("violations_found") - F.col("abated")).over(so_far))


def open_balance_before(backlog: DataFrame, cells: DataFrame) -> DataFrame:
    """``cells`` (quarter and area) with ``open_prev``, the area's open balance at the end of the preceding quarter.

    A quarter without inspections keeps the balance it found; before the first inspection it is 0. ``cells``
    must hold every quarter of an area after its first inspection's, as the panel does.
    """
    changes = backlog.select(next_quarter_end(F.col("period")).alias("period"), *AREA,
                             (F.col("violations_found") - F.col("abated")).alias("change"))
    so_far = Window.partitionBy(*AREA).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint")
    return cells.join(changes, ["period", *AREA], "left").withColumn("open_prev", balance).drop("change")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"

INSPECTION_TIME_SQL_EXPR = (f"CASE WHEN regexp_matches(INSPECTION_DATE, '{_ISO_DATE}') "
                            f"OR regexp_matches(INSPECTION_DATE, '{_ISO_DATETIME}') "
                            "THEN TRY_CAST(INSPECTION_DATE AS TIMESTAMP) END")

INSPECTIONS_BY_AREA_ONLY = f"""inspections_by_area AS (
  SELECT {INSPECTION_TIME_SQL_EXPR} AS INSPECTION_DATE, i.INSPECTION_RESULT, i.VIOLATION,
         c.TRACTCE10, c.BLOCKCE10
  FROM inspections i
  JOIN residential_address_book b ON b.PARID = i.PARCEL
  LEFT JOIN parcel_crosswalk c ON c.PIN = i.PARCEL)"""

INSPECTIONS_BY_AREA_CTE = f"{CROSSWALK_CTE}, {ADDRESS_BOOK_CTE},\n{INSPECTIONS_BY_AREA_ONLY}"

INSPECTIONS_BY_AREA_SQL = f"WITH {INSPECTIONS_BY_AREA_CTE} SELECT * FROM inspections_by_area"

INSPECTION_DATES_PARSED_SQL = f"""
SELECT CASE_NUMBER, INSPECTION_DATE, {INSPECTION_TIME_SQL_EXPR} AS inspection_time FROM inspections"""

INSPECTION_QUARTERS_SQL = f"""
SELECT CASE_NUMBER, inspection_time, period, last_day(period + INTERVAL 3 MONTH) AS next_period
FROM (SELECT CASE_NUMBER, inspection_time,
             last_day(CAST(date_trunc('quarter', inspection_time) AS DATE) + INTERVAL 2 MONTH) AS period
      FROM (SELECT CASE_NUMBER, {INSPECTION_TIME_SQL_EXPR} AS inspection_time FROM inspections))"""

INSPECTION_RESULTS_BY_YEAR_SQL = f"""
WITH {INSPECTIONS_BY_AREA_CTE}
SELECT CAST(year(INSPECTION_DATE) AS INTEGER) AS year, INSPECTION_RESULT, count(*) AS inspections
FROM inspections_by_area WHERE INSPECTION_DATE IS NOT NULL
GROUP BY 1, 2"""

MOST_INSPECTED_PARCELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, PARCEL) AS INTEGER) AS rank, PARCEL, rows,
       rows / (SELECT count(*) FROM inspections) AS share
FROM (SELECT PARCEL, count(*) AS rows FROM inspections WHERE PARCEL IS NOT NULL GROUP BY PARCEL)
ORDER BY rows DESC, PARCEL LIMIT 10"""

VIOLATION_TOKENS_CTE = """inspection_tokens AS (
  SELECT *, list_distinct(list_filter(string_split(VIOLATION, ' :: '), lambda t: t <> '')) AS tokens
  FROM inspections_by_area)"""

AREA_INSPECTION_SUMMARY_SQL = f"""
WITH {INSPECTIONS_BY_AREA_CTE}, {VIOLATION_TOKENS_CTE},
located AS (SELECT * FROM inspection_tokens WHERE TRACTCE10 IS NOT NULL AND BLOCKCE10 IS NOT NULL),
per_token AS (
  SELECT TRACTCE10, BLOCKCE10, token, count(*) AS n
  FROM (SELECT TRACTCE10, BLOCKCE10, unnest(tokens) AS token FROM located)
  GROUP BY ALL),
best AS (
  SELECT TRACTCE10, BLOCKCE10, token FROM (
    SELECT *, row_number() OVER (PARTITION BY TRACTCE10, BLOCKCE10 ORDER BY n DESC, token) AS rn
    FROM per_token) WHERE rn = 1)
SELECT l.TRACTCE10, l.BLOCKCE10, count(*) AS inspections,
       count(*) FILTER (WHERE coalesce(len(l.tokens), 0) > 0) AS with_violation,
       any_value(b.token) AS top_violation
FROM located l LEFT JOIN best b USING (TRACTCE10, BLOCKCE10)
GROUP BY l.TRACTCE10, l.BLOCKCE10"""

VIOLATION_TOKEN_TOTALS_SQL = f"""
WITH {INSPECTIONS_BY_AREA_CTE}, {VIOLATION_TOKENS_CTE}
SELECT token, count(*) AS rows
FROM (SELECT unnest(tokens) AS token FROM inspection_tokens)
GROUP BY token"""

INSPECTION_BACKLOG_BY_AREA_SQL = f"""
WITH {INSPECTIONS_BY_AREA_CTE},
per_quarter AS (
  SELECT last_day(CAST(date_trunc('quarter', INSPECTION_DATE) AS DATE) + INTERVAL 2 MONTH) AS period,
         TRACTCE10, BLOCKCE10,
         count(*) FILTER (WHERE INSPECTION_RESULT = 'Violations Found') AS violations_found,
         count(*) FILTER (WHERE INSPECTION_RESULT = 'Abated') AS abated
  FROM inspections_by_area
  WHERE INSPECTION_DATE IS NOT NULL AND TRACTCE10 IS NOT NULL AND BLOCKCE10 IS NOT NULL
  GROUP BY ALL)
SELECT *, CAST(sum(violations_found - abated) OVER (PARTITION BY TRACTCE10, BLOCKCE10 ORDER BY period
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS open_balance
FROM per_quarter"""
