"""Parcels and assessments: the crosswalk to areas and the residential address book.

An *area* is a census block group keyed by ``(TRACTCE10, BLOCKCE10)``, where
``BLOCKCE10`` holds the block group digit (the first digit of the 4-digit
census block). Every other table reaches an area through a parcel id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberscope.functions import leading_digit

AREA = ["TRACTCE10", "BLOCKCE10"]

# Exact parcel ids that mark placeholder rows rather than real parcels.
PLACEHOLDER_PINS = (" ", "COMMON GROUND")
# Any PIN containing this text (case-sensitive) is a county placeholder.
COUNTY_MARK = "County"

RESIDENTIAL = "RESIDENTIAL"
NO_HOUSE_NUMBER = "0"


def _reject_reason(pin):
    return (F.when(pin.isNull(), F.lit("null_pin"))
            .when(pin == PLACEHOLDER_PINS[0], F.lit("blank_pin"))
            .when(pin == PLACEHOLDER_PINS[1], F.lit("common_ground"))
            .when(pin.contains(COUNTY_MARK), F.lit("county")))


def parcel_crosswalk(parcels: DataFrame) -> DataFrame:
    """Parcel -> area lookup without placeholder parcels.

    Drops null PINs, ``' '``, ``'COMMON GROUND'`` and PINs containing ``'County'``;
    keeps repeated PINs, so a parcel straddling two block groups maps to both.
    """
    pin = F.col("PIN")
    # Plain comparisons, so that the scan can skip the rejected rows itself.
    return (parcels
            .filter(pin.isNotNull() & (pin != PLACEHOLDER_PINS[0]) & (pin != PLACEHOLDER_PINS[1])
                    & ~pin.contains(COUNTY_MARK))
            .select("PIN", "TRACTCE10", leading_digit(F.col("BLOCKCE10")).alias("BLOCKCE10")))


def crosswalk_rejects(parcels: DataFrame) -> DataFrame:
    """The parcel rows that :func:`parcel_crosswalk` leaves out, with the first reason that applies."""
    return (parcels
            .select("PIN", "TRACTCE10", "BLOCKCE10", _reject_reason(F.col("PIN")).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def block_group_of_parcel(parcels: DataFrame) -> DataFrame:
    """Every parcel row with its block group digit alongside the full block number."""
    return parcels.select("PIN", "TRACTCE10", "BLOCKCE10",
                          leading_digit(F.col("BLOCKCE10")).alias("block_group"))


def is_residential(assessments_col=None):
    """True when the state class is exactly ``RESIDENTIAL``; null for a null class.

    Used only in filters and ``count_if``, which both treat null as not
    residential. Kept as a plain equality so it reaches the Parquet scan.
    """
    c = F.col("STATEDESC") if assessments_col is None else assessments_col
    return c == RESIDENTIAL


def residential_assessments(assessments: DataFrame) -> DataFrame:
    """Assessment rows whose state class is exactly ``RESIDENTIAL`` (case and spaces matter)."""
    return assessments.filter(is_residential()).select("PARID", "USEDESC", "PROPERTYHOUSENUM")


def residential_with_number(assessments: DataFrame) -> DataFrame:
    """Residential assessment rows, all columns, whose house number is not exactly ``'0'``."""
    return assessments.filter(is_residential()
                              & ~F.col("PROPERTYHOUSENUM").eqNullSafe(NO_HOUSE_NUMBER))


def residential_address_book(assessments: DataFrame) -> DataFrame:
    """(PARID, street, house number) of residential parcels; incident addresses resolve through it."""
    return residential_with_number(assessments).select("PARID", "PROPERTYADDRESS", "PROPERTYHOUSENUM")


def address_areas(address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct (street, number, area) reachable from the address book through the crosswalk.

    This is the only lookup incident resolution needs. De-duplicating here
    means the incident join never fans out more than once per distinct area.
    """
    return (address_book
            .join(crosswalk, address_book["PARID"] == crosswalk["PIN"], "inner")
            .filter(F.col("TRACTCE10").isNotNull() & F.col("BLOCKCE10").isNotNull())
            .select("PROPERTYADDRESS", "PROPERTYHOUSENUM", *AREA)
            .distinct())


def residential_parcel_areas(address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(PARCEL, area) of residential parcels, with a null area for a parcel outside the crosswalk.

    One row per pair of an address-book row and a crosswalk row of the parcel. Rebalancing them
    lets adaptive execution split a busy parcel when an event table is joined with this lookup: it
    only splits joins whose two inputs are both freshly shuffled.
    """
    return (address_book.join(crosswalk, address_book["PARID"] == crosswalk["PIN"], "left")
                        .select(F.col("PARID").alias("PARCEL"), *AREA)
                        .hint("rebalance"))


def duplicate_parcel_records(assessments: DataFrame) -> DataFrame:
    """Parcel ids with two or more assessment rows and whether they disagree on residential status."""
    return (assessments
            .groupBy("PARID")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(is_residential()).alias("residential_records"),
                 F.count_distinct("PROPERTYADDRESS", "PROPERTYHOUSENUM").alias("distinct_addresses"))
            .filter(F.col("records") >= 2))


def shared_addresses(address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Residential addresses held by two or more distinct parcels, with the areas they reach."""
    book = address_book.filter(F.col("PROPERTYADDRESS").isNotNull()
                               & F.col("PROPERTYHOUSENUM").isNotNull())
    joined = book.join(crosswalk, book["PARID"] == crosswalk["PIN"], "left")
    return (joined
            .groupBy("PROPERTYADDRESS", "PROPERTYHOUSENUM")
            .agg(F.count_distinct("PARID").alias("parcels"),
                 F.count_distinct("TRACTCE10", "BLOCKCE10").alias("areas"))
            .filter(F.col("parcels") >= 2))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names).

CROSSWALK_CTE = """parcel_crosswalk AS (
  SELECT PIN, TRACTCE10,
         TRY_CAST(substr(CAST(BLOCKCE10 AS VARCHAR), 1, 1) AS INTEGER) AS BLOCKCE10
  FROM parcels
  WHERE PIN IS NOT NULL AND PIN <> ' ' AND PIN <> 'COMMON GROUND' AND NOT contains(PIN, 'County'))"""

ADDRESS_BOOK_CTE = """residential_address_book AS (
  SELECT PARID, PROPERTYADDRESS, PROPERTYHOUSENUM
  FROM assessments
  WHERE STATEDESC = 'RESIDENTIAL' AND PROPERTYHOUSENUM IS DISTINCT FROM '0')"""

PARCEL_CROSSWALK_SQL = f"WITH {CROSSWALK_CTE} SELECT * FROM parcel_crosswalk"

CROSSWALK_REJECTS_SQL = """
SELECT PIN, TRACTCE10, BLOCKCE10,
       CASE WHEN PIN IS NULL THEN 'null_pin'
            WHEN PIN = ' ' THEN 'blank_pin'
            WHEN PIN = 'COMMON GROUND' THEN 'common_ground'
            ELSE 'county' END AS reason
FROM parcels
WHERE PIN IS NULL OR PIN = ' ' OR PIN = 'COMMON GROUND' OR contains(PIN, 'County')"""

BLOCK_GROUP_OF_PARCEL_SQL = """
SELECT PIN, TRACTCE10, BLOCKCE10,
       TRY_CAST(substr(CAST(BLOCKCE10 AS VARCHAR), 1, 1) AS INTEGER) AS block_group
FROM parcels"""

RESIDENTIAL_ASSESSMENTS_SQL = """
SELECT PARID, USEDESC, PROPERTYHOUSENUM FROM assessments WHERE STATEDESC = 'RESIDENTIAL'"""

RESIDENTIAL_ADDRESS_BOOK_SQL = f"WITH {ADDRESS_BOOK_CTE} SELECT * FROM residential_address_book"

DUPLICATE_PARCEL_RECORDS_SQL = """
SELECT PARID, count(*) AS records,
       count(*) FILTER (WHERE STATEDESC = 'RESIDENTIAL') AS residential_records,
       count(DISTINCT (PROPERTYADDRESS, PROPERTYHOUSENUM))
         FILTER (WHERE PROPERTYADDRESS IS NOT NULL AND PROPERTYHOUSENUM IS NOT NULL)
         AS distinct_addresses
FROM assessments GROUP BY PARID HAVING count(*) >= 2"""

SHARED_ADDRESSES_SQL = f"""
WITH {CROSSWALK_CTE}, {ADDRESS_BOOK_CTE}
SELECT b.PROPERTYADDRESS, b.PROPERTYHOUSENUM,
       count(DISTINCT b.PARID) AS parcels,
       count(DISTINCT (c.TRACTCE10, c.BLOCKCE10))
         FILTER (WHERE c.TRACTCE10 IS NOT NULL AND c.BLOCKCE10 IS NOT NULL) AS areas
FROM residential_address_book b LEFT JOIN parcel_crosswalk c ON c.PIN = b.PARID
WHERE b.PROPERTYADDRESS IS NOT NULL AND b.PROPERTYHOUSENUM IS NOT NULL
GROUP BY b.PROPERTYADDRESS, b.PROPERTYHOUSENUM
HAVING count(DISTINCT b.PARID) >= 2"""
