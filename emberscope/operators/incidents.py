"""Fire-department incidents: stacking, parsing, address keys and resolution to areas.

Two extracts share one schema but not one time format. Incidents carry no
parcel id, so they reach an area through their address: the scrubbed street
text plus house number must equal a residential parcel's address exactly,
and that parcel's crosswalk row gives the area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberscope.functions import (code_starts_with_fire, parse_alarm_time, scrub_street,
                                  strip_spaces, with_values)
from emberscope.operators.parcels import CROSSWALK_CTE, ADDRESS_BOOK_CTE, address_areas
from emberscope.sources.tables import INCIDENT_COLUMNS

AREA = ["TRACTCE10", "BLOCKCE10"]
# Start of the newer extract; its rows dated earlier were filed late.
NEW_EXTRACT_START = "2014-01-01 00:00:00"


def incident_extracts_union(pre14: DataFrame, new: DataFrame) -> DataFrame:
    """Both extracts stacked by column name, tagged ``'pre14'`` or ``'new'``; duplicates kept."""
    cols = list(INCIDENT_COLUMNS)
    return (pre14.select(F.lit("pre14").alias("extract"), *cols)
                 .unionByName(new.select(F.lit("new").alias("extract"), *cols)))


def incident_alarm_times_parsed(incidents: DataFrame) -> DataFrame:
    """Each incident's alarm text with its parsed time; either format is accepted in either extract."""
    return incidents.select("extract", "call_no", "alm_dttm",
                            parse_alarm_time(F.col("alm_dttm")).alias("alarm_time"))


def incidents_without_time(incidents: DataFrame) -> DataFrame:
    """Incident rows whose alarm time is missing or unreadable."""
    return (incidents.filter(parse_alarm_time(F.col("alm_dttm")).isNull())
                     .select("extract", "call_no", "alm_dttm"))


def late_incident_rows(new: DataFrame) -> DataFrame:
    """Rows of the newer extract dated before its start."""
    parsed = new.select("call_no", "alm_dttm", parse_alarm_time(F.col("alm_dttm")).alias("alarm_time"))
    return parsed.filter(F.col("alarm_time") < F.lit(NEW_EXTRACT_START).cast("timestamp_ntz"))


def extract_overlap_calls(pre14: DataFrame, new: DataFrame) -> DataFrame:
    """Incident numbers present in both extracts, their row counts, and whether any times agree.

    Everything is keyed by ``call_no``: per-extract counts and the distinct
    (call, time) pairs are aggregated before they are joined.
    """
    def side(df, name):
        return df.groupBy("call_no").agg(F.count(F.lit(1)).alias(f"{name}_rows"))

    def times(df):
        return (df.select("call_no", parse_alarm_time(F.col("alm_dttm")).alias("t"))
                  .filter(F.col("t").isNotNull()).distinct())

    same = (times(pre14).join(times(new), ["call_no", "t"], "inner")
                        .select("call_no").distinct().withColumn("same_time", F.lit(True)))
    both = side(pre14, "pre14").join(side(new, "new"), "call_no", "inner")
    return (both.join(same, "call_no", "left")
                .select("call_no", "pre14_rows", "new_rows",
                        F.coalesce(F.col("same_time"), F.lit(False)).alias("same_time")))


def incident_street_scrub(incidents: DataFrame) -> DataFrame:
    """Street text with city tags, stray commas and unit numbers removed."""
    return incidents.select("call_no", "street", scrub_street(F.col("street")).alias("clean_street"))


def incident_street_concat_strict(incidents: DataFrame) -> DataFrame:
    """Prefix, cleaned street and type joined by spaces; null when any part is null."""
    full = F.concat(strip_spaces(F.col("st_prefix")), F.lit(" "), scrub_street(F.col("street")),
                    F.lit(" "), strip_spaces(F.col("st_type")))
    return incidents.select("call_no", strip_spaces(full).alias("full_street"))


def with_address_keys(incidents: DataFrame, avenue_fix: bool = False) -> DataFrame:
    """Add ``number``, ``street`` and ``street2`` match keys and drop blank addresses.

    The street is scrubbed, joined with the stripped prefix and type (a null
    prefix or type counts as empty), stripped again, and then split at the
    first ``'/'``: intersections keep their first street as the key and the
    second in ``street2``. With ``avenue_fix`` a type ending in ``AV`` is
    rewritten to ``AVE`` before joining.
    """
    prefix = F.coalesce(strip_spaces(F.col("st_prefix")), F.lit(""))
    stype = F.coalesce(strip_spaces(F.col("st_type")), F.lit(""))
    if avenue_fix:
        stype = F.regexp_replace(stype, "AV$", "AVE")
    joined = strip_spaces(F.concat(prefix, F.lit(" "), scrub_street(F.col("street")), F.lit(" "), stype))
    parts = F.split(F.col("_joined"), "/")
    keyed = with_values(incidents.filter(F.col("street").isNotNull()).withColumn("_joined", joined),
                        {"number": strip_spaces(F.col("number")), "street": F.get(parts, 0),
                         "street2": F.get(parts, 1)}).drop("_joined")
    return keyed.filter(~F.col("number").eqNullSafe("") & ~F.col("street").eqNullSafe(""))


def incident_address_keys(incidents: DataFrame, avenue_fix: bool = False) -> DataFrame:
    """The address match key of every non-blank incident row."""
    return with_address_keys(incidents, avenue_fix).select(
        "call_no", "alm_dttm", "inci_type", "number", "street", "street2")


def intersection_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents whose address named two streets, with both names."""
    return (with_address_keys(incidents).filter(F.col("street2").isNotNull())
                                        .select("call_no", "street", "street2"))


def incident_fire_flag(incidents: DataFrame) -> DataFrame:
    """Every raw incident with ``fire`` = 1 when its code starts with '1'."""
    return incidents.select("call_no", "inci_type", code_starts_with_fire(F.col("inci_type")).alias("fire"))


def incident_duplicate_rows(incidents: DataFrame) -> DataFrame:
    """Full rows (nine columns, nulls equal) that occur two or more times across both extracts."""
    cols = list(INCIDENT_COLUMNS)
    return (incidents.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                     .filter(F.col("copies") >= 2))


def timed_address_keys(incidents: DataFrame, avenue_fix: bool = False) -> DataFrame:
    """Address-keyed incidents with a parsed alarm time and the fire label."""
    keyed = with_address_keys(incidents, avenue_fix)
    timed = with_values(keyed, {"alarm_time": parse_alarm_time(F.col("alm_dttm"))})
    return (timed.filter(F.col("alarm_time").isNotNull())
                 .withColumn("fire", code_starts_with_fire(F.col("inci_type"))))


ADDRESS_KEY = "_address"


def address_key(street: str, number: str):
    """One join key for (street, number); null when either part is null, so it never matches."""
    return F.concat(F.col(street), F.lit("\u0000"), F.col(number))


def incidents_by_area(incidents: DataFrame, address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Residential incidents resolved to areas: one row per distinct (time, code, fire, area).

    Both sides are reduced before the join: incidents to distinct (time,
    code, fire, street, number), which removes repeated rows and the overlap
    between extracts, and the lookup to distinct (street, number, area).
    The final ``distinct`` then merges equal events at two parcels of one area.
    """
    events = (timed_address_keys(incidents)
              .select(F.col("alarm_time").alias("alm_dttm"), "inci_type", "fire",
                      address_key("street", "number").alias(ADDRESS_KEY))
              .distinct())
    lookup = (address_areas(address_book, crosswalk)
              .select(address_key("PROPERTYADDRESS", "PROPERTYHOUSENUM").alias(ADDRESS_KEY), *AREA))
    matched = events.join(lookup, ADDRESS_KEY, "inner")
    return matched.select("alm_dttm", "inci_type", "fire", *AREA).distinct()


def address_status(address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per distinct residential address: whether any of its parcels reaches a full area key."""
    joined = address_book.join(crosswalk, address_book["PARID"] == crosswalk["PIN"], "left")
    has_area = F.col("TRACTCE10").isNotNull() & F.col("BLOCKCE10").isNotNull()
    return (joined.groupBy("PROPERTYADDRESS", "PROPERTYHOUSENUM")
                  .agg(F.max(has_area).alias("has_area")))


def _join_status(timed: DataFrame, address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``has_area`` (null when the address is no residential address) to address-keyed rows."""
    timed = timed.withColumn(ADDRESS_KEY, address_key("street", "number"))
    status = address_status(address_book, crosswalk).withColumn(
        ADDRESS_KEY, address_key("PROPERTYADDRESS", "PROPERTYHOUSENUM"))
    return timed.join(status.select(ADDRESS_KEY, "has_area"), ADDRESS_KEY, "left").drop(ADDRESS_KEY)


def _with_status(incidents: DataFrame, address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    return _join_status(timed_address_keys(incidents), address_book, crosswalk)


def unresolved_incidents(incidents: DataFrame, address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Timed, address-keyed incidents that reach no residential area, with the reason."""
    flagged = _with_status(incidents, address_book, crosswalk)
    reason = (F.when(F.col("has_area").isNull(), F.lit("no_address"))
              .when(~F.col("has_area"), F.lit("no_area")))
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                   .select("call_no", "number", "street", "reason"))


def incident_resolution_rate(incidents: DataFrame, address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per extract and alarm year: timed address-keyed rows and how many resolve to an area."""
    flagged = _with_status(incidents, address_book, crosswalk)
    return (flagged.groupBy("extract", F.year("alarm_time").alias("year"))
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.coalesce(F.col("has_area"), F.lit(False))).alias("resolved"))
                   .withColumn("share", F.try_divide(F.col("resolved").cast("double"), F.col("rows"))))


def normalized_street_type(c) -> Column:
    """A street type stripped of spaces, with a trailing 'AV' written 'AVE'; '' when missing."""
    return F.regexp_replace(F.coalesce(strip_spaces(c), F.lit("")), "AV$", "AVE")


def resolution_by_street_type(incidents: DataFrame, address_book: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per normalized street type: timed address-keyed incident rows and how many resolve to an area.

    ``resolved`` uses the address key as built; ``resolved_avenue_fix`` uses
    the key with a trailing 'AV' type rewritten to 'AVE', so the difference
    measures the incidents that rewrite would recover. Both keyings go
    through one status join (stacked with a flag) and one partial aggregate.
    """
    stacked = [timed_address_keys(incidents, avenue_fix=fix)
               .select(normalized_street_type(F.col("st_type")).alias("street_type"), "number", "street",
                       F.lit(fix).alias("avenue_fix"))
               for fix in (False, True)]
    flagged = _join_status(stacked[0].unionByName(stacked[1]), address_book, crosswalk)
    resolved = F.coalesce(F.col("has_area"), F.lit(False))
    return (flagged.groupBy("street_type")
                   .agg(F.count_if(~F.col("avenue_fix")).alias("rows"),
                        F.count_if(~F.col("avenue_fix") & resolved).alias("resolved"),
                        F.count_if(F.col("avenue_fix") & resolved).alias("resolved_avenue_fix")))


def fire_codes_by_year(by_area: DataFrame) -> DataFrame:
    """Resolved residential fires per calendar year and code, with the areas they touched."""
    return (by_area.filter(F.col("fire") == 1)
                   .groupBy(F.year("alm_dttm").alias("year"), "inci_type")
                   .agg(F.count(F.lit(1)).alias("incidents"),
                        F.count_distinct(*AREA).alias("areas")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_US_MINUTES = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"

ALARM_TIME_SQL_EXPR = (
    f"coalesce(CASE WHEN regexp_matches(alm_dttm, '{_ISO_DATETIME}') THEN TRY_CAST(alm_dttm AS TIMESTAMP) END, "
    f"CASE WHEN regexp_matches(alm_dttm, '{_US_MINUTES}') "
    f"THEN TRY_CAST(regexp_replace(alm_dttm, '{_US_MINUTES}', '\\3-\\1-\\2T\\4:\\5:00') AS TIMESTAMP) END)")

_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"


def _strip_sql(expr: str) -> str:
    return _STRIP.format(expr)


_SCRUB_SQL = _strip_sql(
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(street, ', PGH', '', 'g'), ', P', '', 'g'), "
    "',', '', 'g'), '#.*', '', 'g')")

INCIDENT_UNION_CTE = """incident_union AS (
  SELECT 'pre14' AS extract, * FROM incidents_pre14
  UNION ALL
  SELECT 'new' AS extract, * FROM incidents_new)"""


def _address_keys_cte(avenue_fix: bool) -> str:
    stype = f"coalesce({_strip_sql('st_type')}, '')"
    if avenue_fix:
        stype = f"regexp_replace({stype}, 'AV$', 'AVE')"
    joined = _strip_sql(f"coalesce({_strip_sql('st_prefix')}, '') || ' ' || {_SCRUB_SQL} || ' ' || {stype}")
    return f"""address_keys AS (
  SELECT extract, call_no, alm_dttm, inci_type, number, street, street2 FROM (
    SELECT extract, call_no, alm_dttm, inci_type, {_strip_sql('number')} AS number,
           string_split(j, '/')[1] AS street,
           CASE WHEN contains(j, '/') THEN string_split(j, '/')[2] END AS street2
    FROM (SELECT *, {joined} AS j FROM incident_union WHERE street IS NOT NULL))
  WHERE number IS DISTINCT FROM '' AND street IS DISTINCT FROM '')"""


ADDRESS_KEYS_CTE = _address_keys_cte(False)

INCIDENTS_BY_AREA_ONLY = f"""timed_keys AS (
  SELECT *, {ALARM_TIME_SQL_EXPR} AS alarm_time,
         CASE WHEN starts_with(inci_type, '1') THEN 1 ELSE 0 END AS fire
  FROM address_keys),
incidents_by_area AS (
  SELECT DISTINCT t.alarm_time AS alm_dttm, t.inci_type, t.fire, c.TRACTCE10, c.BLOCKCE10
  FROM timed_keys t
  JOIN residential_address_book b ON b.PROPERTYADDRESS = t.street AND b.PROPERTYHOUSENUM = t.number
  JOIN parcel_crosswalk c ON c.PIN = b.PARID
  WHERE t.alarm_time IS NOT NULL AND c.TRACTCE10 IS NOT NULL AND c.BLOCKCE10 IS NOT NULL)"""

INCIDENTS_BY_AREA_CTE = (f"{INCIDENT_UNION_CTE}, {ADDRESS_KEYS_CTE}, {CROSSWALK_CTE}, {ADDRESS_BOOK_CTE},\n"
                         f"{INCIDENTS_BY_AREA_ONLY}")

INCIDENT_EXTRACTS_UNION_SQL = f"WITH {INCIDENT_UNION_CTE} SELECT * FROM incident_union"

INCIDENT_ALARM_TIMES_PARSED_SQL = f"""
WITH {INCIDENT_UNION_CTE}
SELECT extract, call_no, alm_dttm, {ALARM_TIME_SQL_EXPR} AS alarm_time FROM incident_union"""

INCIDENTS_WITHOUT_TIME_SQL = f"""
WITH {INCIDENT_UNION_CTE}
SELECT extract, call_no, alm_dttm FROM incident_union WHERE {ALARM_TIME_SQL_EXPR} IS NULL"""

LATE_INCIDENT_ROWS_SQL = f"""
SELECT call_no, alm_dttm, alarm_time FROM (
  SELECT call_no, alm_dttm, {ALARM_TIME_SQL_EXPR} AS alarm_time FROM incidents_new)
WHERE alarm_time < TIMESTAMP '2014-01-01 00:00:00'"""

EXTRACT_OVERLAP_CALLS_SQL = f"""
WITH p AS (SELECT call_no, count(*) AS pre14_rows FROM incidents_pre14 GROUP BY call_no),
     n AS (SELECT call_no, count(*) AS new_rows FROM incidents_new GROUP BY call_no),
     pt AS (SELECT DISTINCT call_no, {ALARM_TIME_SQL_EXPR} AS t FROM incidents_pre14),
     nt AS (SELECT DISTINCT call_no, {ALARM_TIME_SQL_EXPR} AS t FROM incidents_new),
     s AS (SELECT DISTINCT pt.call_no FROM pt JOIN nt ON pt.call_no = nt.call_no AND pt.t = nt.t)
SELECT p.call_no, p.pre14_rows, n.new_rows, s.call_no IS NOT NULL AS same_time
FROM p JOIN n USING (call_no) LEFT JOIN s ON s.call_no = p.call_no"""

INCIDENT_STREET_SCRUB_SQL = f"""
WITH {INCIDENT_UNION_CTE}
SELECT call_no, street, {_SCRUB_SQL} AS clean_street FROM incident_union"""

INCIDENT_STREET_CONCAT_STRICT_SQL = f"""
WITH {INCIDENT_UNION_CTE}
SELECT call_no, {_strip_sql(f"{_strip_sql('st_prefix')} || ' ' || {_SCRUB_SQL} || ' ' || {_strip_sql('st_type')}")} AS full_street
FROM incident_union"""

INCIDENT_ADDRESS_KEYS_SQL = f"""
WITH {INCIDENT_UNION_CTE}, {ADDRESS_KEYS_CTE}
SELECT call_no, alm_dttm, inci_type, number, street, street2 FROM address_keys"""

INCIDENT_ADDRESS_KEYS_AVENUE_FIX_SQL = f"""
WITH {INCIDENT_UNION_CTE}, {_address_keys_cte(True)}
SELECT call_no, alm_dttm, inci_type, number, street, street2 FROM address_keys"""

INTERSECTION_INCIDENTS_SQL = f"""
WITH {INCIDENT_UNION_CTE}, {ADDRESS_KEYS_CTE}
SELECT call_no, street, street2 FROM address_keys WHERE street2 IS NOT NULL"""

INCIDENT_FIRE_FLAG_SQL = f"""
WITH {INCIDENT_UNION_CTE}
SELECT call_no, inci_type, CASE WHEN starts_with(inci_type, '1') THEN 1 ELSE 0 END AS fire
FROM incident_union"""

INCIDENT_DUPLICATE_ROWS_SQL = f"""
WITH {INCIDENT_UNION_CTE}
SELECT call_no, alm_dttm, arv_dttm, inci_type, descript, number, st_prefix, street, st_type,
       count(*) AS copies
FROM incident_union GROUP BY ALL HAVING count(*) >= 2"""

INCIDENTS_BY_AREA_SQL = f"WITH {INCIDENTS_BY_AREA_CTE} SELECT * FROM incidents_by_area"

_STATUS_CTE = """address_status AS (
  SELECT b.PROPERTYADDRESS, b.PROPERTYHOUSENUM,
         bool_or(c.TRACTCE10 IS NOT NULL AND c.BLOCKCE10 IS NOT NULL) AS has_area
  FROM residential_address_book b LEFT JOIN parcel_crosswalk c ON c.PIN = b.PARID
  GROUP BY ALL),
flagged AS (
  SELECT t.*, s.has_area FROM timed_keys t
  LEFT JOIN address_status s ON s.PROPERTYADDRESS = t.street AND s.PROPERTYHOUSENUM = t.number
  WHERE t.alarm_time IS NOT NULL)"""

UNRESOLVED_INCIDENTS_SQL = f"""
WITH {INCIDENTS_BY_AREA_CTE}, {_STATUS_CTE}
SELECT call_no, number, street, CASE WHEN has_area IS NULL THEN 'no_address' ELSE 'no_area' END AS reason
FROM flagged WHERE has_area IS NULL OR NOT has_area"""

INCIDENT_RESOLUTION_RATE_SQL = f"""
WITH {INCIDENTS_BY_AREA_CTE}, {_STATUS_CTE}
SELECT extract, CAST(year(alarm_time) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(has_area, false)) AS resolved,
       count(*) FILTER (WHERE coalesce(has_area, false)) / count(*) AS share
FROM flagged GROUP BY 1, 2"""

FIRE_CODES_BY_YEAR_SQL = f"""
WITH {INCIDENTS_BY_AREA_CTE}
SELECT CAST(year(alm_dttm) AS INTEGER) AS year, inci_type, count(*) AS incidents,
       count(DISTINCT (TRACTCE10, BLOCKCE10)) AS areas
FROM incidents_by_area WHERE fire = 1 GROUP BY 1, 2"""

RESOLUTION_BY_STREET_TYPE_SQL = f"""
WITH {INCIDENT_UNION_CTE}, {CROSSWALK_CTE}, {ADDRESS_BOOK_CTE},
address_status AS (
  SELECT b.PROPERTYADDRESS, b.PROPERTYHOUSENUM,
         bool_or(c.TRACTCE10 IS NOT NULL AND c.BLOCKCE10 IS NOT NULL) AS has_area
  FROM residential_address_book b LEFT JOIN parcel_crosswalk c ON c.PIN = b.PARID
  GROUP BY ALL),
joined AS (
  SELECT *, regexp_replace(coalesce({_strip_sql('st_type')}, ''), 'AV$', 'AVE') AS street_type,
         {_strip_sql('number')} AS key_number,
         {_strip_sql(f"coalesce({_strip_sql('st_prefix')}, '') || ' ' || {_SCRUB_SQL} || ' ' || coalesce({_strip_sql('st_type')}, '')")} AS j0,
         {_strip_sql(f"coalesce({_strip_sql('st_prefix')}, '') || ' ' || {_SCRUB_SQL} || ' ' || regexp_replace(coalesce({_strip_sql('st_type')}, ''), 'AV$', 'AVE')")} AS j1
  FROM incident_union WHERE street IS NOT NULL AND {ALARM_TIME_SQL_EXPR} IS NOT NULL),
keyed AS (
  SELECT street_type, key_number, string_split(j0, '/')[1] AS street0, string_split(j1, '/')[1] AS street1
  FROM joined)
SELECT k.street_type, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(s0.has_area, false)) AS resolved,
       count(*) FILTER (WHERE coalesce(s1.has_area, false)) AS resolved_avenue_fix
FROM keyed k
LEFT JOIN address_status s0 ON s0.PROPERTYADDRESS = k.street0 AND s0.PROPERTYHOUSENUM = k.key_number
LEFT JOIN address_status s1 ON s1.PROPERTYADDRESS = k.street1 AND s1.PROPERTYHOUSENUM = k.key_number
WHERE k.key_number IS DISTINCT FROM '' AND k.street0 IS DISTINCT FROM ''
GROUP BY 1"""
