"""Declared schemas of the nine raw inputs and a lazy loader for them.

All inputs arrive as text exports, so nearly every column is a string; the
only typed columns are the census keys of the parcel table and the money and
area measures of the assessments. Reading with a declared schema (rather
than inferring) keeps house numbers such as ``'007'`` spelled as they were
and lets Spark prune columns straight from the Parquet footer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


def _census_schema(pairs: int) -> T.StructType:
    fields = _strings("geo_id", "geo_id2", "geo_display_label")
    for i in range(1, pairs + 1):
        fields += _strings(f"hd01_vd{i:02d}", f"hd02_vd{i:02d}")
    return T.StructType(fields)


INCIDENT_COLUMNS = ("call_no", "alm_dttm", "arv_dttm", "inci_type", "descript",
                    "number", "st_prefix", "street", "st_type")

# Number of (estimate, margin) column pairs in each census survey table.
CENSUS_PAIRS = {"acs_income": 17, "acs_occupancy": 4, "acs_year_built": 10, "acs_year_moved": 10}

CENSUS_TABLES = tuple(CENSUS_PAIRS)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "parcels": T.StructType(
        _strings("PIN", "MAPBLOCKLOT")
        + [T.StructField("TRACTCE10", T.IntegerType(), True),
           T.StructField("BLOCKCE10", T.IntegerType(), True)]
        + _strings("GEOID10")),
    "assessments": T.StructType(
        _strings("PARID", "PROPERTYHOUSENUM", "PROPERTYFRACTION", "PROPERTYADDRESS",
                 "PROPERTYCITY", "PROPERTYZIP", "MUNIDESC", "SCHOOLDESC", "NEIGHCODE",
                 "NEIGHDESC", "TAXDESC", "OWNERDESC", "STATEDESC", "USEDESC", "STYLE")
        + [T.StructField("LOTAREA", T.DoubleType(), True)]
        + _strings("SALEDATE")
        + [T.StructField("SALEPRICE", T.DoubleType(), True),
           T.StructField("FAIRMARKETBUILDING", T.DoubleType(), True),
           T.StructField("FAIRMARKETLAND", T.DoubleType(), True)]
        + _strings("DEEDPAGE", "MABT", "TAXFULLADDRESS4", "CHANGENOTICEADDRESS4", "ALT_ID")),
    "inspections": T.StructType(
        _strings("CASE_NUMBER", "PARCEL", "INSPECTION_DATE", "INSPECTION_RESULT",
                 "VIOLATION", "STREET_NUM", "STREET_NAME")),
    "incidents_pre14": T.StructType(_strings(*INCIDENT_COLUMNS)),
    "incidents_new": T.StructType(_strings(*INCIDENT_COLUMNS)),
    **{name: _census_schema(pairs) for name, pairs in CENSUS_PAIRS.items()},
}


# Stands for an empty quoted field while a CSV file is read, so that it differs from an empty unquoted one.
_QUOTED_EMPTY = "\x00"

RAW_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
                   "multiLine": "true", "nullValue": "", "emptyValue": _QUOTED_EMPTY, "mode": "FAILFAST",
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


def _typed(column: str, data_type: T.DataType) -> Column:
    """A text field as its declared type; text stays exactly as it is spelled."""
    text = F.col(f"`{column}`")
    if isinstance(data_type, T.StringType):
        return F.when(text == _QUOTED_EMPTY, F.lit("")).otherwise(text).alias(column)
    return text.try_cast(data_type).alias(column)


def read_raw(spark: SparkSession, root: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read one raw input table from ``<root>/<name>.parquet`` or ``.csv`` with its declared schema.

    CSV files have a header. Their columns are found by name, in any order and
    among others. Text is kept as it is spelled; an empty field is null, and a
    quoted empty field is an empty text.
    """
    path, schema = f"{root.rstrip('/')}/{name}.{file_format}", RAW_SCHEMAS[name]
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    rows = spark.read.options(**RAW_CSV_OPTIONS).csv(path)
    return rows.select(*[_typed(f.name, f.dataType) for f in schema])


class Inputs:
    """The nine raw inputs of one data folder, each read on first use.

    Attribute access returns a lazily planned DataFrame; nothing is scanned
    until an action runs, and Catalyst prunes each scan to the columns and
    rows the downstream query needs.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root
        self.file_format = file_format

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.file_format)

    @cached_property
    def parcels(self) -> DataFrame:
        return self.table("parcels")

    @cached_property
    def assessments(self) -> DataFrame:
        return self.table("assessments")

    @cached_property
    def inspections(self) -> DataFrame:
        return self.table("inspections")

    @cached_property
    def incidents_pre14(self) -> DataFrame:
        return self.table("incidents_pre14")

    @cached_property
    def incidents_new(self) -> DataFrame:
        return self.table("incidents_new")

    def census(self) -> dict[str, DataFrame]:
        """The four census survey tables by name."""
        return {name: self.table(name) for name in CENSUS_TABLES}
