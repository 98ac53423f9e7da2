"""Cleaning of address texts, which runs for every incident."""

import re

from pyspark.sql import functions as F

from emberscope.functions import scrub_street, strip_spaces
from emberscope.operators.profile import area_rollup


def test_all_white_space_goes_from_both_ends_only(spark):
    white = [chr(c) for c in range(0x3001) if chr(c).isspace() and c not in range(0x1C, 0x20)]
    rows = spark.createDataFrame([(w + "OAK" + w + "ST" + w + w,) for w in white] + [("",), (" ",), (None,)], "street string")
    found = [r[0] for r in rows.select(strip_spaces(F.col("street"))).collect()]
    assert found == ["OAK" + w + "ST" for w in white] + ["", "", None]


def test_streets_are_cleaned_without_patterns(spark):
    streets = ["OAK, PGH", "OAK#2\n#3", "OAK ,PGH ", ", P, PGHOAK", "#", ",,", " OAK , PITT # 1"]
    rows = spark.createDataFrame([(s,) for s in streets], "street string").select(scrub_street(F.col("street")).alias("street"))
    expected = [re.sub("(?s)#.*", "", s.replace(", PGH", "").replace(", P", "").replace(",", "")).strip() for s in streets]
    assert [r.street for r in rows.collect()] == expected
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_modes_are_found_from_plain_counts(spark):
    rows = [("a", "x", 1.0), ("a", "y", None), ("a", None, 3.0), ("a", None, None), ("b", None, None)]
    categories = ("MUNIDESC", "SCHOOLDESC", "NEIGHCODE", "TAXDESC", "OWNERDESC", "USEDESC")
    measures = ("LOTAREA", "SALEPRICE", "FAIRMARKETBUILDING", "FAIRMARKETLAND")
    assessments = spark.createDataFrame(rows, "PARID string, c string, m double").select(
        "PARID", F.lit("RESIDENTIAL").alias("STATEDESC"), F.lit("1").alias("PROPERTYHOUSENUM"),
        *[F.col("c").alias(c) for c in categories], *[F.col("m").alias(m) for m in measures])
    crosswalk = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], "PIN string, TRACTCE10 int, BLOCKCE10 int")
    found = area_rollup(assessments, crosswalk)
    assert {tuple(r) for r in found.collect()} == {(1, 1, *["x"] * 6, *[2.0] * 4, 4), (2, 1, *[None] * 10, 1)}
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
