"""Gradient-boosted trees on rows of codes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from emberscope.operators import model_matrix
from emberscope.operators.boosted_trees import TreeBooster


def test_trees_learn_from_many_absent_features(spark):
    """Invented cells: a fire follows when exactly one of 'a' and 'g' is present, which no single split tells.

    Each area has an indicator of its own, so a number per cell and feature would take 30,000 * 3,000 of them.
    """
    areas, quarters = 3000, 10
    cells = (spark.range(areas * quarters)
             .select(F.expr(f"add_months(DATE'2012-01-31', 3 * int(id % {quarters}))").alias("period"),
                     F.expr(f"int(id div {quarters})").alias("TRACTCE10"), F.lit(1).alias("BLOCKCE10"),
                     (F.pmod(F.xxhash64("id"), F.lit(10)) < 4).alias("a")))
    g = F.col("TRACTCE10") % 3 == 0
    cells = cells.withColumn("fire", (F.col("a") != g).cast("int")).persist()
    own = cells.filter("a").select("period", "TRACTCE10", "BLOCKCE10", F.lit("a").alias("feature"), F.lit(2.0).alias("value"))
    of_area = cells.select("TRACTCE10", "BLOCKCE10").distinct()
    shared = of_area.select("*", F.concat(F.lit("area="), "TRACTCE10").alias("feature"), F.lit(1.0).alias("value")).union(
        of_area.filter(g).select("*", F.lit("g"), F.lit(-1.5)))
    keys = ["period", "TRACTCE10", "BLOCKCE10"]
    model = TreeBooster(trees=3).fit(cells.select(*keys, "fire"), keys, own, keys[1:], shared)
    assert {"a", "g"} <= set(model.features())
    rows = model_matrix.model_matrix(cells, own, shared).select("fire", model.score(F.col("features")).alias("score"))
    found = rows.toPandas()
    assert len(found) == areas * quarters
    assert np.array_equal(found["score"] > 0, found["fire"] == 1)


def test_trees_without_a_class_give_its_log_odds(spark):
    cells = spark.sql("SELECT DATE'2015-03-31' AS period, 1 AS TRACTCE10, 1 AS BLOCKCE10, 0 AS fire")
    own = cells.select("period", "TRACTCE10", "BLOCKCE10", F.lit("a").alias("feature"), F.lit(1.0).alias("value"))
    keys = ["period", "TRACTCE10", "BLOCKCE10"]
    model = TreeBooster(trees=2).fit(cells, keys, own, keys[1:], own.drop("period"))
    assert model.trees == [] and model.start < 0
