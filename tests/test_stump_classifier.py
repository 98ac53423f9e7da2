"""The boosted stumps as a Spark ML estimator, on made-up rows."""

import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from emberscope.operators.stump_classifier import StumpClassifier


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(1)
    made = []
    for i in range(400):
        x = [float(draw.randrange(6)), float(draw.randrange(-3, 4)), draw.random() * 100]
        made.append((i, int((x[0] > 3) != (draw.random() < 0.1)), Vectors.dense(x) if i % 2 else Vectors.sparse(3, range(3), x)))
    return spark.createDataFrame(made, ["id", "label", "features"])


def test_in_a_pipeline_with_other_column_names(rows, tmp_path):
    renamed = rows.withColumnsRenamed({"label": "fire", "features": "x"})
    estimator = StumpClassifier(featuresCol="x", labelCol="fire", scoreCol="margin", rounds=5)
    fitted = Pipeline(stages=[estimator]).fit(renamed)
    fitted.save(str(tmp_path / "pipeline"))
    scored = PipelineModel.load(str(tmp_path / "pipeline")).transform(renamed)
    assert BinaryClassificationEvaluator(rawPredictionCol="margin", labelCol="fire").evaluate(scored) > 0.8
