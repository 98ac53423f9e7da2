"""The boosted stumps as an estimator and a model of Spark's machine-learning library.

They take a vector column, like the learners that come with Spark, so they fit
into its pipelines, tuning and evaluation, and models are saved and loaded the
same way. The fitting is that of :class:`emberscope.operators.boosting.StumpBooster`.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberscope.operators.boosting import Stump, StumpBooster, StumpEnsemble


class _StumpParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    scoreCol = Param(Params._dummy(), "scoreCol", "column for the summed stump values", TypeConverters.toString)

    def _with_defaults(self, given: dict):
        self._setDefault(scoreCol="score")
        self._set(**{name: value for name, value in given.items() if value is not None})


class StumpClassifier(Estimator, _StumpParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits up to ``rounds`` one-split trees to 0/1 labels; see the module of the booster for the method."""

    rounds = Param(Params._dummy(), "rounds", "the most trees to fit", TypeConverters.toInt)

    def __init__(self, *, featuresCol: str | None = None, labelCol: str | None = None, predictionCol: str | None = None,
                 scoreCol: str | None = None, rounds: int | None = None):
        super().__init__()
        self._setDefault(rounds=65)
        self._with_defaults({"featuresCol": featuresCol, "labelCol": labelCol, "predictionCol": predictionCol,
                             "scoreCol": scoreCol, "rounds": rounds})

    def _fit(self, dataset: DataFrame) -> "StumpClassificationModel":
        rows = dataset.select(F.monotonically_increasing_id().alias("row"), F.col(self.getLabelCol()).alias("label"),
                              vector_to_array(self.getFeaturesCol()).alias("values")).checkpoint(eager=True)
        # Features are named by their place, with zeros in front so that ties go to the first one.
        entries = rows.select("row", F.inline(F.filter(F.transform("values", lambda x, i: F.struct(
            F.lpad(i.cast("string"), 9, "0").alias("feature"), x.alias("value"))), lambda e: e["value"] != 0)))
        fitted = StumpBooster(rounds=self.getOrDefault(self.rounds), label="label").fit(rows, ["row"], entries)
        return self._copyValues(StumpClassificationModel(fitted.stumps))


class StumpClassificationModel(Model, _StumpParams, MLReadable, MLWritable):
    """Adds the score and the 0/1 prediction, 1 where the score is above 0, to rows with a vector column."""

    def __init__(self, stumps: list[Stump] | None = None):
        super().__init__()
        self._with_defaults({})
        self.stumps = stumps or []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = vector_to_array(self.getFeaturesCol())
        side = lambda s: F.when(F.get(values, int(s.feature)) <= s.threshold, s.value_below).otherwise(s.value_above)
        score = sum((side(s) for s in self.stumps), F.lit(0.0))
        scored = dataset.withColumn(self.getOrDefault(self.scoreCol), score)
        return scored.withColumn(self.getPredictionCol(), (F.col(self.getOrDefault(self.scoreCol)) > 0).cast("double"))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: StumpClassificationModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        StumpEnsemble(self.sparkSession, self.model.stumps).save(f"{path}/stumps")


class _ModelReader(MLReader):
    def __init__(self, cls: type[StumpClassificationModel]):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> StumpClassificationModel:
        model = self.cls(StumpEnsemble.load(self.sparkSession, f"{path}/stumps").stumps)
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
