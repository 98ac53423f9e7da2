"""Model-stage jobs: the model matrix, boosting fit and prediction, holdout reports, rankings and the next-quarter forecast."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberscope.functions import next_quarter_end
from emberscope.operators import inspections, metrics, model_matrix as mm, panel
from emberscope.operators.boosting import Fit, StumpBooster, StumpEnsemble, feature_weights
from emberscope.operators.ranking import rank_descending
from emberscope.operators.panel import AREA, CELL, HOLDOUT_CUTOFF, LABEL
from emberscope.operators.profile import ENCODED_CATEGORIES
from emberscope.plans.context import AreaTables
from emberscope.session import new_run_dir

ROUNDS = 65


class RiskModel:
    """Fits the booster on training quarters and scores the test quarters.

    ``lagged_only`` keeps only previous-quarter panel values and static area
    features, which makes the model a true one-quarter-ahead forecast.
    """

    def __init__(self, tables: AreaTables, cutoff: str = HOLDOUT_CUTOFF, rounds: int = ROUNDS,
                 lagged_only: bool = False):
        self.tables = tables
        self.cutoff = F.lit(cutoff).cast("date")
        self.cutoff_text = cutoff
        self.rounds = rounds
        self.lagged_only = lagged_only

    # The three model inputs are checkpointed to the shared checkpoint folder:
    # every boosting round reads them, and cutting their lineage keeps each
    # round's plan small and lets a lost executor recompute from the files.
    @cached_property
    def cells(self) -> DataFrame:
        return self.tables.lagged_labels.checkpoint(eager=True)

    @cached_property
    def cell_features(self) -> DataFrame:
        return mm.cell_features(self.tables.event_features, self.lagged_only).checkpoint(eager=True)

    @property
    def area_features(self) -> DataFrame:
        return self.tables.static_features

    def matrix(self) -> DataFrame:
        return mm.model_matrix(self.cells, self.cell_features, self.area_features, self.cutoff_text)

    def vectors(self) -> tuple[DataFrame, list[str]]:
        """The matrix with its features as vectors, and their names in order."""
        names = mm.feature_names(self.cell_features, self.area_features)
        return mm.vector_matrix(self.cells, self.cell_features, self.area_features, names, self.cutoff_text), names

    def train_cells(self) -> DataFrame:
        return self.cells.filter(F.col("period") <= self.cutoff)

    def test_cells(self) -> DataFrame:
        return self.cells.filter(F.col("period") > self.cutoff)

    @cached_property
    def ensemble(self) -> StumpEnsemble:
        booster = StumpBooster(rounds=self.rounds, label=LABEL)
        return booster.fit(self.train_cells(), CELL, self.cell_features, AREA, self.area_features)

    def predictions(self) -> DataFrame:
        scored = self.ensemble.transform(self.test_cells().select(*CELL, LABEL), CELL, self.cell_features,
                                         AREA, self.area_features)
        return scored.select(*CELL, LABEL, "prediction")

    def report(self) -> DataFrame:
        return metrics.risk_report(self.predictions(), actual=LABEL, predicted="prediction")

    def latest_quarter_ranking(self) -> DataFrame:
        """Every area's score for the last panel quarter, ranked from the highest (rank 1)."""
        latest = self.cells.agg(F.max("period").alias("latest")).first()["latest"]
        rows = self.cells.filter(F.col("period") == F.lit(latest)).select(*CELL)
        scored = self.ensemble.transform(rows, CELL, self.cell_features, AREA, self.area_features)
        return rank_descending(scored.select(*CELL, "score"), "score", "rank").select(*CELL, "score", "rank")


class RollingForecast:
    """The forecast as it would have run: before each test quarter, a lagged-only model fitted on all earlier ones.

    All models are fitted in the same passes. Each sees only earlier cells, and only features that were frequent
    enough by then, so nothing that happened later reaches a prediction.
    """

    def __init__(self, tables: AreaTables, cutoff: str = HOLDOUT_CUTOFF, rounds: int = ROUNDS):
        self.tables = tables
        self.inputs = RiskModel(tables, cutoff=cutoff, rounds=rounds, lagged_only=True)

    @cached_property
    def periods(self) -> list:
        return sorted(r["period"] for r in self.inputs.test_cells().select("period").distinct().collect())

    def fits(self) -> list[Fit]:
        totals = panel.feature_totals_before(self.tables.feature_cells, self.periods)
        return [Fit(F.col("period") < F.lit(p), frozenset(
            f + mm.PREV_SUFFIX for f, total in totals[p].items() if f != LABEL and total < panel.MIN_FEATURE_TOTAL))
            for p in self.periods]

    def scored(self) -> DataFrame:
        """Every test cell with its label, score and prediction."""
        m = self.inputs
        models = StumpBooster(rounds=m.rounds, label=LABEL).fit_all(
            self.fits(), m.cells, CELL, m.cell_features, AREA, m.area_features)
        return reduce(DataFrame.union, [
            model.transform(m.cells.filter(F.col("period") == F.lit(p)).select(*CELL, LABEL), CELL, m.cell_features, AREA,
                            m.area_features).select(*CELL, LABEL, "score", "prediction")
            for p, model in zip(self.periods, models)])

    def report(self) -> DataFrame:
        """Per test quarter: the cells fitted on and scored, the fires, hits, false alarms and the area under the curve."""
        if not self.periods:
            return self.tables.spark.createDataFrame([], "period date, train_cells bigint, cells bigint, fires bigint, "
                                                         "tp bigint, fp bigint, auc double")
        scored = self.scored().checkpoint(eager=True)
        hit = lambda fire: F.count_if((F.col("prediction") == 1) & (F.col(LABEL) == fire))
        counts = scored.groupBy("period").agg(F.count_if(F.col(LABEL) == 1).alias("fires"), hit(1).alias("tp"), hit(0).alias("fp"))
        earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)  # over one row per quarter
        sizes = self.inputs.cells.groupBy("period").agg(F.count(F.lit(1)).alias("cells")).withColumn(
            "train_cells", F.coalesce(F.sum("cells").over(earlier), F.lit(0)))
        return (sizes.join(counts, "period").join(metrics.auc_by_group(scored, "period"), "period")
                     .select("period", "train_cells", "cells", "fires", "tp", "fp", "auc"))


class BacklogComparison:
    """The risk model without and with the open violation balance of the preceding quarter."""

    FEATURE = "open_prev"

    def __init__(self, tables: AreaTables, cutoff: str = HOLDOUT_CUTOFF, rounds: int = ROUNDS):
        self.inputs = RiskModel(tables, cutoff=cutoff, rounds=rounds)
        backlog = inspections.inspection_backlog_by_area(tables.inspections_by_area)
        self.cells = inspections.open_balance_before(backlog, self.inputs.cells.select(*CELL, LABEL)).checkpoint(eager=True)

    def predictions(self) -> DataFrame:
        """Every panel cell with its balance, and both models' predictions for the test quarters."""
        m = self.inputs
        balance = self.cells.select(*CELL, F.lit(self.FEATURE).alias("feature"), F.col(self.FEATURE).cast("double").alias("value"))
        entries = m.cell_features.unionByName(balance.filter("value != 0")).checkpoint(eager=True)
        training = F.col("period") <= m.cutoff
        models = StumpBooster(rounds=m.rounds, label=LABEL).fit_all(
            [Fit(training, frozenset([self.FEATURE])), Fit(training)], self.cells, CELL, entries, AREA, m.area_features)
        rows = self.cells.filter(~training).select(*CELL)
        for name, model in zip(("prediction_without", "prediction_with"), models):
            rows = model.transform(rows, CELL, entries, AREA, m.area_features, output=name).drop("score")
        return self.cells.join(rows, CELL, "left").select(*CELL, LABEL, self.FEATURE, "prediction_without", "prediction_with")


# Lengths of a panel period that the study can choose from, in months.
PERIOD_LENGTHS = {"month": 1, "quarter": 3, "half-year": 6}


def report_by_period_length(tables: AreaTables, cutoff: str = HOLDOUT_CUTOFF, rounds: int = ROUNDS) -> DataFrame:
    """The holdout report of one risk model per period length, each with a panel and features of its own."""
    reports = []
    for name, months in PERIOD_LENGTHS.items():
        m = RiskModel(tables.with_periods(months), cutoff=cutoff, rounds=rounds)
        reports.append(m.report().select(
            F.lit(name).alias("period_length"), F.lit(m.train_cells().count()).alias("train_cells"),
            F.expr("tn + fp + fn + tp").alias("cells"), F.expr("fn + tp").alias("fires"),
            *metrics.CONFUSION, *metrics.RATIOS).checkpoint(eager=True))
    return reduce(DataFrame.union, reports)


class NextQuarterForecast:
    """Scores every area for the quarter after the panel's last one.

    The lagged-only model is fitted on every panel quarter (there is no
    holdout: all labelled history trains the forecast), and the features of
    the forecast quarter are the last quarter's events, moved one quarter
    forward, plus the static area features.
    """

    def __init__(self, tables: AreaTables, rounds: int = ROUNDS):
        self.tables = tables
        self.last_period = tables.label_panel.agg(F.max("period").alias("last")).first()["last"]
        cutoff = self.last_period.isoformat() if self.last_period is not None else HOLDOUT_CUTOFF
        self.model = RiskModel(tables, cutoff=cutoff, rounds=rounds, lagged_only=True)

    def features(self) -> DataFrame:
        upcoming = panel.next_quarter_features(self.tables.label_panel, self.tables.feature_cells,
                                               self.last_period)
        return mm.cell_features(upcoming, lagged_only=True)

    def rows(self) -> DataFrame:
        last = F.lit(self.last_period).cast("date")
        return (self.tables.label_panel.filter(F.col("period") == last)
                    .select(next_quarter_end(F.col("period")).alias("period"), *AREA))

    def forecast(self) -> DataFrame:
        """``(period, area, score, prediction, rank)``; rank 1 is the highest score."""
        m = self.model
        scored = m.ensemble.transform(self.rows(), CELL, self.features(), AREA, m.area_features)
        ranked = rank_descending(scored.select(*CELL, "score", "prediction"), "score", "rank")
        return ranked.select(*CELL, "score", "prediction", "rank")


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return RiskModel(AreaTables(spark, data_dir)).matrix()


def adaboost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return RiskModel(AreaTables(spark, data_dir)).ensemble.stumps_frame()


def adaboost_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return RiskModel(AreaTables(spark, data_dir)).predictions()


def risk_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RiskModel(AreaTables(spark, data_dir)).report()


def risk_model_errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the risk model misses fires or raises false alarms, per value of each area category."""
    t = AreaTables(spark, data_dir)
    return metrics.errors_by_category(RiskModel(t).predictions(), t.area_profile, AREA, list(ENCODED_CATEGORIES), LABEL)


def period_length_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fires can be told per month, per quarter and per half-year."""
    return report_by_period_length(AreaTables(spark, data_dir))


def lagged_only_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RiskModel(AreaTables(spark, data_dir), lagged_only=True).report()


def area_profile_over_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return mm.profile_over_panel(t.area_profile, t.lagged_labels)


def stump_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features drive the risk model: rounds and score spread per feature."""
    return feature_weights(RiskModel(AreaTables(spark, data_dir)).ensemble.stumps_frame())


def area_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas ranked by forecast fire risk for the last panel quarter.

    Uses the lagged-only model (previous-quarter events and static area
    features), so each score is known at the start of the quarter it ranks.
    """
    return RiskModel(AreaTables(spark, data_dir), lagged_only=True).latest_quarter_ranking()


def next_quarter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area's forecast fire-risk score and rank for the quarter after the panel ends.

    The list an inspection team would plan the coming quarter from: the
    lagged-only model fitted on all panel quarters, applied to the last
    quarter's events.
    """
    return NextQuarterForecast(AreaTables(spark, data_dir)).forecast()


def rolling_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the forecast would have done in each test quarter, had it been fitted anew just before."""
    return RollingForecast(AreaTables(spark, data_dir)).report()


def inspection_backlog_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The panel with each area's open violation balance, and what the balance changes in the risk model.

    Writes the holdout report of both models and the returned rows to a folder of this run.
    """
    out = out_dir or new_run_dir(spark, "inspection-backlog")
    rows = BacklogComparison(AreaTables(spark, data_dir)).predictions()
    rows.write.parquet(f"{out}/predictions")
    rows = spark.read.schema(rows.schema).parquet(f"{out}/predictions")
    reports = [metrics.risk_report(rows.filter(F.col(c).isNotNull()), LABEL, c).select(F.lit(c[11:]).alias("open_balance"), "*")
               for c in ("prediction_without", "prediction_with")]
    reports[0].union(reports[1]).write.parquet(f"{out}/report")
    return rows


def saved_model_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the risk model, save it, and score the later quarters with what was saved alone."""
    path = f"{out_dir or new_run_dir(spark, 'risk-model')}/model"
    m = RiskModel(AreaTables(spark, data_dir))
    m.ensemble.save(path)
    loaded = StumpEnsemble.load(spark, path)
    scored = loaded.transform(m.test_cells().select(*CELL), CELL, m.cell_features, AREA, m.area_features)
    return scored.select(*CELL, "score", "prediction")
