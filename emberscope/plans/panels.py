"""Panel-stage jobs: the quarterly label panel, event features, lags and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.operators import incidents, metrics, panel
from emberscope.operators.incident_store import QuarterlyIncidents
from emberscope.plans.context import AreaTables
from emberscope.session import new_run_dir

CUTOFF = panel.HOLDOUT_CUTOFF


def _test_rows(df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return df.filter(F.col("period") > F.lit(cutoff).cast("date"))


def quarter_label_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).label_panel


def nonfire_code_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).code_panel


def nonfire_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return panel.nonfire_code_totals(t.incidents_by_area, t.universe)


def inspection_count_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).count_panel


def feature_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return panel.feature_pruning_report(t.feature_cells, label_panel=t.label_panel)


def event_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).event_features


def label_with_previous_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).lagged_labels


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.holdout_split_summary(AreaTables(spark, data_dir).lagged_labels, CUTOFF)


def prior_feature_fire_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    pruning = panel.feature_pruning_report(t.feature_cells, label_panel=t.label_panel)
    return panel.prior_feature_fire_rates(t.feature_cells, t.lagged_labels, pruning)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which panel features changed since the training quarters; large shifts mean that the model is out of date."""
    t = AreaTables(spark, data_dir)
    pruning = panel.feature_pruning_report(t.feature_cells, label_panel=t.label_panel)
    return panel.feature_drift_report(t.event_features, t.lagged_labels, pruning)


def panel_refresh_revisions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the older extract's incidents per quarter and area, then add the newer extract, which comes twice.

    Returns the cells that either delivery changed; the second one finds everything there and changes none.
    """
    t = AreaTables(spark, data_dir)
    store = QuarterlyIncidents(spark, store_dir or new_run_dir(spark, "quarterly-incidents")).create()
    older, newer = (incidents.incidents_by_area(extract, t.address_book, t.crosswalk)
                    for extract in (t.inputs.incidents_pre14, t.inputs.incidents_new))
    store.add(older, t.universe)
    newer = newer.checkpoint(eager=True)
    return store.add(newer, t.universe).unionByName(store.add(newer, t.universe))


def quarterly_fire_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.quarterly_fire_rate(AreaTables(spark, data_dir).label_panel)


def area_fire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return panel.area_fire_history(t.label_panel, t.incidents_by_area, t.universe)


def top_fire_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.top_fire_areas(area_fire_history(spark, data_dir))


def persistence_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = _test_rows(AreaTables(spark, data_dir).lagged_labels)
    return metrics.confusion_matrix(lagged, actual="fire", predicted="fire_prev")


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(persistence_confusion_matrix(spark, data_dir))


def _prior_fire_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_rows(panel.prior_fire_score(AreaTables(spark, data_dir).label_panel))


def prior_fire_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_points(_prior_fire_scores(spark, data_dir), actual="fire", score="score")


def prior_fire_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_prior_fire_scores(spark, data_dir), actual="fire", score="score")
