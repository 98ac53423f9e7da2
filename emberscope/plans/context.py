"""Wiring of the cleaning and panel stages over one set of inputs.

:class:`AreaTables` names every intermediate table once. Properties return
lazily planned DataFrames, so asking for one table plans only what it
needs, and Spark prunes the raw scans to the columns that table uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberscope.functions import QUARTER
from emberscope.operators import census, incidents, inspections, model_matrix, panel, parcels, profile
from emberscope.sources.tables import Inputs


class AreaTables:
    """The cleaned area-level tables and the quarterly panel for one data folder.

    Tables that several later steps read (the area profile, the incidents by
    area and the label panel) are checkpointed on first use into the folder named by
    ``spark.checkpoint.dir``. Each is then computed once per job, later plans
    start from the written files instead of repeating the whole cleaning
    lineage, and a lost executor re-reads the files rather than recomputing.

    The panel has quarters, or calendar periods of ``months`` months.
    """

    def __init__(self, spark: SparkSession, data_dir: str, file_format: str = "parquet", months: int = QUARTER):
        self.spark = spark
        self.months = months
        self.inputs = Inputs(spark, data_dir, file_format)

    def with_periods(self, months: int) -> AreaTables:
        """The same area tables with a panel over periods of another length.

        The inspections are read once for all lengths: each panel adds up the counts of the months.
        """
        other = AreaTables(self.spark, self.inputs.root, self.inputs.file_format, months)
        for name in ("area_profile", "incidents_by_area", "static_features"):
            other.__dict__[name] = getattr(self, name)
        other.__dict__["inspection_range"] = self.first_and_last_inspection
        other.__dict__["count_panel"] = panel.merged_counts(self.monthly_counts, months)
        return other

    @staticmethod
    def _shared(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    # -- lookups ----------------------------------------------------------
    @cached_property
    def crosswalk(self) -> DataFrame:
        return parcels.parcel_crosswalk(self.inputs.parcels)

    @cached_property
    def address_book(self) -> DataFrame:
        return parcels.residential_address_book(self.inputs.assessments)

    @cached_property
    def census(self) -> dict[str, DataFrame]:
        return self.inputs.census()

    @cached_property
    def census_areas(self) -> DataFrame:
        return census.census_areas(self.census)

    # -- the three area tables --------------------------------------------
    @cached_property
    def area_profile(self) -> DataFrame:
        return self._shared(profile.area_profile(self.inputs.assessments, self.crosswalk, self.census_areas))

    @cached_property
    def inspections_by_area(self) -> DataFrame:
        # Every job reads it once, so it stays a plan and each job scans only the columns it needs.
        return inspections.inspections_by_area(self.inputs.inspections, self.address_book, self.crosswalk)

    @cached_property
    def inspection_range(self) -> DataFrame:
        """Inspection dates that include the earliest and the latest one of ``inspections_by_area``."""
        return inspections.residential_inspection_range(self.inputs.inspections, self.address_book)

    @cached_property
    def first_and_last_inspection(self) -> DataFrame:
        """The earliest and the latest date of ``inspection_range``."""
        ends = self.inspection_range.agg(F.array(F.min("INSPECTION_DATE"), F.max("INSPECTION_DATE")).alias("ends"))
        return self._shared(ends.select(F.explode("ends").alias("INSPECTION_DATE")))

    @cached_property
    def incident_union(self) -> DataFrame:
        return incidents.incident_extracts_union(self.inputs.incidents_pre14, self.inputs.incidents_new)

    @cached_property
    def incidents_by_area(self) -> DataFrame:
        return self._shared(incidents.incidents_by_area(self.incident_union, self.address_book, self.crosswalk))

    @cached_property
    def static_features(self) -> DataFrame:
        """Profile and census features of each area, which every model reads."""
        return self._shared(model_matrix.area_features(self.area_profile, census.census_estimates_long(self.census)))

    # -- panel --------------------------------------------------------------
    @cached_property
    def universe(self) -> DataFrame:
        return profile.area_universe(self.area_profile)

    @cached_property
    def label_panel(self) -> DataFrame:
        return self._shared(panel.quarter_label_panel(self.incidents_by_area, self.inspection_range,
                                                      self.universe, self.months))

    @cached_property
    def code_panel(self) -> DataFrame:
        return panel.nonfire_code_panel(self.incidents_by_area, self.universe, self.months)

    @cached_property
    def count_panel(self) -> DataFrame:
        return panel.inspection_count_panel(self.inspections_by_area, self.universe, self.months)

    @cached_property
    def feature_cells(self) -> DataFrame:
        return self._shared(panel.feature_cells(self.label_panel, self.code_panel, self.count_panel))

    @cached_property
    def monthly_counts(self) -> DataFrame:
        return self._shared(panel.inspection_count_panel(self.inspections_by_area, self.universe, months=1))

    @cached_property
    def lagged_labels(self) -> DataFrame:
        return panel.label_with_previous_quarter(self.label_panel, self.months)

    @cached_property
    def event_features(self) -> DataFrame:
        return panel.event_feature_panel(self.label_panel, self.feature_cells, months=self.months)


class StoredAreaTables(AreaTables):
    """Area tables read back from a folder written by the cleaning job.

    The model stage starts from the written tables, so it does not redo the
    cleaning joins; the lookups and census still come from the raw inputs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tables_dir: str):
        super().__init__(spark, data_dir)
        self.tables_dir = tables_dir.rstrip("/")

    @cached_property
    def area_profile(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.tables_dir}/area_profile")

    @cached_property
    def inspections_by_area(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.tables_dir}/inspections_by_area")

    @cached_property
    def inspection_range(self) -> DataFrame:
        return self.inspections_by_area.select("INSPECTION_DATE")

    @cached_property
    def incidents_by_area(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.tables_dir}/incidents_by_area")
