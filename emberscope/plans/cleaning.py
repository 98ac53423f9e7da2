"""Cleaning-stage jobs: raw inputs to parcels, census, inspection and incident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberscope.operators import census, incidents, inspections, parcels, profile, suggestions, violation_history
from emberscope.plans.context import AreaTables
from emberscope.session import new_run_dir


def parcel_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).crosswalk


def crosswalk_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcels.crosswalk_rejects(AreaTables(spark, data_dir).inputs.parcels)


def block_group_of_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcels.block_group_of_parcel(AreaTables(spark, data_dir).inputs.parcels)


def residential_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcels.residential_assessments(AreaTables(spark, data_dir).inputs.assessments)


def residential_address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).address_book


def duplicate_parcel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcels.duplicate_parcel_records(AreaTables(spark, data_dir).inputs.assessments)


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return parcels.shared_addresses(t.address_book, t.crosswalk)


def census_geography_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.census_geography_keys(AreaTables(spark, data_dir).census)


def census_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.census_label_dictionary(AreaTables(spark, data_dir).census)


def census_estimates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.census_estimates_long(AreaTables(spark, data_dir).census)


def census_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.census_area_coverage(AreaTables(spark, data_dir).census)


def census_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.census_value_quality(AreaTables(spark, data_dir).census)


def area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).area_profile


def area_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).universe


def profile_census_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return profile.profile_census_overlap(t.inputs.assessments, t.crosswalk, t.census_areas)


def profile_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_category_levels(AreaTables(spark, data_dir).area_profile)


def inspections_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).inspections_by_area


def inspection_dates_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.inspection_dates_parsed(AreaTables(spark, data_dir).inputs.inspections)


def inspection_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.inspection_quarters(AreaTables(spark, data_dir).inputs.inspections)


def inspection_results_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.inspection_results_by_year(AreaTables(spark, data_dir).inspections_by_area)


def most_inspected_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.most_inspected_parcels(AreaTables(spark, data_dir).inputs.inspections)


def area_inspection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.area_inspection_summary(AreaTables(spark, data_dir).inspections_by_area)


def violation_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.violation_token_totals(AreaTables(spark, data_dir).inspections_by_area)


def incident_extracts_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).incident_union


def incident_alarm_times_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_alarm_times_parsed(AreaTables(spark, data_dir).incident_union)


def incidents_without_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incidents_without_time(AreaTables(spark, data_dir).incident_union)


def late_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.late_incident_rows(AreaTables(spark, data_dir).inputs.incidents_new)


def extract_overlap_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return incidents.extract_overlap_calls(t.inputs.incidents_pre14, t.inputs.incidents_new)


def incident_street_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_street_scrub(AreaTables(spark, data_dir).incident_union)


def incident_street_concat_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_street_concat_strict(AreaTables(spark, data_dir).incident_union)


def incident_address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_address_keys(AreaTables(spark, data_dir).incident_union)


def incident_address_keys_avenue_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_address_keys(AreaTables(spark, data_dir).incident_union, avenue_fix=True)


def intersection_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.intersection_incidents(AreaTables(spark, data_dir).incident_union)


def incident_fire_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_fire_flag(AreaTables(spark, data_dir).incident_union)


def incident_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_duplicate_rows(AreaTables(spark, data_dir).incident_union)


def incidents_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return AreaTables(spark, data_dir).incidents_by_area


def unresolved_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return incidents.unresolved_incidents(t.incident_union, t.address_book, t.crosswalk)


def incident_resolution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return incidents.incident_resolution_rate(t.incident_union, t.address_book, t.crosswalk)


def fire_codes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.fire_codes_by_year(AreaTables(spark, data_dir).incidents_by_area)


def inspection_backlog_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspections.inspection_backlog_by_area(AreaTables(spark, data_dir).inspections_by_area)


def resolution_by_street_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = AreaTables(spark, data_dir)
    return incidents.resolution_by_street_type(t.incident_union, t.address_book, t.crosswalk)


def incident_address_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely spellings for the incident addresses that no assessment record has."""
    t = AreaTables(spark, data_dir)
    return suggestions.address_suggestions(incidents.timed_address_keys(t.incident_union), t.inputs.assessments,
                                           t.address_book)


def area_profile_with_census(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one table with everything that is known of each area at all times, and return it."""
    t = AreaTables(spark, data_dir)
    table = profile.area_profile_with_census(t.area_profile, t.census)
    path = f"{out_dir or new_run_dir(spark, 'area-profile')}/area_profile_with_census"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each residential property had open violations, and which."""
    t = AreaTables(spark, data_dir)
    return violation_history.violation_episodes(t.inputs.inspections, t.address_book)


def fires_with_inspection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What inspectors knew of each burnt property before the fire."""
    t = AreaTables(spark, data_dir)
    return violation_history.fires_with_inspection_history(t.incident_union, t.address_book, t.inputs.inspections)
