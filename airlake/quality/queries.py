"""Entry points that run the data quality audits on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from airlake.quality import (
    calls,
    exchange,
    raw_files,
    readings,
    reconciliation,
    registry,
    sketches,
    staging,
)
from airlake.sources.dataset import Dataset
from airlake.sources.folders import new_folder_path
from airlake.sources.tables import store
from airlake.warehouse.rules import DIM_TIME, FACT_AQI, TABLES


def registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry rows with an invalid or duplicate slug or name, or invalid coordinates."""
    return registry.problems(Dataset(spark, data_dir).registry())


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed provider calls by day, endpoint and cause, and how many recovered within the retry window."""
    return calls.summarize_failures(Dataset(spark, data_dir).calls())


def last_known_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest available reading and its age as of each failed call."""
    dataset = Dataset(spark, data_dir)
    return calls.get_latest_reading_at_failure(dataset.calls(), dataset.raw_readings())


def unknown_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw folders with no matching registry entry."""
    dataset = Dataset(spark, data_dir)
    return raw_files.find_unknown_folders(dataset.raw_files(), dataset.registry())


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of the raw zone with each file's validation status."""
    dataset = Dataset(spark, data_dir)
    return store(
        raw_files.manifest(dataset.raw_files(), dataset.registry()),
        new_folder_path(spark, "manifest"),
    )


def component_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the component names in provider payloads to detect new or renamed ones."""
    return raw_files.profile_components(Dataset(spark, data_dir).raw_files())


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between each city's payload coordinates and its registered coordinates."""
    dataset = Dataset(spark, data_dir)
    return raw_files.measure_coordinate_drift(dataset.raw_files(), dataset.registry())


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls, files and rows handled by each pipeline stage."""
    dataset = Dataset(spark, data_dir)
    return raw_files.count_rows_by_stage(dataset.raw_files(), dataset.registry())


def rows_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per city name at raw, per-second and hourly grain."""
    dataset = Dataset(spark, data_dir)
    return readings.count_rows_by_grain(dataset.raw_readings(), dataset.registry())


def reading_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range, negative, inconsistent and incomplete readings per city slug."""
    return readings.check_plausibility(Dataset(spark, data_dir).raw_readings())


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that the provider delivered more than once with different values."""
    return readings.find_revised_readings(Dataset(spark, data_dir).raw_readings())


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between observation and first fetch for each day's readings."""
    return readings.profile_arrival_lag(Dataset(spark, data_dir).raw_readings())


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of every pollutant in the raw archive."""
    return sketches.estimate_monthly_quantiles(Dataset(spark, data_dir).raw_readings())


def approx_volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the raw archive and use them to estimate monthly city, clean row and fact counts."""
    daily_sketches = sketches.build_daily_sketches(
        Dataset(spark, data_dir).raw_readings()
    )
    return sketches.estimate_volumes(
        store(daily_sketches, new_folder_path(spark, "sketches"))
    )


def approx_overpolled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city slugs that account for a large share of the raw archive."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).raw_readings())


def _read_staged_tables(dataset: Dataset) -> staging.StagedTables:
    return {rules: dataset.staged(rules) for rules in TABLES}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every staged column that the warehouse requires."""
    return staging.count_missing_values(_read_staged_tables(Dataset(spark, data_dir)))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged hour and month values that are out of range."""
    return staging.out_of_range(DIM_TIME, Dataset(spark, data_dir).staged(DIM_TIME))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the staging tables and report whether their rows conflict."""
    return staging.find_duplicate_keys(_read_staged_tables(Dataset(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts that reference a missing city or time dimension row."""
    dataset = Dataset(spark, data_dir)
    return staging.find_foreign_key_violations(dataset.staged(FACT_AQI), dataset.star())


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings and numbers that exceed the bounds of their column types."""
    return staging.find_type_bound_violations(
        _read_staged_tables(Dataset(spark, data_dir))
    )


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored fact count with the expected count of hours times cities."""
    return reconciliation.volume(Dataset(spark, data_dir).facts())


def clean_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clean rows that a load would reject, by city and validation rule."""
    return reconciliation.summarize_rejections(Dataset(spark, data_dir).clean())


def clean_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clean data with the warehouse to show what a load would insert or update, by city and day."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile_clean_with_facts(dataset.clean(), dataset.star())


def clean_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported CSV lines that are out of order, duplicate a timestamp or hour, or have an invalid AQI."""
    return exchange.find_contract_violations(Dataset(spark, data_dir).csv_lines())
