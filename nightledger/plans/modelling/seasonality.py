"""Jobs that compare properties by their seasonal occupancy patterns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.folders import resolve_output_dir
from nightledger.models.seasonality import (
    cluster_profiles,
    build_monthly_profiles,
    fit_slot_and_property_effects,
)
from nightledger.operators.history import slice_days
from nightledger.settings import FORECAST_START
from nightledger.sources.tables import read_input, store


def property_slot_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    before: date = FORECAST_START,
    n_sweeps: int = 10,
) -> DataFrame:
    """Seasonally adjust each property's occupancy for the time of year its history covers. Writes ``slot_levels``."""
    history = slice_days(read_input(spark, data_dir, "property_days"), before=before)
    property_effects, slot_levels = fit_slot_and_property_effects(history, n_sweeps)
    store(
        slot_levels,
        f"{resolve_output_dir(spark, out_dir, 'property_slot_effects')}/slot_levels",
    )
    return property_effects


def seasonal_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    before: date = FORECAST_START,
    n_clusters: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster properties by monthly occupancy profile so that each cluster can share a rate policy.

    Writes the cluster centroids to ``mean_profiles``.
    """
    history = slice_days(read_input(spark, data_dir, "property_days"), before=before)
    assignments, centroids = cluster_profiles(
        build_monthly_profiles(history), n_clusters, seed
    )
    store(
        centroids,
        f"{resolve_output_dir(spark, out_dir, 'seasonal_profile_clusters')}/mean_profiles",
    )
    return assignments
