"""Estimate seasonally adjusted occupancy per property and cluster properties by monthly occupancy profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from nightledger.functions.retail import SLOTS_PER_YEAR
from nightledger.operators.baselines import attach_retail_slot
from nightledger.scaling import materialize
from nightledger.sources.tables import create_summary_df

_MONTHS = range(1, 13)
_MAX_RESTARTS = 20


def fit_slot_and_property_effects(
    history_df: DataFrame, n_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ``occupied`` as a level per retail slot plus a fixed effect per property, by alternating least squares.

    Each property is aggregated to one row holding its day count per slot, so its effect can be computed from the
    levels without a shuffle. Each iteration is then a single pass over the properties that returns 371 sums.

    Returns:
        ``n_days``, ``raw_occupancy`` and ``adjusted_occupancy`` per property, and the ``level`` of each ``slot``.
    """
    if n_iterations < 1:
        raise ValueError(f"At least one sweep is needed, not {n_iterations}")
    properties_df = materialize(
        attach_retail_slot(history_df)
        .groupBy("property_code", "slot")
        .agg(count("*").alias("n"), F.sum("occupied").alias("booked"))
        .groupBy("property_code")
        .agg(
            F.sum("n").alias("n_days"),
            (F.sum("booked") / F.sum("n")).alias("raw_occupancy"),
            collect_list(struct("slot", "n", "booked")).alias("slots"),
        )
    )
    effect = lit(0.0)
    for _ in range(n_iterations):
        by_slot = (
            properties_df.withColumn("effect", effect)
            .select("effect", inline("slots"))
            .groupBy("slot")
        )
        levels = dict(by_slot.agg(expr("sum(booked - n * effect) / sum(n)")).collect())
        level_literals = ", ".join(
            f"{levels.get(slot, 0.0)!r}D" for slot in range(SLOTS_PER_YEAR)
        )
        expected_booked_sql = f"aggregate(slots, 0D, (total, cell) -> total + cell.n * array({level_literals})[cell.slot])"
        effect = col("raw_occupancy") - expr(expected_booked_sql) / col("n_days")
    mean_level = sum(levels.values()) / max(len(levels), 1)
    level_rows = (
        {"slot": slot, "level": level} for slot, level in sorted(levels.items())
    )
    return (
        properties_df.withColumn("adjusted_occupancy", effect + mean_level).drop(
            "slots"
        ),
        create_summary_df(
            history_df.sparkSession, level_rows, "slot int, level double"
        ),
    )


def build_monthly_profiles(history_df: DataFrame) -> DataFrame:
    """Build each property's ``profile`` of mean occupancy per calendar month. Properties missing a month are dropped."""
    month_cols = [f"month_{month}" for month in _MONTHS]
    return (
        history_df.withColumn("month", F.month("day"))
        .groupBy("property_code")
        .agg(
            count("*").alias("n_days"),
            *(
                avg(when(col("month") == month, col("occupied"))).alias(
                    f"month_{month}"
                )
                for month in _MONTHS
            ),
        )
        .dropna(subset=month_cols)
        .select(
            "property_code",
            "n_days",
            array(*map(zeroifnull, month_cols)).alias("profile"),
        )
    )


def _assign_clusters(profiles_df: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Run k-means on the distinct profiles, restarting in the rare case that a cluster ends up empty."""
    points_df = materialize(
        profiles_df.groupBy("profile")
        .agg(count("*").alias("weight"))
        .sortWithinPartitions("profile")
    )
    k = min(n_clusters, points_df.count())
    if k < 2:
        return profiles_df.withColumn("cluster", lit(0))
    k_means = KMeans(
        k=k,
        featuresCol="profile",
        predictionCol="cluster",
        weightCol="weight",
        maxIter=300,
    )
    for attempt in range(_MAX_RESTARTS):
        model = (
            k_means.setSeed(seed + attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(points_df)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(profiles_df)
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_RESTARTS} attempts"
    )


def cluster_profiles(
    profiles_df: DataFrame, n_clusters: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster properties by monthly occupancy profile.

    Returns:
        Each property's ``cluster`` and Euclidean ``distance`` to its centroid, and each cluster's ``mean_profile``.
    """
    clustered_df = _assign_clusters(materialize(profiles_df), n_clusters, seed)
    mean_profile = array(*(avg(col("profile")[month - 1]) for month in _MONTHS))
    centroids_df = materialize(
        clustered_df.groupBy("cluster").agg(
            count("*").alias("n_properties"), mean_profile.alias("mean_profile")
        )
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    properties_df = clustered_df.join(broadcast(centroids_df), "cluster")
    return (
        properties_df.select(
            "property_code", "n_days", "cluster", distance.alias("distance")
        ),
        centroids_df,
    )
