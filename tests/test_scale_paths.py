"""Tests that large-input code paths return the same rows as the default paths and that physical plans scale."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from nightledger import scaling
from nightledger.cli import find_jobs
from nightledger.operators import double_bookings, rows
from nightledger.operators.homes import get_managed_properties
from nightledger.plans.history.build import build_training_rows
from nightledger.sources.schemas import PROPERTY_TABLES
from nightledger.sources.tables import read_inputs
from nightledger.streaming.bookings import check_against_forecast
from tests.support import (
    assert_same_rows,
    count_scans,
    physical_plan,
    recorded_plans,
    rows_of,
)

JOBS = find_jobs()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling broadcast joins and AQE coalescing of small shuffle partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(scaling, "BROADCAST_ROW_LIMIT", -1)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_lookup_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    stays_df = spark.range(9000).withColumn(
        "home", when(col("id") < 6000, 0).otherwise(col("id"))
    )
    properties_df = spark.range(9000).toDF("home")
    joined_df = scaling.join_lookup(stays_df, properties_df, ["home"], "inner", ["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 9000 / 4


def test_forecast_check_spreads_skewed_property_across_partitions(spark, as_if_large):
    day_expr = "date_add(DATE '2018-06-01', int(id % 3))"
    scores_df = spark.range(3).selectExpr(
        "'Resort' AS property_code", f"{day_expr} AS day", "0.25D AS prob"
    )
    bookings_df = spark.range(8000).selectExpr(
        "id AS reservation_id",
        "0 AS exported_at",
        "'Resort' AS property_code",
        f"{day_expr} first_day",
        f"{day_expr} last_day",
    )
    checks_df = check_against_forecast(bookings_df, scores_df, unlikely_up_to=0.5)
    partition_sizes = [
        size
        for _, size in checks_df.groupBy(spark_partition_id())
        .agg(F.sum("n_unlikely_nights"))
        .collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 8000 / 4


def test_groups_overlapping_ranges_into_islands_and_flags_singletons(spark):
    ranges_df = spark.sql(
        "VALUES (1, 9), (2, 3), (9, 10), (11, 12), (20, 21), (21, 21)"
    ).toDF("first_day", "last_day")
    islands_df = double_bookings.assign_overlap_islands(
        ranges_df.withColumn("property_code", lit("Hut"))
    )
    expected = [
        (1, 1, False),
        (2, 1, False),
        (9, 1, False),
        (11, 2, True),
        (20, 3, False),
        (21, 3, False),
    ]
    assert rows_of(islands_df, "first_day", "island", "is_lone") == expected


@pytest.mark.parametrize(
    ("name", "column", "n_scans"),
    [
        ("load_yearly_exports", "content", 1),
        ("ingest_audit", "content", 1),
        ("build_nights", "content", 1),
        ("scrape_listings", "html", 1),
        ("rate_card_changes", "html", 1),
        ("extract_amenities", "html", 2),
    ],
)
def test_raw_input_is_scanned_once_per_kind(
    spark, sample, as_if_large, name, column, n_scans
):
    with recorded_plans(spark) as plans:
        plans.append(physical_plan(JOBS[name](spark, sample)))
    assert count_scans(plans, column) == n_scans


def test_range_partitioned_running_totals_match_window_function(spark, as_if_large):
    df = spark.range(5000).selectExpr(
        "id", "least(id % 7, 2) AS team", "id % 5 AS points"
    )
    window = Window.partitionBy("team")
    expected_df = df.withColumns(
        {
            "sum": F.sum("points").over(window.orderBy(desc("id"))),
            "sum_total": F.sum("points").over(window),
        }
    )
    assert_same_rows(
        rows.running_totals(df, ["team"], [desc("id")], {"sum": col("points")}),
        expected_df,
    )


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        rows.first_per_key(
            spark.range(100).withColumn("key", col("id") % 3), ["key"], ["id"]
        )
    )
    assert re.search(r"Exchange.*WindowGroupLimit .* Partial", plan, re.DOTALL)


def test_dense_daily_table_is_generated_after_last_shuffle(spark, sample, as_if_large):
    reservations_df, rates_df, *property_dfs = read_inputs(
        spark, sample, "reservations", "season_rates", *PROPERTY_TABLES
    )
    plan = physical_plan(
        build_training_rows(
            reservations_df, get_managed_properties(*property_dfs), rates_df
        )
    )
    assert re.search("Generate|Exchange|Join", plan)[0] == "Generate"


def test_slice_days_pushes_down_predicates_and_prunes_columns(spark, sample):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(JOBS["slice_days"](spark, sample, property_code="O'Neil"))
    assert "EqualTo(property_code,O'Neil)" in plan
    assert "GreaterThanOrEqual(day,2017-01-01)" in plan
    assert "manager_rating" not in plan


@pytest.mark.parametrize("name", ["expand_stays", "random_split", "slice_days"])
def test_row_wise_jobs_do_not_shuffle(spark, sample, name):
    assert "Exchange" not in physical_plan(JOBS[name](spark, sample))


@pytest.mark.parametrize(
    "name",
    ["rolling_occupancy", "vacancy_gaps", "history_gap_check", "slot_mean_by_property"],
)
def test_per_property_analyses_shuffle_once(spark, sample, name):
    assert physical_plan(JOBS[name](spark, sample)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "baseline_portfolio_year",
        "model_comparison",
        "export_header_drift",
        "amenity_occupancy",
        "ingest_audit",
    ],
)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, sample, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", physical_plan(JOBS[name](spark, sample))
    )
