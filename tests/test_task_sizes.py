"""Tests that task counts scale with input size and that daily rows are not shuffled unnecessarily."""

import pytest

from nightledger import scaling
from nightledger.cli import find_jobs
from nightledger.models import features
from nightledger.models.encoding import Examples
from nightledger.models.learners import BoostedTrees
from nightledger.operators.pages import parse_detail_blocks
from nightledger.operators.ranges import collapse_days_to_periods, date_spine
from nightledger.sources.csv_pieces import split_into_chunks
from nightledger.sources.keyed_table import KeyedTable
from tests.support import assert_same_rows, physical_plan, recorded_plans


def test_small_file_chunks_share_partitions(spark, tmp_path):
    (tmp_path / "stays.csv").write_text("a,b\n" + "1,2\n" * 1999)
    chunks_df = split_into_chunks(
        spark.read.load(str(tmp_path), "binaryFile"), piece_bytes=16
    )
    assert chunks_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert chunks_df.count() == 500


@pytest.fixture
def small_limits(monkeypatch):
    """Lower the scaling limits so the sample cannot be broadcast and needs more tasks than the session default."""
    monkeypatch.setattr(scaling, "BROADCAST_ROW_LIMIT", -1)
    monkeypatch.setattr(scaling, "DAYS_PER_TASK", 800)


def test_consecutive_days_with_equal_values_collapse_to_periods(spark):
    day_expr = "date_add(DATE '2018-01-01', int(id)) AS day"
    days_df = (
        spark.range(59)
        .filter("id <> 40")
        .selectExpr("'Hut' AS property_code", "int(id < 9) AS occupied", day_expr)
    )
    periods_df = collapse_days_to_periods(days_df.union(days_df))
    assert periods_df.count() == 4
    assert_same_rows(date_spine(periods_df), days_df)


def test_table_bucketed_by_property_upserts_individual_days(
    spark, tmp_path, small_limits
):
    days_df = spark.range(60).selectExpr(
        "nullif(id % 3, 0) AS home", "id div 3 AS day", "'old' AS state"
    )
    updates_df = days_df.filter("day < 5").replace("old", "new")
    table = KeyedTable(
        spark, str(tmp_path), ["home", "day"], bucket_rows=10, bucket_by=["home"]
    )
    table.commit(days_df, "first", n_rows=60)
    (snapshot_dir,) = tmp_path.glob("*-first")
    assert (
        spark.read.parquet(str(snapshot_dir))
        .select("home", "key_bucket")
        .distinct()
        .count()
        == 3
    )
    reopened_table = KeyedTable(spark, str(tmp_path), ["home", "day"], bucket_rows=10)
    reopened_table.commit(updates_df, "second")
    assert_same_rows(
        reopened_table.read(), days_df.filter("day >= 5").union(updates_df)
    )
    assert_same_rows(
        reopened_table.look_up(days_df.filter("day = 9")), days_df.filter("day = 9")
    )


def test_page_parser_arrow_batches_do_not_exceed_4_mib(spark, monkeypatch):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pages_df = spark.range(0, 120, 1, 1).selectExpr(
        "id", "concat(id, repeat('x', 100000)) AS html"
    )
    n_oversized = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(pages_df).mapInArrow

    def count_oversized(batch):
        n_oversized.add(batch.nbytes > 4 << 20)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_oversized, batches)), schema
        )

    monkeypatch.setattr(type(pages_df), "mapInArrow", spy_map_in_arrow)
    assert len(parse_detail_blocks(pages_df).collect()) == 120
    assert n_oversized.value == 0


def test_incremental_refresh_does_not_shuffle_between_explode_and_write(spark, sample):
    with recorded_plans(spark) as plans:
        find_jobs()["refresh_history_incrementally"](spark, sample)
    write_plans = [plan for plan in plans if "Generate" in plan]
    assert len(write_plans) == 2
    for plan in write_plans:
        downstream_plan = plan[: plan.index("Generate")]
        assert "key_bucket" in downstream_plan
        assert "Exchange" not in downstream_plan


def test_new_nights_are_aggregated_without_shuffling_by_day(spark, sample):
    with recorded_plans(spark) as plans:
        find_jobs()["stream_nights_on_books"](spark, sample)
    shuffles = [
        line
        for line in "\n".join(plans).splitlines()
        if "Exchange hashpartitioning(property_code" in line
    ]
    assert shuffles
    assert not any(" day#" in line for line in shuffles)


@pytest.mark.parametrize("results_per_task", [1, 1000])
def test_large_score_table_joins_to_days_without_sort(
    spark, small_limits, monkeypatch, results_per_task
):
    monkeypatch.setattr(features, "_RESULTS_PER_TASK", results_per_task)
    # The join keys (null, 1) and (1, null) hash to the same value.
    days_df = spark.range(120).selectExpr(
        "id", "double(nullif(id % 3, 0)) AS beds", "double(nullif(id % 4, 0)) AS baths"
    )
    prob_expr = "ifnull(beds, 0) / 10 + ifnull(baths, 0) / 100 AS prob"
    scored_df = features.join_null_safe(
        days_df,
        days_df.drop("id").distinct().selectExpr("*", prob_expr),
        ["beds", "baths"],
    )
    assert "Sort" not in physical_plan(scored_df)
    assert physical_plan(scored_df).count("Exchange") == 2
    assert_same_rows(scored_df, days_df.selectExpr("*", prob_expr))


def test_training_task_count_rounds_up_to_multiple_of_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert Examples.n_tasks(spark, cores * 500_000) == cores
    assert Examples.n_tasks(spark, cores * 500_000 + 1) == 2 * cores


def test_scoring_scans_history_for_known_properties_once(spark, sample):
    options = {
        "learner": BoostedTrees(1, 1),
        "features": features.Features(("weekend",), ()),
    }
    with recorded_plans(spark) as plans:
        scored_df = find_jobs()["fit_gbt"](spark, sample, **options)
    assert sum("min(day" in plan for plan in [*plans, physical_plan(scored_df)]) == 1
    assert "Exchange hashpartitioning" not in physical_plan(scored_df)
