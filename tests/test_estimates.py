"""Test sketch-based, sampled and iterative estimates against exact or brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit, zeroifnull

from nightledger.models.seasonality import cluster_profiles
from nightledger.plans.bookings.stays import approx_distinct_bookings
from nightledger.plans.evaluation.scores import approx_auc_by_month, calibrate_forecast
from nightledger.plans.history.analysis import approx_rate_quantiles
from nightledger.plans.modelling.seasonality import (
    property_slot_effects,
    seasonal_profile_clusters,
)
from nightledger.plans.reports.baselines import baseline_confidence_band
from nightledger.sql_statements import load_sql_statements
from tests import brute_force
from tests.support import (
    auc,
    read_input_pandas,
    rows_of,
    run_sql,
    sample_dir,
    to_pandas,
)


def query_history_days(data_dir):
    query = (
        f"FROM ({load_sql_statements()['slotted_history']}) WHERE day < '2018-02-01'"
    )
    return run_sql(data_dir, query).to_pandas(date_as_object=False)


def test_rate_quantiles_are_observed_values_within_rank_tolerance(spark, messy):
    paid_pdf = read_input_pandas(messy, "property_days").query(
        "occupied == 1 and daily_rental_rate > 0"
    )
    groups = paid_pdf.groupby(
        [paid_pdf.property_city.fillna("?"), paid_pdf.day.dt.month]
    ).daily_rental_rate
    estimates_pdf = to_pandas(approx_rate_quantiles(spark, messy)).fillna(
        {"property_city": "?"}
    )
    assert len(estimates_pdf) == groups.ngroups
    for row in estimates_pdf.itertuples():
        rates = groups.get_group((row.property_city, row.month)).to_numpy()
        assert row.n_nights == len(rates)
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in rates
            assert (rates < estimate).mean() <= quantile + 0.01
            assert (rates <= estimate).mean() >= quantile - 0.01


def test_distinct_counts_are_within_five_percent_at_every_grain(spark):
    data_dir = sample_dir("sf0.01")
    query = """
        SELECT year(arrival_date) AS y, month(arrival_date) AS m, count(*), count(DISTINCT reservation_id),
               count(DISTINCT property_code)
        FROM reservations WHERE arrival_date IS NOT NULL GROUP BY ROLLUP (y, m)"""
    exact_counts = {
        (y, m): counts
        for y, m, *counts in (
            row.values() for row in run_sql(data_dir, query).to_pylist()
        )
    }
    estimates = rows_of(approx_distinct_bookings(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for grain, year, month, n_rows, *distinct_counts in estimates:
        assert grain == ("month" if month else "year" if year else "total")
        assert n_rows == exact_counts[year, month][0]
        assert distinct_counts == pytest.approx(
            exact_counts[year, month][1:], rel=0.05, abs=2
        )


def test_monthly_auc_is_within_tolerance(spark, messy):
    scores_pdf = read_input_pandas(messy, "validation_scores")
    groups = scores_pdf.groupby(
        ["model", scores_pdf.day.dt.year, scores_pdf.day.dt.month]
    )
    estimates = rows_of(approx_auc_by_month(spark, messy))
    assert len(estimates) == groups.ngroups
    for *key, n_rows, n_occupied, estimate in estimates:
        group = groups.get_group(tuple(key))
        assert (n_rows, n_occupied) == (len(group), group.occupied.sum())
        has_both_classes = 0 < n_occupied < n_rows
        assert estimate == (
            pytest.approx(auc(group.occupied, group.prob), abs=0.005)
            if has_both_classes
            else None
        )


def test_calibration_matches_isotonic_regression(spark, messy, tmp_path):
    label_counts_pdf = (
        read_input_pandas(messy, "validation_scores")
        .groupby(["model", "prob"])
        .occupied.agg(["sum", "count"])
    )
    calibrated_pdf = to_pandas(calibrate_forecast(spark, messy, tmp_path))
    assert len(calibrated_pdf) == len(
        read_input_pandas(messy, "forecast_scores").drop_duplicates()
    )
    for model, group in calibrated_pdf.groupby("model"):
        if model == "never validated":
            assert group.calibrated_prob.isna().all()
            continue
        points_pdf = label_counts_pdf.loc[model]
        fitted_probs = brute_force.isotonic_fit(
            points_pdf["sum"].to_numpy(), points_pdf["count"].to_numpy()
        )
        step_indices = np.maximum(
            np.searchsorted(points_pdf.index, group.prob, side="right") - 1, 0
        )
        np.testing.assert_allclose(
            group.calibrated_prob, fitted_probs[step_indices], atol=1e-9
        )
    assert set(pd.read_parquet(tmp_path / "mapping").model) == set(
        label_counts_pdf.index.get_level_values("model")
    )


@pytest.mark.parametrize("n_distinct", [1, 3])
def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark, n_distinct):
    profile_col = array(*[zeroifnull(col("id") % n_distinct / 4)] * 12).alias("profile")
    profiles_df = spark.range(9).select(
        col("id").alias("property_code"), lit(365).alias("n_days"), profile_col
    )
    assignments_df, _ = cluster_profiles(profiles_df, n_clusters=4, seed=1)
    assert set(rows_of(assignments_df, "cluster", "distance")) == {
        (cluster, 0.0) for cluster in range(n_distinct)
    }
