"""Test that fold assignment on arrays of days matches row-by-row assignment, using synthetic data."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, xxhash64
from nightledger.models.features import Features
from nightledger.models.learners import BoostedTrees
from nightledger.models.splits import random_split, stratified_folds

FEATURES = Features(("weekend",), ("season",))
STUMP = BoostedTrees(1, 1)


@pytest.fixture(scope="module")
def days(spark):
    """Return a DataFrame with some duplicate rows and some nulls in every column."""
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "concat('Home ', nullif(id % 7, 0)) AS property_code",
        "date_add(DATE '2016-01-01', int(nullif(id div 7, 5))) AS day",
        "if(id % 97 = 0, NULL, int(id % 5 < 2)) AS occupied",
        "double(nullif(id % 3, 2)) AS weekend",
        "if(id < 2000, 'Low', NULL) AS season",
    )
    return df.union(df.filter("day < DATE '2016-01-20'"))


def round_robin_fold_counts(days_df, n_folds):
    sort_keys = (
        expr("pmod(xxhash64(property_code), 65536)"),
        "property_code",
        xxhash64("property_code", "day"),
    )
    strata = (
        days_df.filter(col("occupied") == label).orderBy(*sort_keys).collect()
        for label in (0, 1)
    )
    return Counter(
        (*row, row_number % n_folds)
        for stratum in strata
        for row_number, row in enumerate(stratum, start=1)
    )


def find_sorts_by_day(plans):
    return [
        line
        for line in "\n".join(plans).splitlines()
        if "Sort [" in line and " day#" in line
    ]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_folds_match_round_robin_regardless_of_arrow_batch_size(
    spark, days, batch_rows
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        assignments = stratified_folds(days, 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(map(tuple, assignments)) == round_robin_fold_counts(days, 5)
