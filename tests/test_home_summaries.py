"""Test that property summaries match plain group-by aggregations, even across widely separated years."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from nightledger.operators.baselines import attach_retail_slot, summarize_properties
from tests.support import physical_plan, rows_of

YEARS_BY_PROPERTY = {
    "young": [2017],
    "old": [2012, 2013, 2017],
    "mistyped": [1953, 2017, 2047, 2048, 2081, 9998],
}


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (code, date(year, 1, 20) + timedelta(day_offset), int(day_offset % 3 == 0))
        for code, years in YEARS_BY_PROPERTY.items()
        for year in years
        for day_offset in range(30)
    ]
    return spark.createDataFrame(rows, "property_code string, day date, occupied int")


def test_counts_years_and_aggregates_slots_across_centuries(history):
    summaries_df = summarize_properties(history)
    expected_year_counts = sorted(
        (code, date(years[0], 1, 20), len(years) - 1)
        for code, years in YEARS_BY_PROPERTY.items()
    )
    assert (
        rows_of(summaries_df, "property_code", "first_day", "num_years")
        == expected_year_counts
    )
    slots_df = summaries_df.select("property_code", explode("slots"))
    expected_df = (
        attach_retail_slot(history)
        .groupBy("property_code", "slot")
        .agg(count("*"), F.sum("occupied"))
    )
    assert rows_of(slots_df, "property_code", "key", "value.*") == rows_of(expected_df)


def test_plan_does_not_duplicate_rows_before_aggregation(history):
    plan = physical_plan(summarize_properties(history))
    assert "Generate" not in plan
    assert "Expand" not in plan
