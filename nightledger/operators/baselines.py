"""Historical baselines: property and portfolio occupancy on the same retail calendar day (slot) in prior years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    percentile,
    shiftright,
    size,
    stddev,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
)

from nightledger.functions.dates import explode_date_range
from nightledger.functions.draws import poisson_count, uniform_draw
from nightledger.functions.retail import (
    retail_slot,
    retail_week,
    retail_year,
    slot_parts,
)
from nightledger.operators.history import get_latest_attributes
from nightledger.scaling import join_lookup, disable_broadcast, repartition_if_needed


def retail_calendar(daily_df: DataFrame) -> DataFrame:
    """Return the retail year, month, week and weekday for every date from the earliest ``day`` to the latest."""
    return (
        daily_df.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .select(explode_date_range("first_day", "last_day").alias("day"))
        .withColumns(
            {"retail_year": retail_year("day"), **slot_parts(retail_slot("day"))}
        )
    )


def attach_retail_slot(daily_df: DataFrame) -> DataFrame:
    """Add a retail calendar ``slot`` column derived from ``day``."""
    return daily_df.withColumn("slot", retail_slot("day"))


def expand_slot_columns(df: DataFrame) -> DataFrame:
    """Replace ``slot`` with ``month_no``, ``week_no`` and ``day_no`` at the same column position."""
    slot_idx = df.columns.index("slot")
    part_cols = (part.alias(name) for name, part in slot_parts(col("slot")).items())
    return df.select(*df.columns[:slot_idx], *part_cols, *df.columns[slot_idx + 1 :])


def slot_means(history: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_days`` and mean ``occupied``, grouped by ``group_cols`` and ``slot``."""
    return (
        attach_retail_slot(history)
        .groupBy(*group_cols, "slot")
        .agg(count("*").alias("n_days"), avg("occupied").alias("occupied"))
    )


def slot_means_from_totals(daily_totals: DataFrame) -> DataFrame:
    """Compute portfolio-level :func:`slot_means` from daily ``n_days`` and ``n_occupied`` totals."""
    return (
        attach_retail_slot(daily_totals)
        .groupBy("slot")
        .agg(
            F.sum("n_days").alias("n_days"),
            (F.sum("n_occupied") / F.sum("n_days")).alias("occupied"),
        )
    )


def join_baseline_by_slot(
    daily_df: DataFrame, baseline: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join each day to the baseline for its slot. A portfolio baseline has at most 371 rows and is broadcast."""
    baseline = disable_broadcast(baseline) if join_keys else broadcast(baseline)
    return (
        attach_retail_slot(daily_df)
        .join(baseline, [*join_keys, "slot"], how)
        .drop("slot")
    )


def mask_after_n_days(daily_df: DataFrame, n: int, *group_cols: str) -> DataFrame:
    """Set ``occupied`` to null after its first ``n`` non-null days in each group. Expects one row per group and day."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_df.withColumn(
        "occupied", when(count("occupied").over(running_window) <= n, col("occupied"))
    )


def summarize_properties(history: DataFrame, base_year: int | None = None) -> DataFrame:
    """Aggregate each property's history into one summary row for the charts, in a single scan.

    ``num_years`` is the number of distinct calendar years minus one. ``slots`` maps each of at most 371 slots to its
    ``n_days`` and ``n_occupied``, which count only days in ``base_year`` if it is given.
    """
    occupied = when(
        lit(base_year is None) | (year("day") == base_year), col("occupied")
    )
    totals = struct(
        count(occupied).alias("n_days"), F.sum(occupied).alias("n_occupied")
    )
    # Years are stored as one bitmask per 64-year era. A property only spans multiple eras if a date is mistyped.
    daily_df = attach_retail_slot(history).withColumn("era", shiftright(year("day"), 6))
    slot_totals = daily_df.groupBy("property_code", "era", "slot").agg(
        totals.alias("totals"),
        F.min("day").alias("first_day"),
        expr("bit_or(shiftleft(1L, year(day))) AS years"),
    )
    properties = slot_totals.groupBy("property_code").agg(
        F.min("first_day").alias("first_day"),
        collect_set(struct("era", "years")).alias("masks"),
        collect_list(struct("slot", "totals")).alias("cells"),
    )
    eras = array_distinct("masks.era")
    num_years = aggregate(
        eras,
        lit(-1),
        lambda acc, era: acc + bit_count(_merge_year_masks(col("masks"), era)),
    )
    slots = map_from_entries(
        when(size(eras) == 1, col("cells")).otherwise(_sum_by_slot(col("cells")))
    )
    return properties.select(
        "property_code", "first_day", num_years.alias("num_years"), slots.alias("slots")
    )


def _merge_year_masks(masks: Column, era: Column) -> Column:
    era_masks = F.filter(masks, lambda mask: mask["era"] == era)
    return aggregate(
        era_masks, lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask["years"])
    )


def _sum_by_slot(entries: Column) -> Column:
    def sum_slot_totals(slot: Column) -> Column:
        totals = F.filter(entries, lambda entry: entry["slot"] == slot)["totals"]
        zero = lit(0).cast("long")
        sums = (
            aggregate(totals[name], zero, lambda acc, x: acc + x).alias(name)
            for name in ("n_days", "n_occupied")
        )
        return struct(slot.alias("slot"), struct(*sums).alias("totals"))

    return transform(array_distinct(entries["slot"]), sum_slot_totals)


def property_slot_mean() -> Column:
    """Return the property's mean occupancy for the slot of ``day``, or null if it has no history for that slot.

    Expects rows joined to the output of :func:`summarize_properties`.
    """
    totals = try_element_at("slots", retail_slot("day"))
    return try_divide(totals["n_occupied"], totals["n_days"])


def pooled_slot_means(summaries: DataFrame) -> DataFrame:
    """Compute the portfolio's mean ``occupied`` per ``slot`` from the output of :func:`summarize_properties`."""
    totals = summaries.select(explode("slots").alias("slot", "totals"))
    return totals.groupBy("slot").agg(
        expr("try_divide(sum(totals.n_occupied), sum(totals.n_days)) AS occupied")
    )


def with_fallback_baseline(daily_df: DataFrame, history: DataFrame) -> DataFrame:
    """Return the most specific baseline available for each property-day's slot: property, city, then portfolio."""

    def build_baseline(source: str, *group_cols: str) -> DataFrame:
        baseline = struct(lit(source).alias("source"), "n_days", "occupied")
        return slot_means(history, *group_cols).select(
            *group_cols, "slot", baseline.alias(source)
        )

    property_df = (
        attach_retail_slot(daily_df)
        .join(
            get_latest_attributes(history, ["property_city"]), "property_code", "left"
        )
        .join(
            disable_broadcast(build_baseline("property", "property_code")),
            ["property_code", "slot"],
            "left",
        )
    )
    city_df = join_lookup(
        property_df,
        build_baseline("city", "property_city"),
        ["property_city", "slot"],
        "left",
        ["property_code"],
    )
    return (
        city_df.join(broadcast(build_baseline("portfolio")), "slot", "left")
        .withColumn("chosen", coalesce("property", "city", "portfolio"))
        .select("property_code", "day", "chosen.*")
        .fillna({"source": "none", "n_days": 0})
    )


def compare_weeks_year_over_year(history: DataFrame) -> DataFrame:
    """Compare occupancy and revenue per city and retail week with the same properties and slots a year earlier."""
    slot_window = Window.partitionBy("slot", "property_code").orderBy("retail_year")
    prior_cols = {
        f"prior_{name}": lag(name).over(slot_window)
        for name in ("retail_year", "occupied", "rent")
    }
    return (
        attach_retail_slot(history)
        .withColumns(
            {"retail_year": retail_year("day"), "rent": col("daily_rental_rate")}
        )
        .withColumns(prior_cols)
        .filter(col("prior_retail_year") == col("retail_year") - 1)
        .groupBy(
            "property_city",
            "retail_year",
            slot_parts(col("slot"))["week_no"].alias("week_no"),
        )
        .agg(
            count("*").alias("n_days"),
            avg("occupied").alias("occupancy"),
            avg("prior_occupied").alias("prior_occupancy"),
            F.sum("rent").alias("revenue"),
            F.sum("prior_rent").alias("prior_revenue"),
        )
    )


def weekly_confidence_band(
    history: DataFrame, n_resamples: int, seed: int, confidence: float = 0.95
) -> DataFrame:
    """Compute pooled occupancy per retail week, with a bootstrap confidence interval clustered by property.

    Uses a Poisson bootstrap: each property gets a Poisson-distributed weight in each resample. This approximates
    sampling with replacement without a global property list, so all resamples are summed in one map-side pass over
    per-property totals.
    """
    weekly_totals = history.groupBy(
        "property_code", retail_week("day").alias("week_no")
    ).agg(count("*").alias("n_days"), F.sum("occupied").alias("n_occupied"))
    is_original = col("resample") == 0
    means = (
        repartition_if_needed(weekly_totals)
        .withColumn("resample", explode(lit(list(range(n_resamples + 1)))))
        .withColumn("draw", uniform_draw(seed, "resample", "property_code"))
        .withColumn(
            "copies", when(is_original, 1).otherwise(poisson_count(col("draw")))
        )
        .groupBy("week_no", "resample")
        .agg(
            count("*").alias("n_properties"),
            try_divide(
                expr("sum(copies * n_occupied)"), expr("sum(copies * n_days)")
            ).alias("mean"),
        )
    )
    bootstrap_mean = when(~is_original, col("mean"))
    return means.groupBy("week_no").agg(
        F.max("n_properties").alias("n_properties"),
        F.max(when(is_original, col("mean"))).alias("occupied"),
        stddev(bootstrap_mean).alias("std_error"),
        percentile(bootstrap_mean, (1 - confidence) / 2).alias("low"),
        percentile(bootstrap_mean, (1 + confidence) / 2).alias("high"),
    )
