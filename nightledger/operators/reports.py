"""Report tables for the charts that compare forecasts with the historical baseline.

``scores`` is one model's forecast with one row per ``property_code`` and ``day``, as returned by
:func:`get_model_scores`. History is limited to the days before the first scored day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from nightledger import settings
from nightledger.functions.scores import pearson
from nightledger.operators.baselines import (
    join_baseline_by_slot,
    mask_after_n_days,
    summarize_properties,
    property_slot_mean,
    pooled_slot_means,
    slot_means,
)
from nightledger.operators.history import get_date_spans, slice_days
from nightledger.operators.rows import running_totals, union_all
from nightledger.scaling import materialize, disable_broadcast
from nightledger.settings import PeakSeason

CHARTS = ("year", "peak")

_PROPERTY_COL = "property_code"


def get_model_scores(forecasts: DataFrame, model: str) -> DataFrame:
    """Return one model's ``prob`` per property and day, with duplicate rows removed."""
    return (
        forecasts.filter(col("model") == model)
        .select(_PROPERTY_COL, "day", "prob")
        .distinct()
    )


def horizon_start(scores: DataFrame) -> Column:
    """Return the earliest scored day as a scalar subquery that Spark pushes down to file scans."""
    return scores.agg(F.min("day")).scalar()


def portfolio_forecast(scores: DataFrame) -> DataFrame:
    """Compute the number of scored properties and their mean ``prob`` per day."""
    return scores.groupBy("day").agg(
        count("*").alias("n_properties"), avg("prob").alias("prob")
    )


def with_baseline(
    series: DataFrame,
    history: DataFrame,
    start: date | Column,
    peak: PeakSeason | None = None,
) -> DataFrame:
    """Add the chart's baseline, ``occupied``, to a daily series.

    Uses per-property baselines if the series has ``property_code``, and the pooled baseline otherwise. With ``peak``,
    the series is filtered to the peak months and the baseline is the scaled occupancy of the base year.
    """
    group_cols = [_PROPERTY_COL] if _PROPERTY_COL in series.columns else []
    past_days = slice_days(history, before=start, year=peak.base_year if peak else None)
    baseline = slot_means(past_days, *group_cols).drop("n_days")
    if peak:
        series = slice_days(series, months=peak.months)
        baseline = baseline.withColumn("occupied", col("occupied") / peak.divisor)
    n_baseline_days = (
        settings.PROPERTY_BASELINE_DAYS
        if group_cols
        else settings.PORTFOLIO_BASELINE_DAYS
    )
    return mask_after_n_days(
        join_baseline_by_slot(series, baseline, *group_cols),
        n_baseline_days,
        *group_cols,
    )


def _get_chart_params(
    peak: PeakSeason | None,
) -> tuple[tuple[int, int] | None, int | None, float]:
    """Return a chart's month range, base year and divisor."""
    return (peak.months, peak.base_year, peak.divisor) if peak else (None, None, 1.0)


def _join_property_summaries(
    scores: DataFrame, summaries: DataFrame, how: str, divisor: float = 1.0
) -> DataFrame:
    """Join each scored day to its property's summary and derive the per-property baseline from it."""
    series = scores.join(disable_broadcast(summaries), _PROPERTY_COL, how).withColumn(
        "occupied", property_slot_mean() / divisor
    )
    return mask_after_n_days(
        series.drop("slots"), settings.PROPERTY_BASELINE_DAYS, _PROPERTY_COL
    )


def property_report(
    history: DataFrame,
    scores: DataFrame,
    property_code: str | None = None,
    peak: PeakSeason | None = None,
) -> DataFrame:
    """Return the forecast, baseline and years of history for all properties, or only for ``property_code``."""
    past_days = slice_days(history, property_code, before=horizon_start(scores))
    months, base_year, divisor = _get_chart_params(peak)
    chart_scores = slice_days(scores, property_code, months=months)
    series = _join_property_summaries(
        chart_scores, summarize_properties(past_days, base_year), "left", divisor
    )
    return series.select(
        _PROPERTY_COL,
        "day",
        "occupied",
        "prob",
        coalesce("num_years", lit(-1)).alias("num_years"),
    )


def portfolio_report(
    history: DataFrame, scores: DataFrame, peak: PeakSeason | None = None
) -> DataFrame:
    """Return the mean forecast of all scored properties with the pooled baseline of all properties."""
    series = with_baseline(
        portfolio_forecast(scores), history, horizon_start(scores), peak
    )
    return series.select(
        "day", "occupied", "prob", lit(settings.PORTFOLIO_NUM_YEARS).alias("num_years")
    )


def _is_eligible(as_of: date, min_days: int) -> Column:
    return date_add("first_day", min_days) < as_of


def get_eligible_properties(
    history: DataFrame, as_of: date, min_days: int = settings.MENU_MIN_HISTORY_DAYS
) -> DataFrame:
    """Return the properties whose history starts more than ``min_days`` before ``as_of``."""
    return (
        get_date_spans(history)
        .filter(_is_eligible(as_of, min_days))
        .select(_PROPERTY_COL)
    )


def build_menu_options(eligible: DataFrame) -> DataFrame:
    """Build the dashboard menu: the portfolio at ``position`` 0, followed by the sorted property codes."""
    properties = running_totals(
        eligible, [], [_PROPERTY_COL], {"position": lit(1)}
    ).select("position", _PROPERTY_COL)
    portfolio = eligible.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("position"), lit(settings.PORTFOLIO_LABEL).alias(_PROPERTY_COL)
    )
    return portfolio.unionByName(properties)


def _union_menu_choices(
    portfolio: DataFrame, properties: DataFrame, *columns: str
) -> DataFrame:
    def label_rows(df: DataFrame, is_portfolio: bool, label: Column) -> DataFrame:
        return df.select(
            lit(is_portfolio).alias("is_portfolio"),
            label.alias("choice"),
            "day",
            *columns,
        )

    return label_rows(portfolio, True, lit(settings.PORTFOLIO_LABEL)).union(
        label_rows(properties, False, col(_PROPERTY_COL))
    )


def baseline_vs_forecast(
    history: DataFrame, scores: DataFrame, as_of: date
) -> DataFrame:
    """Return the days that have both a baseline and a forecast (``prob_1``) for every menu choice."""
    summaries = materialize(
        summarize_properties(slice_days(history, before=horizon_start(scores)))
    )
    properties = _join_property_summaries(
        scores,
        summaries.filter(_is_eligible(as_of, settings.MENU_MIN_HISTORY_DAYS)),
        "inner",
    )
    pooled = join_baseline_by_slot(
        portfolio_forecast(scores), pooled_slot_means(summaries)
    )
    portfolio = mask_after_n_days(pooled, settings.PORTFOLIO_BASELINE_DAYS)
    choices = _union_menu_choices(portfolio, properties, "occupied", "prob")
    return choices.dropna(subset="occupied").withColumnRenamed("prob", "prob_1")


def get_chart_season(chart: str, peak: PeakSeason) -> PeakSeason | None:
    """Return the season that a chart is filtered to, or None for the full year."""
    if chart not in CHARTS:
        raise ValueError(f"The period of a chart must be year or peak, not {chart!r}")
    return peak if chart == "peak" else None


def build_menu_charts(
    history: DataFrame,
    scores: DataFrame,
    as_of: date,
    peak: PeakSeason,
    choices: Sequence[str | None] = (),
    charts: Sequence[str] = CHARTS,
) -> DataFrame:
    """Build the data for the given ``charts`` and menu ``choices``.

    A choice is an eligible property code, or None for the portfolio; all choices are included by default. Each chart
    scans the history once, and reads only the selected properties unless the portfolio is included.
    """
    include_portfolio = not choices or None in choices
    is_selected = (
        col(_PROPERTY_COL).isin([code for code in choices if code is not None])
        if choices
        else lit(True)
    )
    past_days = slice_days(
        history if include_portfolio else history.filter(is_selected),
        before=horizon_start(scores),
    )
    value_cols = ("occupied", "prob", "num_years")

    def build_chart(chart: str) -> DataFrame:
        months, base_year, divisor = _get_chart_params(get_chart_season(chart, peak))
        chart_scores = slice_days(scores, months=months)
        summaries = materialize(summarize_properties(past_days, base_year))
        selected_summaries = summaries.filter(
            is_selected & _is_eligible(as_of, settings.MENU_MIN_HISTORY_DAYS)
        )
        pooled = pooled_slot_means(summaries).withColumn(
            "occupied", col("occupied") / divisor
        )
        portfolio = mask_after_n_days(
            join_baseline_by_slot(portfolio_forecast(chart_scores), pooled),
            settings.PORTFOLIO_BASELINE_DAYS,
        )
        portfolio = portfolio.withColumn(
            "num_years", lit(settings.PORTFOLIO_NUM_YEARS)
        ).filter(lit(include_portfolio))
        series = _union_menu_choices(
            portfolio,
            _join_property_summaries(
                chart_scores, selected_summaries, "inner", divisor
            ),
            *value_cols,
        )
        return series.select(
            "is_portfolio", "choice", lit(chart).alias("chart"), "day", *value_cols
        )

    return union_all(map(build_chart, charts))


def compare_models(
    history: DataFrame, forecasts: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot daily forecasts to one column per model and add the baseline, for each property and the portfolio."""
    start = horizon_start(forecasts)
    properties = forecasts.groupBy(_PROPERTY_COL, "day").agg(
        *(
            F.max(when(col("model") == model, col("prob"))).alias(model)
            for model in models
        )
    )
    portfolio = properties.groupBy("day").agg(
        *(avg(model).alias(model) for model in models)
    )
    return _union_menu_choices(
        with_baseline(portfolio, history, start),
        with_baseline(properties, history, start),
        "occupied",
        *models,
    )


def baseline_correlation(
    comparison: DataFrame, models: Sequence[str], *group_cols: str
) -> DataFrame:
    """Compute each model's Pearson correlation with the baseline per group, and count the days that have both."""
    model_stats = (
        struct(
            lit(model).alias("model"),
            count_if(isnotnull("occupied") & isnotnull(model)).alias("n_days"),
            pearson(col("occupied"), col(model)).alias("correlation"),
        )
        for model in models
    )
    return (
        comparison.groupBy(*group_cols)
        .agg(array(*model_stats).alias("models"))
        .select(*group_cols, inline("models"))
    )


def top_properties(scores: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` properties with the highest mean ``prob``.

    Means are compared at nine decimal places so that floating-point summation order cannot break a tie.
    """
    order_by = [F.round("avg_prob", 9).desc(), asc(_PROPERTY_COL)]
    means = scores.groupBy(_PROPERTY_COL).agg(
        count("*").alias("n_days"), avg("prob").alias("avg_prob")
    )
    top_k = means.orderBy(*order_by).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), *means.columns
    )
