"""Forecast each branch's daily sales two weeks ahead.

Four simple estimates are computed from a branch's history. Their blend weights are chosen for the
whole chain by backtesting each blend on earlier two-week periods and minimizing absolute error.
All sums are exact, so the same input gives the same forecasts on any cluster.
"""

from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.trends import aggregate_daily_sales
from tillroll.functions.measures import ratio
from tillroll.session import task_count
from tillroll.storage import checkpoint

HORIZON_DAYS = 14
RECENT_DAYS = 28
BACKTESTS = 4

ESTIMATES = ("weekday_mean", "weekday_median", "weekday_trend", "overall_mean")

# All weightings of the estimates, in quarters. Ties resolve to the first: the weekday mean alone.
BLEND_WEIGHTS = [
    blend
    for blend in product(range(4, -1, -1), repeat=len(ESTIMATES))
    if sum(blend) == 4
]


def forecast_latest_days(bills: DataFrame) -> DataFrame:
    """Return the last two weeks' actual ``sales`` with an out-of-sample ``forecast``."""
    daily_sales = checkpoint(aggregate_daily_sales(bills))
    start = _last_day(daily_sales) - timedelta(HORIZON_DAYS - 1)
    forecasts = _forecast(daily_sales.filter(F.col("bill_date") < start), start)
    return daily_sales.join(forecasts, ["branch", "bill_date"])


def forecast_coming_days(bills: DataFrame) -> DataFrame:
    """Return each branch's ``forecast`` for each of the 14 days after the latest bill date.

    Each forecast is weighted by how often the branch traded on that weekday in the last four weeks,
    so a regular closing day or a closed branch gets 0. Dates before a branch first traded are
    excluded, and a branch is assumed to be open on a weekday not yet observed.
    """
    daily_sales = checkpoint(aggregate_daily_sales(bills))
    start = _last_day(daily_sales) + timedelta(1)
    recent_date = F.when(
        F.col("bill_date") >= start - timedelta(RECENT_DAYS), F.col("bill_date")
    )
    trading_days = daily_sales.groupBy("branch").agg(
        F.min("bill_date").alias("opened"), F.collect_set(recent_date).alias("traded")
    )
    eligible_dates = F.filter(
        F.lit([start - timedelta(n + 1) for n in range(RECENT_DAYS)]),
        lambda day: (F.weekday(day) == F.weekday("bill_date"))
        & (day >= F.col("opened")),
    )
    open_probability = F.try_divide(
        F.size(F.array_intersect(eligible_dates, "traded")), F.size(eligible_dates)
    )
    weighted = (F.col("forecast") * F.coalesce(open_probability, F.lit(1))).alias(
        "forecast"
    )
    return (
        _forecast(daily_sales, start)
        .join(trading_days, "branch")
        .select("branch", "bill_date", weighted)
    )


def _last_day(daily_sales: DataFrame) -> date:
    return daily_sales.agg(F.max("bill_date")).first()[0] or date(2000, 1, 1)


def _forecast(history: DataFrame, start: date) -> DataFrame:
    origins = [start - timedelta(n * HORIZON_DAYS) for n in range(BACKTESTS + 1)]
    estimates = checkpoint(_compute_estimates(history, origins))
    error_exprs = (
        f"try_sum(floor(100 * abs({_blend_sql(blend)} - sales)))"
        for blend in BLEND_WEIGHTS
    )
    actual = history.withColumn("sales", F.col("sales").cast("double"))
    errors = (
        actual.join(estimates, ["branch", "bill_date"]).selectExpr(*error_exprs).first()
    )
    best_index = min(range(len(BLEND_WEIGHTS)), key=lambda i: errors[i] or 0)
    horizon_estimates = estimates.filter(F.col("origin") == start)
    return horizon_estimates.selectExpr(
        "branch", "bill_date", f"{_blend_sql(BLEND_WEIGHTS[best_index])} AS forecast"
    )


def _blend_sql(blend: tuple[int, ...]) -> str:
    return f"({' + '.join(f'{weight} * {name}' for weight, name in zip(blend, ESTIMATES))}) / 4"


def _compute_estimates(history: DataFrame, origins: list[date]) -> DataFrame:
    """Compute the ``ESTIMATES`` for the two weeks from each origin, using only earlier dates."""
    is_recent = f"datediff(origin, bill_date) <= {RECENT_DAYS}"
    weekday_stats_sql = (
        "map_from_entries(collect_list(struct(weekday, struct(mean, median))))"
    )
    profiles = (
        history.repartition(task_count(history), "branch")
        .withColumn("origin", F.explode(F.lit(origins)))
        .filter("bill_date < origin")
        .groupBy("branch", "origin", F.weekday("bill_date").alias("weekday"))
        .agg(
            F.sum("sales").alias("total"),
            F.count("*").alias("days"),
            F.expr(f"sum(IF({is_recent}, sales, NULL)) AS recent_total"),
            F.expr(f"count_if({is_recent}) AS recent_days"),
            F.expr("median(double(sales)) AS median"),
        )
        .withColumn("mean", ratio("total", "days"))
        .groupBy("branch", "origin")
        .agg(
            ratio("sum(total)", "sum(days)").alias("overall_mean"),
            ratio("sum(recent_total)", "sum(recent_days)").alias("recent_mean"),
            F.expr(weekday_stats_sql).alias("weekdays"),
        )
    )
    trend = (
        "least(greatest(coalesce(try_divide(recent_mean, overall_mean), 1), 0.5), 2)"
    )
    forecast_days = profiles.selectExpr(
        "*", f"explode(sequence(0, {HORIZON_DAYS - 1})) AS ahead"
    )
    return forecast_days.selectExpr(
        "branch",
        "origin",
        "date_add(origin, ahead) AS bill_date",
        "coalesce(weekdays[weekday(bill_date)].mean, overall_mean) AS weekday_mean",
        "coalesce(weekdays[weekday(bill_date)].median, overall_mean) AS weekday_median",
        f"weekday_mean * {trend} AS weekday_trend",
        "overall_mean",
    )
