"""Forecast weekly invoice volume per member a few weeks ahead.

Per-member counts are noisy, but the office total is stable. The office volume is therefore forecast
first, as a linear trend with an uplift for month-end weeks, and then allocated to members by their
recent share of that volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import FRIDAY
from tallyworks.operators.frames import global_window, for_each_period
from tallyworks.session import materialize

# Exponential decay for member shares: the weight of a week relative to the following week.
WEEKLY_DECAY = 0.85
# Minimum number of non-month-end weeks for a trend; with fewer, the slope would mostly fit noise.
_WEEKS_FOR_TREND = 6


def compute_weekly_volumes(invoices: DataFrame) -> DataFrame:
    """Count invoices per member in each regular Friday extraction."""
    friday_invoices = invoices.filter(F.weekday("extraction_date") == FRIDAY)
    return friday_invoices.groupBy("team_member", "extraction_date").agg(
        F.count("*").alias("volume")
    )


def forecast_volumes(
    volumes: DataFrame, members: DataFrame, train_until: date, horizon_weeks: int
) -> DataFrame:
    """Forecast each member's upcoming Friday volumes, alongside the baseline and actual values."""
    history = volumes.filter(F.col("extraction_date") <= train_until)
    office_volumes = materialize(
        history.groupBy("extraction_date").agg(F.sum("volume").alias("volume"))
    )
    prediction = F.zeroifnull(F.col("share") * F.col("office_volume"))
    return (
        members.join(
            _compute_member_shares(history, office_volumes, train_until),
            "team_member",
            "left",
        )
        .transform(
            for_each_period,
            _office_forecast(office_volumes, train_until, horizon_weeks),
        )
        .join(volumes, ["team_member", "extraction_date"], "left")
        .select(
            "team_member",
            "extraction_date",
            F.zeroifnull("volume").alias("actual"),
            F.zeroifnull("baseline").alias("baseline"),
            F.round(prediction, 2).alias("forecast"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and the last-value baseline."""
    abs_errors = {
        name: F.abs(F.col(name) - F.col("actual")) for name in ("forecast", "baseline")
    }
    return forecasts.agg(
        *[F.avg(error).alias(f"{name}_error") for name, error in abs_errors.items()]
    )


def _weeks_after(reference_date: date) -> Column:
    return F.datediff("extraction_date", F.lit(reference_date)) / 7


def _includes_month_end() -> Column:
    """Check whether the seven days before an extraction include the last day of a month."""
    return F.dayofmonth("extraction_date") <= 7


def _office_forecast(
    office_volumes: DataFrame, train_until: date, horizon_weeks: int
) -> DataFrame:
    week = _weeks_after(train_until)
    volume = F.col("volume")

    def mean(value: Column, is_month_end: bool) -> Column:
        return F.coalesce(
            F.avg(F.when(_includes_month_end() == is_month_end, value)), F.avg(value)
        )

    regular_volume = F.when(~_includes_month_end(), volume)
    slope = F.when(
        F.count(regular_volume) >= _WEEKS_FOR_TREND, F.regr_slope(regular_volume, week)
    ).otherwise(0)
    level = mean(volume, False) - slope * mean(week, False)
    uplift = F.try_divide(mean(volume, True), level + slope * mean(week, True))
    first_friday = train_until + timedelta(
        days=(FRIDAY - train_until.weekday() - 1) % 7 + 1
    )
    fridays = F.lit([first_friday + timedelta(weeks=n) for n in range(horizon_weeks)])
    trend = F.greatest(F.col("level") + F.col("slope") * week, F.lit(0))
    seasonal_factor = F.when(
        _includes_month_end() & (F.col("uplift") > 0), F.col("uplift")
    ).otherwise(1)
    return (
        office_volumes.agg(
            level.alias("level"), slope.alias("slope"), uplift.alias("uplift")
        )
        .withColumn("extraction_date", F.explode(fridays))
        .select("extraction_date", (trend * seasonal_factor).alias("office_volume"))
    )


def _compute_member_shares(
    history: DataFrame, office_volumes: DataFrame, train_until: date
) -> DataFrame:
    """Compute each member's recency-weighted share of office volume since their first invoice."""
    weighted_volume = F.sum(
        F.col("volume") * F.pow(F.lit(WEEKLY_DECAY), -_weeks_after(train_until))
    )
    # A global window is safe here because there is only one row per Friday.
    latest_first = global_window().orderBy(F.desc("extraction_date"))
    office_weights = office_volumes.select(
        F.col("extraction_date").alias("first_seen"),
        weighted_volume.over(latest_first).alias("office_weight"),
        F.max("extraction_date").over(latest_first).alias("last_date"),
    )
    member_stats = history.groupBy("team_member").agg(
        weighted_volume.alias("weight"),
        F.min("extraction_date").alias("first_seen"),
        F.max("extraction_date").alias("last_seen"),
        F.max_by("volume", "extraction_date").alias("last_volume"),
    )
    return member_stats.join(F.broadcast(office_weights), "first_seen").select(
        "team_member",
        F.try_divide("weight", "office_weight").alias("share"),
        F.when(F.col("last_seen") == F.col("last_date"), F.col("last_volume")).alias(
            "baseline"
        ),
    )
