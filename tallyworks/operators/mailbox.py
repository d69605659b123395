"""Service metrics for the shared mailbox: backlog, weekly flow, resolution time and staffing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.domain import AGED_AFTER_DAYS, UNASSIGNED_OWNER
from tallyworks.functions import dates
from tallyworks.functions.keys import supplier_key
from tallyworks.functions.numbers import ratio_or_zero, sum_or_zero, integer_divide
from tallyworks.functions.text import default_if_empty
from tallyworks.operators.frames import (
    global_window,
    keep_first,
    number_rows,
    top_rows,
    union_all,
)
from tallyworks.operators.paging import search

DRILL_DOWN_ROWS = 500
WEEKLY_HISTORY_ROWS = 120
OLDEST_FIRST = ["received_at", "email_key"]

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)
_EMAIL_DETAIL_COLUMNS = ["sender_email", "sender_name", "subject", "owner_name"]


class Week(NamedTuple):
    """A reporting period of whole UTC days, with inclusive start and end dates."""

    start: date
    end: date

    @classmethod
    def around(cls, day: date) -> Week:
        """Return Monday to Friday of the Monday-to-Sunday week containing ``day``."""
        monday = day - timedelta(days=day.weekday())
        return cls(monday, monday + timedelta(days=4))

    def holds(self, timestamp_column: str) -> Column:
        """Return a predicate that checks whether a timestamp column falls within the period."""
        return F.col(timestamp_column).cast("date").between(self.start, self.end)


def owner() -> Column:
    """Return the owner name used in summaries, defaulting to ``UNASSIGNED_OWNER``."""
    return default_if_empty("owner_name", UNASSIGNED_OWNER).alias("owner_name")


def action_week() -> Column:
    """Return the Monday on or before ``actioned_at``."""
    return dates.week_start_date(dates.MONDAY, F.col("actioned_at")).alias("week_start")


def _age_days(as_of: datetime) -> Column:
    age = dates.calendar_days_between(
        F.col("received_at"), dates.timestamp_literal(as_of)
    )
    return F.greatest(age, F.lit(0)).alias("age_days")


def _latest_first() -> Column:
    """Return a sort key that orders actions latest first, breaking ties by ``action_key``."""
    return F.struct(
        dates.timestamp_literal(datetime.min) - F.col("actioned_at"), "action_key"
    )


def _union_emails_and_actions(open_emails: DataFrame, actions: DataFrame) -> DataFrame:
    """Union open emails and actions. Open emails have a null ``actioned_at``."""
    return union_all([open_emails, actions]).withColumn("owner_name", owner())


def get_current_week(
    open_emails: DataFrame, actions: DataFrame, owner_weeks: DataFrame, as_of: datetime
) -> Week:
    """Return the latest summarized week, else the week of the last activity or of ``as_of``."""
    latest_week = owner_weeks.agg(F.max(F.struct("week_start", "week_end"))).first()[0]
    if latest_week:
        return Week(*latest_week)
    last_activity = F.max(F.greatest("received_at", "actioned_at")).cast("date")
    day = _union_emails_and_actions(open_emails, actions).agg(last_activity).first()[0]
    return Week.around(day or dates.to_naive_utc(as_of).date())


def _count_workload(df: DataFrame, week: Week, *keys: str) -> DataFrame:
    """Count open emails, and distinct emails received and actioned in the week, by ``keys``."""
    is_received = week.holds("received_at")
    is_actioned = week.holds("actioned_at")
    # Null the key of rows outside the week so partial aggregation merges them before the shuffle.
    email_key = F.when(is_received | is_actioned, F.col("email_key"))
    emails = df.groupBy(*keys, email_key).agg(
        F.count_if(F.isnull("actioned_at")).alias("open_count"),
        F.bool_or(is_received).alias("is_received"),
        F.bool_or(is_actioned).alias("is_actioned"),
    )
    return emails.groupBy(*keys).agg(
        sum_or_zero("open_count").alias("open_count"),
        F.count_if("is_received").alias("received"),
        F.count_if("is_actioned").alias("actioned"),
    )


def compute_weekly_flow(
    open_emails: DataFrame, actions: DataFrame, owner_weeks: DataFrame, week: Week
) -> DataFrame:
    """Return one row with received and actioned counts, their gap and the reported net change."""
    reported_change = owner_weeks.filter(F.col("week_start") == week.start).agg(
        F.sum("net_change")
    )
    gap = F.col("received") - F.col("actioned")
    return _count_workload(
        _union_emails_and_actions(open_emails, actions), week
    ).select(
        F.lit(week.start).alias("week_start"),
        F.lit(week.end).alias("week_end"),
        F.col("received").alias("weekly_received"),
        F.col("actioned").alias("weekly_actioned"),
        gap.alias("weekly_gap"),
        F.coalesce(reported_change.scalar(), gap).alias("weekly_net_change"),
    )


def compute_backlog_aging(open_emails: DataFrame, as_of: datetime) -> DataFrame:
    """Count open emails by owner and age in calendar days."""
    is_aged = (_age_days(as_of) >= AGED_AFTER_DAYS).alias("is_aged")
    groups = open_emails.groupBy(owner(), _age_days(as_of), is_aged)
    return groups.agg(F.count("*").alias("open_count"))


def compute_resolution_times(actions: DataFrame, week: Week) -> DataFrame:
    """Return each email's latest action within the week, with its resolution time in days."""
    resolution_days = dates.elapsed_days(F.col("received_at"), F.col("actioned_at"))
    week_actions = actions.filter(week.holds("actioned_at")).select(
        "email_key", "action_key", "owner_name", "received_at", "actioned_at"
    )
    latest = keep_first(week_actions, ["email_key"], _latest_first())
    return latest.select(
        "email_key", "action_key", owner(), resolution_days.alias("resolution_days")
    )


def _mean_resolution() -> Column:
    return ratio_or_zero(F.sum("resolution_days"), F.count("*")).alias(
        "avg_resolution_days"
    )


def _team_throughput(open_emails: DataFrame, actions: DataFrame, week: Week) -> Column:
    """Return the distinct emails actioned in the week per active owner, as a fraction.

    An owner is active if they have an open email or an action in the week.
    """
    active = _union_emails_and_actions(
        open_emails, actions.filter(week.holds("actioned_at"))
    )
    actioned = F.count_distinct(F.when(F.isnotnull("actioned_at"), F.col("email_key")))
    return active.agg(
        _throughput_fraction(actioned, F.count_distinct("owner_name"))
    ).scalar()


def _throughput_fraction(email_count: Column, denominator: Column) -> Column:
    """Represent throughput as a fraction to avoid rounding errors in staffing calculations."""
    return F.struct(
        email_count.alias("emails"), denominator.cast("bigint").alias("per")
    )


def _people_needed(gap: Column, rate: Column) -> Column:
    rounded_up = (
        integer_divide(gap.cast("decimal(19,0)") * rate["per"] - 1, rate["emails"]) + 1
    )
    return (
        F.when((gap > 0) & (rate["emails"] > 0), rounded_up)
        .otherwise(0)
        .alias("people_needed")
    )


def summarize_owners(
    open_emails: DataFrame, actions: DataFrame, week: Week
) -> DataFrame:
    """Summarize backlog, flow, throughput, resolution time and extra staff needed per owner.

    Throughput uses the given week. For owners with no actions that week, it falls back to their
    weekly average, then to the team average.
    """
    history = (
        actions.groupBy(owner(), action_week())
        .agg(F.count_distinct("email_key").alias("emails"))
        .groupBy("owner_name")
        .agg(_throughput_fraction(F.sum("emails"), F.count("*")).alias("usual_pace"))
    )
    resolution = (
        compute_resolution_times(actions, week)
        .groupBy("owner_name")
        .agg(_mean_resolution())
    )
    current_rate = F.when(
        F.col("actioned") > 0, _throughput_fraction(F.col("actioned"), F.lit(1))
    )
    team_rate = _team_throughput(open_emails, actions, week)
    gap = F.col("received") - F.col("actioned")
    rate = F.col("pace")
    owners = (
        _count_workload(
            _union_emails_and_actions(open_emails, actions), week, "owner_name"
        )
        .join(history, "owner_name", "left")
        .join(resolution, "owner_name", "left")
        .fillna({"avg_resolution_days": 0})
        .withColumn("pace", F.coalesce(current_rate, "usual_pace", team_rate))
        .select(
            "owner_name",
            "open_count",
            "received",
            "actioned",
            gap.alias("weekly_gap"),
            ratio_or_zero(rate["emails"], rate["per"]).alias("throughput"),
            "avg_resolution_days",
            _people_needed(gap, rate),
        )
    )
    return number_rows(
        owners, [F.desc("open_count"), F.desc("weekly_gap"), "owner_name"]
    )


def summarize_suppliers(
    open_emails: DataFrame, actions: DataFrame, week: Week
) -> DataFrame:
    """Count open, received and actioned emails by supplier and owner, most actioned first."""
    df = _union_emails_and_actions(open_emails, actions).withColumn(
        "supplier_key", supplier_key()
    )
    keys = ["supplier_key", "owner_name"]
    return _count_workload(df, week, *keys).orderBy(
        F.desc("actioned"), F.desc("open_count"), *keys
    )


def compute_headline_metrics(
    open_emails: DataFrame,
    actions: DataFrame,
    owner_weeks: DataFrame,
    week: Week,
    as_of: datetime,
) -> DataFrame:
    """Return the report's eleven headline metrics as a single row."""
    backlog = compute_backlog_aging(open_emails, as_of).agg(
        F.struct(
            sum_or_zero("open_count").alias("open_count"),
            sum_or_zero(F.when(F.col("is_aged"), F.col("open_count"))).alias(
                "aged_open_count"
            ),
        )
    )
    resolution = compute_resolution_times(actions, week).agg(_mean_resolution())
    rate = F.col("pace")
    return (
        compute_weekly_flow(open_emails, actions, owner_weeks, week)
        .withColumns(
            {
                "backlog": backlog.scalar(),
                "pace": _team_throughput(open_emails, actions, week),
            }
        )
        .select(
            "week_start",
            "week_end",
            "backlog.*",
            "weekly_received",
            "weekly_actioned",
            "weekly_gap",
            "weekly_net_change",
            ratio_or_zero(rate["emails"], rate["per"]).alias("avg_actioned_per_owner"),
            _people_needed(F.col("weekly_gap"), rate),
            resolution.scalar().alias("avg_resolution_days"),
        )
    )


def build_service_sheet(
    owners: DataFrame, headline: DataFrame, open_emails: DataFrame, as_of: datetime
) -> DataFrame:
    """Add aged email counts to the owner summary and append a headline row with a null owner."""
    aged = (
        compute_backlog_aging(open_emails, as_of)
        .filter("is_aged")
        .groupBy("owner_name")
    )
    week = headline.select(F.struct("week_start", "week_end")).scalar()
    by_owner = (
        owners.join(
            aged.agg(F.sum("open_count").alias("aged_open_count")), "owner_name", "left"
        )
        .fillna({"aged_open_count": 0})
        .withColumn("week", week)
        .select("*", "week.*")
    )
    overall = headline.withColumnsRenamed(
        {
            "weekly_received": "received",
            "weekly_actioned": "actioned",
            "avg_actioned_per_owner": "throughput",
        }
    )
    return union_all([by_owner, overall]).select(
        "owner_name",
        "week_start",
        "week_end",
        "open_count",
        "aged_open_count",
        "received",
        "actioned",
        "weekly_gap",
        "weekly_net_change",
        "throughput",
        "avg_resolution_days",
        "people_needed",
    )


def get_supplier_keys(open_emails: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the supplier key of every open email and action."""
    key = supplier_key().alias("supplier_key")
    sources = {"open": (open_emails, "email_key"), "action": (actions, "action_key")}
    return union_all(
        df.select(F.lit(kind).alias("kind"), F.col(row_key).alias("row_key"), key)
        for kind, (df, row_key) in sources.items()
    )


def get_oldest_open_emails(
    open_emails: DataFrame, as_of: datetime, limit: int = DRILL_DOWN_ROWS
) -> DataFrame:
    """Return the oldest open emails, up to ``limit``."""
    return select_open_email_details(
        top_rows(open_emails, OLDEST_FIRST, limit), as_of, "sort_no"
    )


def search_open_emails(open_emails: DataFrame, query: str) -> DataFrame:
    """Return open emails whose sender, subject, owner or folder contains ``query``."""
    return search(open_emails, [*_EMAIL_DETAIL_COLUMNS, "folder_path"], query)


def select_open_email_details(
    open_emails: DataFrame, as_of: datetime, *extra_columns: str
) -> DataFrame:
    """Select the drill-down columns for open emails, with ``extra_columns`` after the key."""
    return open_emails.select(
        "email_key",
        *extra_columns,
        "received_at",
        _age_days(as_of),
        *_EMAIL_DETAIL_COLUMNS,
        "folder_path",
        "sla_status",
        supplier_key().alias("supplier_key"),
    )


def get_recent_actions(actions: DataFrame, limit: int = DRILL_DOWN_ROWS) -> DataFrame:
    """Return the latest actions, with the days elapsed from email receipt to action."""
    days_to_action = dates.elapsed_days(F.col("received_at"), F.col("actioned_at"))
    return top_rows(actions, [F.desc("actioned_at"), "action_key"], limit).select(
        "action_key",
        "sort_no",
        "received_at",
        "actioned_at",
        days_to_action.alias("time_to_action_days"),
        *_EMAIL_DETAIL_COLUMNS,
        "action_type",
        "folder_path",
        supplier_key().alias("supplier_key"),
    )


def get_weekly_history(
    owner_weeks: DataFrame, limit: int = WEEKLY_HISTORY_ROWS
) -> DataFrame:
    """Return the most recent weekly owner summaries."""
    return _get_most_recent(owner_weeks, "week_start", "owner_name", limit)


def get_daily_history(
    folder_history: DataFrame, limit: int = DRILL_DOWN_ROWS
) -> DataFrame:
    """Return the most recent daily folder counts."""
    return _get_most_recent(folder_history, "snapshot_date", "folder_path", limit)


def _get_most_recent(
    df: DataFrame, date_column: str, key: str, limit: int
) -> DataFrame:
    value_columns = [
        c for c in df.columns if c not in (date_column, key, "source_updated_at")
    ]
    return top_rows(df, [F.desc(date_column), key], limit).select(
        date_column, key, "sort_no", *value_columns
    )


def compute_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and last update time, plus the latest update overall."""
    table_stats = union_all(
        table.agg(
            F.lit(name).alias("list_name"),
            F.count("*").alias("row_count"),
            F.max("source_updated_at").alias("list_updated_at"),
        )
        for name, table in tables.items()
    )
    latest_update = F.max("list_updated_at").over(global_window())
    return table_stats.withColumn("overall_updated_at", latest_update)


def compute_backlog_history(
    open_emails: DataFrame, actions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily arrivals, closures and end-of-day backlog per owner over a date range.

    Each email produces a few dated deltas rather than one row for every day it stays open. The
    deltas are summed by owner and day, and their running total gives the backlog.
    """
    if end_date < start_date:
        raise ValueError("the period ends before it starts")
    # An open email's row has a null actioned_at, so it sorts before any of its actions.
    by_email = _union_emails_and_actions(open_emails, actions).groupBy("email_key")
    emails = by_email.agg(
        F.min("received_at").cast("date").alias("arrival"),
        F.min_by(F.struct("owner_name", "actioned_at"), _latest_first()).alias("last"),
    )
    deltas = emails.selectExpr(
        "last.owner_name",
        "arrival",
        f"arrival + {AGED_AFTER_DAYS} AS ageing",
        "if(last.actioned_at IS NULL, NULL, greatest(date(last.actioned_at), arrival)) AS closing",
    ).selectExpr(
        "owner_name",
        """stack(4,
            arrival, 1, 0, 0,
            closing, 0, 1, 0,
            ageing, 0, 0, 1,
            if(closing IS NULL, NULL, greatest(closing, ageing)), 0, 0, -1
        ) AS (day, arrived, closed, aged)""",
    )
    day_before = start_date - timedelta(days=1)
    day_after = end_date + timedelta(days=1)
    clamped_day = F.greatest(F.least("day", F.lit(day_after)), F.lit(day_before))
    metrics = ["arrived", "closed", "aged"]
    daily_deltas = (
        deltas.groupBy("owner_name", clamped_day.alias("day"))
        .agg(
            F.struct(*[F.sum(metric).alias(metric) for metric in metrics]).alias("step")
        )
        .groupBy("owner_name")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "step"))).alias("steps"))
    )
    date_spine = daily_deltas.withColumn(
        "report_date", F.explode(F.sequence(F.lit(day_before), F.lit(end_date)))
    )
    delta = F.try_element_at("steps", "report_date")
    running_window = Window.partitionBy("owner_name").orderBy("report_date")
    return (
        date_spine.select(
            "owner_name",
            "report_date",
            *[F.zeroifnull(delta[c]).alias(c) for c in metrics],
        )
        .withColumns(
            {
                "backlog": F.sum(F.col("arrived") - F.col("closed")).over(
                    running_window
                ),
                "aged_backlog": F.sum("aged").over(running_window),
            }
        )
        .filter(F.col("report_date") >= start_date)
        .drop("aged")
    )


def estimate_wait_percentiles(actions: DataFrame) -> DataFrame:
    """Compute approximate time-to-action percentiles per week and overall (null ``week_start``)."""
    wait_seconds = dates.elapsed_seconds(F.col("received_at"), F.col("actioned_at"))
    estimates = F.percentile_approx(
        "wait", [p / 100 for p in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        actions.select(action_week(), wait_seconds.alias("wait"))
        .rollup("week_start")
        .agg(
            F.count("*").alias("action_count"),
            *[estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(_PERCENTILES)],
        )
    )
