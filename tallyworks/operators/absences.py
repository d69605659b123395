"""Maintain the absence table (active rows and tombstones) and derive working days from it.

A row with ``deleted_at`` set is a tombstone for its member and date. Rows written from a change
file store that change's rank, so applying files is idempotent and order-independent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import (
    CALENDAR_ORIGIN,
    HALF_DAY,
    SHEET_ORIGIN,
    WORKING_DAYS_PER_WEEK,
)
from tallyworks.functions.dates import to_naive_utc, timestamp_literal
from tallyworks.functions.numbers import integer_divide
from tallyworks.operators import change_files as changes
from tallyworks.operators.frames import keep_last, number_rows, union_all
from tallyworks.operators.lookups import join_large
from tallyworks.session import materialize

DAY_KEYS = ["team_member", "absence_date"]
WEEK_KEYS = ["week_start", "team_member"]
ENTRIES_PER_SEED_FILE = 1_000


def is_active() -> Column:
    """Return whether a row is an active absence rather than a tombstone."""
    return F.isnull("deleted_at")


def is_legacy() -> Column:
    """Return whether a row is an active absence that did not originate from the calendar."""
    return is_active() & ~F.col("origin").eqNullSafe(CALENDAR_ORIGIN)


def _row_id() -> Column:
    return F.xxhash64(*DAY_KEYS, "week_start").alias("absence_id")


def apply_changes(absences: DataFrame, events: DataFrame) -> DataFrame:
    """Merge calendar events into the absence table. The latest event per member and date wins.

    An add replaces the row for the same week. A delete or an existing tombstone removes that member
    and date's rows across all weeks, even if a later add supersedes it. Existing rows are
    deduplicated by week, member and date, keeping the highest id.
    """
    is_add = F.col("op") == changes.ADD
    change_rows = events.withColumn(
        "week_start", F.when(is_add, F.col("week_start"))
    ).select(
        _row_id(),
        *changes.ABSENCE_VALUES,
        F.when(is_add, CALENDAR_ORIGIN).alias("origin"),
        F.when(~is_add, F.col("created_at")).alias("deleted_at"),
        F.col("created_by").alias("changed_by"),
        changes.change_rank().alias("change_rank"),
    )
    is_baseline = is_active() & F.isnull("change_rank")
    all_changes = union_all([absences.filter(~is_baseline), change_rows])
    latest_changes = materialize(
        all_changes.groupBy(*DAY_KEYS).agg(
            F.expr(
                "max_by(struct(*), struct(change_rank, deleted_at, absence_id)) AS latest"
            ),
            F.bool_or(~is_active()).alias("was_deleted"),
        )
    )
    changed_keys = latest_changes.select(
        *DAY_KEYS, "was_deleted", F.col("latest.week_start").alias("added_week")
    )
    baseline_rows = keep_last(
        absences.filter(is_baseline), ["week_start", *DAY_KEYS], "absence_id"
    )
    retained_rows = (
        join_large(baseline_rows, changed_keys, DAY_KEYS, "left")
        .filter("(was_deleted OR week_start = added_week) IS NOT TRUE")
        .selectExpr(*absences.columns)
    )
    return union_all([retained_rows, latest_changes.select("latest.*")])


def upsert_sheet_rows(absences: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Upsert sheet rows into the absence table, keeping the last per week, member and date."""
    key_cols = ["week_start", *DAY_KEYS]
    latest_rows = keep_last(valid_rows, key_cols, "row_no").select(
        _row_id(), *key_cols, "absence_type", F.lit(SHEET_ORIGIN).alias("origin")
    )
    retained_rows = join_large(
        absences.filter(is_active()),
        latest_rows.select(*key_cols),
        key_cols,
        "left_anti",
    )
    return union_all([absences.filter(~is_active()), retained_rows, latest_rows])


def state(absences: DataFrame) -> DataFrame:
    """Return all rows with an ``is_deleted`` flag. Tombstones retain only member and date."""
    week_start, absence_type, origin = (
        F.when(is_active(), F.col(c)).alias(c)
        for c in ("week_start", "absence_type", "origin")
    )
    return absences.select(
        *DAY_KEYS, week_start, (~is_active()).alias("is_deleted"), absence_type, origin
    )


def flag_applied(events: DataFrame, absences: DataFrame) -> DataFrame:
    """Add ``is_applied``: whether the table reflects each event, checked independently."""
    calendar_type = F.when(is_active() & ~is_legacy(), F.col("absence_type"))
    daily_state = absences.groupBy(*DAY_KEYS).agg(
        F.bool_and(~is_active()).alias("is_deleted"),
        F.collect_set(calendar_type).alias("calendar_types"),
    )
    is_stored = F.array_contains("calendar_types", F.col("absence_type"))
    is_applied = F.when(F.col("op") == changes.ADD, is_stored).otherwise(
        F.col("is_deleted")
    )
    joined_df = join_large(events, daily_state, DAY_KEYS, "left")
    return joined_df.withColumn("is_applied", is_applied.eqNullSafe(True))


def weekly_availability(absences: DataFrame) -> DataFrame:
    """Compute absent days and working days for each week and member with an active absence."""
    duration_days = F.when(F.col("absence_type") == HALF_DAY, 0.5).otherwise(1.0)
    return (
        absences.filter(is_active())
        .groupBy(*WEEK_KEYS)
        .agg(
            F.count("*").alias("absence_count"),
            F.sum(duration_days).alias("absent_days"),
        )
        .withColumn(
            "working_days",
            F.greatest(WORKING_DAYS_PER_WEEK - F.col("absent_days"), F.lit(1.0)),
        )
    )


def with_working_days(df: DataFrame, absences: DataFrame) -> DataFrame:
    """Add ``absent_days`` and ``working_days`` to ``df``, joining on week and member."""
    return df.join(
        weekly_availability(absences).drop("absence_count"), WEEK_KEYS, "left"
    ).fillna({"absent_days": 0.0, "working_days": float(WORKING_DAYS_PER_WEEK)})


def build_calendar(absences: DataFrame) -> DataFrame:
    """List active absences per member and week, in date order, as 'date|type|origin;…'."""
    entry = F.concat_ws("|", "absence_date", "absence_type", "origin")
    # Count duplicate entries first, so collect_list holds each distinct entry only once.
    repeated_entry = F.concat(
        F.repeat(F.concat("entry", F.lit(";")), F.col("copies") - 1), "entry"
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("entry", repeated_entry.alias("text")))
    )
    return (
        absences.filter(is_active())
        .fillna("", ["absence_type", "origin"])
        .groupBy(*WEEK_KEYS, "absence_date", entry.alias("entry"))
        .agg(F.count("*").alias("copies"))
        .groupBy(*WEEK_KEYS)
        .agg(
            F.sum("copies").alias("absence_count"),
            F.min("absence_date").alias("first_date"),
            F.max("absence_date").alias("last_date"),
            F.array_join(sorted_entries["text"], ";").alias("entries"),
        )
    )


def build_seed_events(valid_rows: DataFrame) -> DataFrame:
    """Convert valid sheet rows to add events, numbered in sheet order."""
    value_cols = [*DAY_KEYS, "absence_type"]
    numbered_rows = number_rows(
        valid_rows.select("row_no", *value_cols), ["row_no"], "entry_no"
    )
    return numbered_rows.select("row_no", "entry_no", *value_cols)


def build_seed_files(
    events: DataFrame,
    created_at: datetime,
    created_by: str,
    tag: str,
    entries_per_file: int = ENTRIES_PER_SEED_FILE,
) -> DataFrame:
    """Serialize events into calendar change files whose names sort in event order."""
    created_at = to_naive_utc(created_at)
    stem = f"{changes.NAME_PREFIX[changes.CALENDAR]}pending_{created_at:%Y-%m-%d-%H-%M-%S}_{tag}"
    entry = F.expr(
        "struct(team_member AS member, string(absence_date) date, absence_type type)"
    )
    added_entries = F.sort_array(
        F.collect_list(F.struct("entry_no", entry.alias("entry")))
    )["entry"]
    body = F.struct(
        F.lit(1).alias("version"),
        F.lit(changes.APP).alias("app"),
        F.lit(f"{created_at:%Y-%m-%dT%H:%M:%S}Z").alias("created_at"),
        F.lit(created_by).alias("created_by"),
        F.col("added"),
        F.array().cast("array<string>").alias("deleted"),
    )
    file_name = F.concat(F.lit(stem), F.format_string("-%012d.json", "part"))
    return (
        events.groupBy(
            integer_divide(F.col("entry_no") - 1, entries_per_file).alias("part")
        )
        .agg(added_entries.alias("added"))
        .select(
            F.xxhash64(file_name).alias("file_id"),
            F.lit("pending").alias("folder"),
            file_name.alias("file_name"),
            timestamp_literal(created_at).alias("landed_at"),
            F.to_json(body).alias("body_text"),
        )
    )
