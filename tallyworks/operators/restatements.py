"""Detect changes that a new publication makes to previously published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import first_matching_label
from tallyworks.operators.cubes import SLICE_KEYS

KEY_COLUMNS = [*SLICE_KEYS, "team_member"]
COMPARED_COLUMNS = ["week_start", "tier", "weekly_total", "daily_total", "working_days"]


def find_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return member slices that were 'added', 'removed' or 'changed', with old and new values."""
    old = before.select(*KEY_COLUMNS, F.struct(*COMPARED_COLUMNS).alias("old"))
    new = after.select(*KEY_COLUMNS, F.struct(*COMPARED_COLUMNS).alias("new"))
    change_type = first_matching_label(
        added=F.isnull("old"), removed=F.isnull("new"), otherwise="changed"
    )
    value_exprs = [
        expr
        for name in COMPARED_COLUMNS
        for expr in (f"old.{name} AS old_{name}", f"new.{name}")
    ]
    return (
        old.join(new, KEY_COLUMNS, "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_type", change_type)
        .selectExpr(*KEY_COLUMNS, "change_type", *value_exprs)
    )
