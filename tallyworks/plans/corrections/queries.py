"""Read-only queries for validating and previewing corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import absences, change_files, reassignment
from tallyworks.operators.change_files import (
    ABSENCE_VALUES,
    EVENT_COLUMNS,
    OVERRIDE_VALUES,
)
from tallyworks.operators.frames import union_all
from tallyworks.sources.warehouse import Warehouse


def absence_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active absences by team member and week for the calendar page."""
    return absences.build_calendar(Warehouse(spark, data_dir).read("absences"))
