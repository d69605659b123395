"""Job that publishes the dashboard's data marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import restatements
from tallyworks.plans.productivity.publication import stage_marts
from tallyworks.sources.warehouse import Warehouse


def publish_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's data marts from the stored tables; return each member's slices.

    Publishing is incremental: only data affected by changes since the last run is rewritten.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    with warehouse.transaction() as tx:
        stage_marts(tx)
    return warehouse.read("member_slices").select(
        *restatements.KEY_COLUMNS, *restatements.COMPARED_COLUMNS
    )
