"""Apply individual updates to a published warehouse, republishing incrementally after each."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.operators.restatements import find_restatements
from tallyworks.plans import defaults
from tallyworks.plans.corrections import logs
from tallyworks.plans.corrections.steps import apply_log, purge_legacy, read_log
from tallyworks.plans.imports.steps import reload_dates
from tallyworks.plans.productivity.publication import SOURCES_REPORT, stage_marts
from tallyworks.plans.refresh.run_log import RunLog
from tallyworks.session import background
from tallyworks.sources.warehouse import Warehouse

RESTATEMENTS_TABLE = "restated_figures"


def republish_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    updates: Sequence[str] = ("import", "credit", "calendar"),
    extraction_dates: Sequence[date] = defaults.RELOADED_DATES,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Apply and publish each update in order, and return all restated metrics.

    'import' reloads the ``extraction_dates``, 'credit' applies the credit files, and 'calendar'
    purges legacy absences and applies the calendar files. An unpublished warehouse is published
    first. Restatements are numbered by update and appended to ``restated_figures``; the
    'publication' report records what the last update rewrote, kept and removed. If an update fails,
    the previous publication stays intact, and the next one includes any changes already committed.
    """

    def apply_validated_log(warehouse: Warehouse, log: logs.ChangeLog) -> None:
        apply_log(warehouse, log, checked=validation_futures[log].result())

    steps = {
        "import": [partial(reload_dates, dates=extraction_dates, policy=policy)],
        "credit": [partial(apply_validated_log, log=logs.CREDIT)],
        "calendar": [purge_legacy, partial(apply_validated_log, log=logs.CALENDAR)],
    }
    if not updates or not steps.keys() >= set(updates):
        raise ValueError(f"updates are one or more of {', '.join(steps)}")
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    last_update_no = warehouse.report(RESTATEMENTS_TABLE).get("update_no", 0)
    with RunLog(warehouse, "republish_changes") as run, background(spark, 2) as submit:
        # Validate files concurrently with earlier steps, as no update changes the reference data.
        validation_futures = {
            log: submit(read_log, warehouse, log)
            for log in logs.BOTH
            if log.kind in updates
        }
        if not warehouse.report(SOURCES_REPORT):
            run.require("first publication", _publish_marts)
        for update_no, update in enumerate(updates, last_update_no + 1):
            for step in steps[update]:
                run.require(f"{update} update", step)
            run.require(f"publish {update} update", _publish_marts, update_no)
    return warehouse.read(RESTATEMENTS_TABLE).filter(
        F.col("update_no") > last_update_no
    )


def _publish_marts(warehouse: Warehouse, update_no: int | None = None) -> None:
    with warehouse.transaction() as tx:
        affected_dates = stage_marts(tx)
        if update_no:
            restatements = find_restatements(
                *(
                    source.read("member_slices", affected_dates)
                    for source in (warehouse, tx)
                )
            )
            tx.append(
                RESTATEMENTS_TABLE,
                restatements.select(F.lit(update_no).alias("update_no"), "*"),
            )
            tx.report(RESTATEMENTS_TABLE, {"update_no": update_no})
