"""Jobs that forecast invoice volumes and predict which emails will be actioned late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import forecast, slow_emails
from tallyworks.plans import defaults
from tallyworks.session import materialize
from tallyworks.sources.warehouse import Warehouse

_MODEL_NAME = "slow_email_model"


def forecast_member_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: date = defaults.FORECAST_AFTER,
    weeks: int = 4,
) -> DataFrame:
    """Forecast each active member's invoice volume for the Fridays after ``train_until``.

    Reports the mean absolute error of the forecast and of a naive last-week baseline.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    volumes = materialize(forecast.compute_weekly_volumes(warehouse.read("invoices")))
    active_members = (
        warehouse.read("team_members").filter("NOT is_former").select("team_member")
    )
    with warehouse.transaction() as tx:
        tx.replace(
            "member_forecast",
            forecast.forecast_volumes(volumes, active_members, train_until, weeks),
        )
        tx.report(
            "forecast",
            forecast.compute_forecast_errors(tx.read("member_forecast"))
            .first()
            .asDict(),
        )
    return warehouse.read("member_forecast")


def predict_slow_emails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = defaults.SCORE_EMAILS_FROM,
) -> DataFrame:
    """Train the slow-email classifier and score emails received on or after ``score_from``.

    Only earlier emails are used for training. Saves ``slow_email_model`` for ``score_open_emails``
    and reports the ROC AUC on the holdout set.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    emails = materialize(slow_emails.get_first_actions(warehouse.read("email_actions")))
    is_held_out = F.col("received_at").cast("date") >= score_from
    model = slow_emails.train(emails.filter(~is_held_out))
    scored = slow_emails.score(emails.filter(is_held_out), model)
    with warehouse.transaction() as tx:
        tx.replace(_MODEL_NAME, model)
        tx.replace("slow_email_scores", scored.select("email_key", "is_slow", "risk"))
        metrics = slow_emails.area_under_curve(tx.read("slow_email_scores"))
        tx.report("slow_emails", metrics.first().asDict())
    return warehouse.read("slow_email_scores")


def score_open_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each open email's risk of delay, so owners can prioritise high-risk emails.

    Uses the saved model if there is one, otherwise trains on the full action log.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(_MODEL_NAME):
        model = warehouse.read(_MODEL_NAME)
    else:
        model = slow_emails.train(
            slow_emails.get_first_actions(warehouse.read("email_actions"))
        )
    scored = slow_emails.score(warehouse.read("open_emails"), model)
    return scored.select("email_key", "owner_name", "received_at", "risk")
