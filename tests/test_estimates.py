"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from operator import itemgetter

import numpy as np
import pytest

from tallyworks import plans
from tallyworks.expected_sql import build_statement
from tallyworks.operators import summaries
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import (
    assert_matches_sql,
    connect_duckdb,
    lookup,
    rows,
    settings,
)
from tests.support.tables import read_table

REPARTITION_CONF = {
    "shuffle.partitions": "5",
    "adaptive.coalescePartitions.enabled": "false",
}


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, samples):
    durations = defaultdict(list)
    for action in read_table(samples / "sf0.1", "email_actions"):
        day = action["actioned_at"].date()
        seconds = (action["actioned_at"] - action["received_at"]) // timedelta(
            seconds=1
        )
        for week in (None, day - timedelta(days=day.weekday())):
            durations[week].append(max(seconds, 0))
    estimates = rows(plans.approx_resolution_percentiles(spark, str(samples / "sf0.1")))
    assert {week: count for week, count, *_ in estimates} == {
        w: len(v) for w, v in durations.items()
    }
    for week, count, *percentiles in estimates:
        sorted_durations = sorted(durations[week])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_durations[max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_is_exact_at_low_cardinality(spark, awkward):
    estimates_df = plans.approx_supplier_counts(spark, awkward)
    assert_matches_sql(
        estimates_df, connect_duckdb(awkward), build_statement("_exact_supplier_counts")
    )


def test_approx_distinct_is_accurate_at_high_cardinality_and_ignores_duplicates(spark):
    invoices_df = spark.range(300_000, numPartitions=1).selectExpr(
        "'North' AS country",
        "add_months(DATE '2025-01-01', int(id % 2)) AS entry_date",
        "string(id div 6) AS supplier_number",
        "'UK' AS source_system",
        "string(id) AS document_number",
    )
    estimates = rows(summaries.estimate_distinct(invoices_df).drop("row_count"))
    duplicated_df = invoices_df.union(invoices_df.sample(0.5, seed=1)).repartition(7)
    assert (
        rows(summaries.estimate_distinct(duplicated_df).drop("row_count")) == estimates
    )
    for _, month, supplier_count, document_count in estimates:
        assert supplier_count == pytest.approx(50_000, rel=0.03)
        assert document_count == pytest.approx(150_000 if month else 300_000, rel=0.03)


class TestForecast:
    def test_outperforms_previous_week_baseline(self, spark, samples, out):
        forecast_df = plans.forecast_member_volume(spark, str(samples / "sf0.1"), out)
        actual, baseline, forecast = np.array(
            rows(forecast_df, "actual", "baseline", "forecast")
        ).T
        errors = {
            "forecast_error": np.abs(forecast - actual).mean(),
            "baseline_error": np.abs(baseline - actual).mean(),
        }
        assert errors["forecast_error"] < 0.7 * errors["baseline_error"]
        assert Warehouse(spark, out).report("forecast") == pytest.approx(errors)

    def test_ignores_future_and_midweek_rows(self, spark, tables):
        def run_forecast(*extractions: tuple[date, str]) -> list[tuple]:
            data_dir = tables(
                invoices=[
                    {"extraction_date": d, "team_member": m} for d, m in extractions
                ]
            )
            return rows(
                plans.forecast_member_volume(spark, data_dir, weeks=1).drop(
                    "extraction_date"
                )
            )

        history = [(date(2025, 5, 23), "Bo"), (date(2025, 5, 30), "Ada")]
        ignored = [(date(2025, 6, 13), "Cy"), (date(2025, 6, 4), "Cy")]
        assert run_forecast(*history) == [
            ("Ada", 0, 1, 1.0),
            ("Bo", 0, 0, 0.46),
            ("Cy", 0, 0, 0.0),
        ]
        assert run_forecast(*history, *ignored)[:2] == run_forecast(*history)[:2]
        assert run_forecast(*ignored) == [
            ("Ada", 0, 0, 0.0),
            ("Bo", 0, 0, 0.0),
            ("Cy", 1, 0, 0.0),
        ]


class TestSlowEmails:
    def test_risk_scores_rank_held_out_emails_and_are_calibrated(
        self, spark, samples, tables, out
    ):
        data_dir = str(samples / "sf0.1")
        scored_df = plans.predict_slow_emails(spark, data_dir, out)
        assert_matches_sql(
            scored_df.drop("risk"),
            connect_duckdb(data_dir),
            build_statement("_slow_email_outcomes"),
        )
        is_slow, risk = np.array(rows(scored_df, "is_slow", "risk")).T
        pairwise_diffs = risk[is_slow == 1, None] - risk[is_slow == 0]
        auc = (np.sign(pairwise_diffs).mean() + 1) / 2
        assert auc > 0.85
        assert risk.mean() == pytest.approx(is_slow.mean(), abs=0.03)
        metrics = Warehouse(spark, out).report("slow_emails")
        assert metrics == pytest.approx({"area_under_curve": auc})

        actions = read_table(data_dir, "email_actions")
        actions_desc = sorted(
            actions, key=itemgetter("actioned_at", "action_key"), reverse=True
        )
        open_emails_dir = tables(
            open_emails=list({a["email_key"]: a for a in actions_desc}.values())
        )
        with Warehouse(spark, out).transaction() as tx:
            tx.replace(
                "open_emails", Warehouse(spark, open_emails_dir).read("open_emails")
            )
        saved_model_scores = lookup(
            plans.score_open_emails(spark, out), "email_key", "risk"
        )
        assert (
            lookup(scored_df, "email_key", "risk").items() <= saved_model_scores.items()
        )

    def test_risk_is_independent_of_outcomes_and_partitioning(
        self, spark, small_sample, tables
    ):
        actions = read_table(small_sample, "email_actions")
        train_keys = {
            a["email_key"] for a in actions if a["received_at"] < datetime(2025, 7, 1)
        }
        delayed_actions = [
            (
                a
                if a["email_key"] in train_keys
                else a | {"actioned_at": a["actioned_at"] + timedelta(9)}
            )
            for a in reversed(actions)
        ]
        expected = rows(
            plans.predict_slow_emails(spark, small_sample), "email_key", "risk"
        )
        with settings(spark, REPARTITION_CONF):
            rescored_df = plans.predict_slow_emails(
                spark, tables(email_actions=delayed_actions)
            )
        assert rows(rescored_df, "email_key", "risk") == expected

    def test_risk_defaults_to_half_without_training_data(self, spark, tables):
        data_dir = tables(email_actions=[{}], open_emails=[{}])
        assert rows(plans.predict_slow_emails(spark, data_dir)) == [
            ("email", False, 0.5)
        ]
        assert rows(
            plans.score_open_emails(spark, tables(open_emails=[{}])), "risk"
        ) == [(0.5,)]
