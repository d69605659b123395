"""Predict the risk that an incoming email becomes aged before its first action.

The model is a table of log-odds weights, one per value of a few features known on arrival. Features
are fitted in stages, each on the residuals of earlier stages, so correlated features such as folder
and topic are not double-counted. Each stage is one aggregation over exact sums, so training takes
a fixed number of passes and its result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import AGED_AFTER_DAYS
from tallyworks.functions.dates import calendar_days_between
from tallyworks.operators.frames import global_window, keep_first, union_all
from tallyworks.operators.lookups import join_lookup
from tallyworks.session import materialize

FEATURE_STAGES = (("folder", "weekday"), ("topic", "owner", "domain"))
# Smoothing strength: at this many emails, a value's observed rate and its prior have equal weight.
PRIOR_EMAILS = {"folder": 10, "topic": 20, "weekday": 50, "owner": 60, "domain": 200}

_KNOWN_ON_ARRIVAL = [
    "received_at",
    "sender_email",
    "subject",
    "owner_name",
    "folder_path",
]
_FEATURES = [feature for stage in FEATURE_STAGES for feature in stage]
_INTERCEPT = "base"
_DECIMAL_TYPE = "decimal(12,8)"


def get_first_actions(actions: DataFrame) -> DataFrame:
    """Return each email's attributes as of its first action, with ``is_slow`` if that was late."""
    wait_days = calendar_days_between(F.col("received_at"), F.col("actioned_at"))
    sort_keys = ["actioned_at", "action_key"]
    first_actions = keep_first(
        actions.select("email_key", *sort_keys, *_KNOWN_ON_ARRIVAL),
        ["email_key"],
        F.struct(*sort_keys),
    )
    return first_actions.withColumn("is_slow", wait_days >= AGED_AFTER_DAYS).drop(
        *sort_keys
    )


def train(emails: DataFrame) -> DataFrame:
    """Fit the model: one ``weight`` per feature (``trait``) and ``value``, plus an intercept."""
    groups = materialize(
        _with_features(emails)
        .groupBy(*_FEATURES)
        .agg(F.count("*").alias("emails"), F.count_if("is_slow").alias("slow"))
    )
    base_rate = (F.zeroifnull(F.sum("slow")) + 1) / (F.zeroifnull(F.sum("emails")) + 2)
    model = groups.agg(
        F.lit(_INTERCEPT).alias("trait"),
        F.lit("").alias("value"),
        _log_odds(base_rate).cast(_DECIMAL_TYPE).alias("weight"),
    )
    fitted_features: list[str] = []
    for stage in FEATURE_STAGES:
        weights = _fit_weights(_with_risk(groups, model, fitted_features), stage)
        model = materialize(union_all([model, weights]))
        fitted_features += stage
    return model


def score(emails: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk``, a probability rounded to four decimals. Unseen feature values get zero weight."""
    scored = _with_risk(_with_features(emails), model, _FEATURES)
    return scored.select(*emails.columns, F.round("risk", 4).alias("risk"))


def area_under_curve(scored: DataFrame) -> DataFrame:
    """Return ROC AUC as one row: the chance that a slow email outranks a fast one; ties count half."""
    risk_counts = scored.groupBy("risk").agg(
        F.count_if("is_slow").cast("double").alias("slow"),
        F.count_if(~F.col("is_slow")).alias("fast"),
    )
    # Risks are rounded to four decimals, so the global window has at most 10,001 rows.
    negatives_below = (
        F.sum("fast").over(global_window().orderBy("risk")) - F.col("fast") / 2
    )
    auc = F.try_divide(
        F.sum(F.col("slow") * F.col("beaten")), F.sum("slow") * F.sum("fast")
    )
    return risk_counts.withColumn("beaten", negatives_below).agg(
        auc.alias("area_under_curve")
    )


def _with_features(emails: DataFrame) -> DataFrame:
    base_subject = F.regexp_replace(F.lower("subject"), r"\A(?:\s*+(?:re|fwd?):)++", "")
    return emails.withColumns(
        {
            "folder": F.substring_index("folder_path", "/", -1),
            "topic": F.trim(F.regexp_replace(base_subject, r"\P{L}+", " ")),
            "weekday": F.dayname(F.col("received_at").cast("date")),
            "owner": F.col("owner_name"),
            "domain": F.substring_index(F.lower("sender_email"), "@", -1),
        }
    )


def _with_risk(df: DataFrame, model: DataFrame, features: Sequence[str]) -> DataFrame:
    logit = model.filter(F.col("trait") == _INTERCEPT).select("weight").scalar()
    for feature in features:
        weights = model.filter(F.col("trait") == feature)
        weights = weights.selectExpr(f"value AS {feature}", f"weight AS _{feature}")
        df = join_lookup(df, weights, [feature], "left")
        logit += F.zeroifnull(f"_{feature}")
    return df.withColumn("risk", 1 / (1 + F.exp(-logit)))


def _fit_weights(groups: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each value's log-odds difference between its smoothed and predicted slow-email rates."""
    prior_count = F.coalesce(
        *[F.when(F.col("trait") == f, PRIOR_EMAILS[f]) for f in features]
    )
    clipped_risk = F.greatest(F.least("risk", F.lit(1 - 1e-6)), F.lit(1e-6)).cast(
        _DECIMAL_TYPE
    )
    expected_rate = F.sum(clipped_risk * F.col("emails")).cast("double") / F.sum(
        "emails"
    )
    smoothed_rate = (F.sum("slow") + prior_count * expected_rate) / (
        F.sum("emails") + prior_count
    )
    return (
        groups.unpivot(["emails", "slow", "risk"], list(features), "trait", "value")
        .groupBy("trait", "value")
        .agg(
            (_log_odds(smoothed_rate) - _log_odds(expected_rate))
            .cast(_DECIMAL_TYPE)
            .alias("weight")
        )
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
