"""Spark expressions that allocate credit to overrides whose sender receives none in the meantime.

A sender's overrides with the same country and document type all consume the same daily balances.
Those balances, in allocation order, form a *credit pool* (the ``tape`` column), which is derived
from the total requested on each date. Each override is allocated the range of the pool between the
running totals before and after it, so a sender's overrides never have to be processed in a single
task, however many there are.

Overrides that specify only a country consume only that country's credit, and likewise for document
types. A sender whose overrides all specify only a country, or all only a document type, has a
separate pool for each label.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.values import built_once, let
from tallyworks.operators.cubes import SLICE_KEYS
from tallyworks.operators.frames import with_running_total
from tallyworks.operators.lookups import join_lookup
from tallyworks.session import materialize

LABEL_COLUMNS = ["country", "document_type"]
SENDER_KEYS = [*SLICE_KEYS, "from_member"]
ALLOCATIONS_TYPE = "array<struct<entry_date: date, credit: bigint>>"

_POOL_KEYS = [*SENDER_KEYS, *LABEL_COLUMNS]


@built_once
def lone_takes() -> Column:
    """Allocate a single request for ``credit`` on ``credit_date`` from the initial ``balances``."""

    def allocate(amount: Column) -> Column:
        takes = _extend_allocations(
            F.array().cast(ALLOCATIONS_TYPE), F.col("credit_date"), amount
        )
        return let(takes, partial(_with_weekly_fallback, amount))

    return let(F.least("credit", _available_credit(F.col("balances"))), allocate)


def with_disjoint_allocations(
    requests: DataFrame, senders: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add allocations (``takes``) to the requests of ``senders``.

    The senders must have a ``balances`` column, and their credit pools must not overlap.
    """
    sender_requests = join_lookup(
        requests, senders.select(*SENDER_KEYS), SENDER_KEYS, "left_semi"
    )
    # Each count fits in a bigint, but their sum could overflow.
    with_amounts = sender_requests.withColumn(
        "asked", F.greatest("credit", F.lit(0)).cast("decimal(28,0)")
    )
    cumulative = materialize(
        with_running_total(with_amounts, "asked", "up_to", order_by, _POOL_KEYS)
    )
    cumulative = cumulative.withColumn("after", F.col("up_to") - F.col("asked"))

    pools = _build_credit_pools(cumulative, senders)
    # Once the daily balances are exhausted, any weekly-only credit goes to the next requests.
    overflow = join_lookup(
        cumulative, pools.select(*_POOL_KEYS, "in_days"), _POOL_KEYS
    ).filter("after >= in_days")
    overflow_starts = overflow.groupBy(*_POOL_KEYS).agg(
        F.min("after").alias("first_late")
    )
    with_pools = join_lookup(
        cumulative,
        materialize(pools.join(overflow_starts, _POOL_KEYS, "left")),
        _POOL_KEYS,
    )

    def clip_to_request(allocation: Column, index: Column) -> Column:
        offset = _sum_allocations(F.slice("tape", 1, index))
        overlap = F.least(offset + allocation["credit"], "up_to") - F.greatest(
            offset, "after"
        )
        return _single_allocation(
            allocation["entry_date"], F.greatest(overlap, F.lit(0))
        )[0]

    daily = F.filter(
        F.transform("tape", clip_to_request),
        lambda allocation: allocation["credit"] > 0,
    )
    remainder_sql = "if(after >= in_days, least(asked, in_week - in_days - (after - first_late)), 0)"
    return with_pools.withColumn(
        "takes", let(daily, partial(_with_weekly_fallback, F.expr(remainder_sql)))
    )


def _build_credit_pools(requests: DataFrame, senders: DataFrame) -> DataFrame:
    """Build each pool (``tape``), its total (``in_days``) and its weekly balance (``in_week``)."""
    daily_demand = requests.groupBy(*_POOL_KEYS, "credit_date").agg(
        F.sum("asked").alias("asked")
    )
    dates = F.sort_array(F.collect_list(F.struct("credit_date", "asked"))).alias(
        "dates"
    )

    def extend_pool(pool: Column, demand: Column) -> Column:
        amount = F.least(demand["asked"], "in_week").cast("bigint")
        return _extend_allocations(
            pool, demand["credit_date"], _sum_allocations(pool) + amount
        )

    return materialize(
        senders.select(*SENDER_KEYS, "balances")
        .join(daily_demand.groupBy(*_POOL_KEYS).agg(dates), SENDER_KEYS)
        .withColumn("in_week", _available_credit(F.col("balances")))
        .withColumn(
            "tape", F.aggregate("dates", F.array().cast(ALLOCATIONS_TYPE), extend_pool)
        )
        .select(
            *_POOL_KEYS,
            "tape",
            _sum_allocations(F.col("tape")).alias("in_days"),
            "in_week",
        )
    )


def _extend_allocations(
    existing: Column, start_date: Column, target_total: Column
) -> Column:
    """Extend the allocations up to ``target_total``, forward from ``start_date``, then backward."""
    balances = F.col("balances")

    def build_candidate(day: Column) -> Column:
        def matches_day(cell: Column) -> Column:
            return cell["entry_date"] == day

        remaining = _available_credit(
            F.filter(balances, matches_day)
        ) - _sum_allocations(F.filter(existing, matches_day))
        sort_key = F.struct(
            (day < start_date).alias("is_earlier"), F.abs(F.date_diff(day, start_date))
        )
        return F.struct(
            sort_key.alias("turn"), day.alias("entry_date"), remaining.alias("credit")
        )

    def allocate_from_day(takes: Column, candidate: Column) -> Column:
        credit = F.least(target_total - _sum_allocations(takes), candidate["credit"])
        extended = F.concat(takes, _single_allocation(candidate["entry_date"], credit))
        return F.when(credit > 0, extended).otherwise(takes)

    candidates = F.sort_array(
        F.transform(F.array_distinct(balances["entry_date"]), build_candidate)
    )
    return F.aggregate(candidates, existing, allocate_from_day)


def _available_credit(cells: Column) -> Column:
    """Return the smaller of the cells' totals for the row's country and for its document type."""

    def add_matching(name: str, total: Column, cell: Column) -> Column:
        is_match = (F.col(name) == "") | (cell[name] == F.col(name))
        return total + F.when(is_match, cell["credit"]).otherwise(0)

    return F.least(
        *[
            F.aggregate(cells, F.expr("0L"), partial(add_matching, name))
            for name in LABEL_COLUMNS
        ]
    )


def _with_weekly_fallback(credit: Column, takes: Column) -> Column:
    is_weekly = (F.size(takes) == 0) & (credit > 0)
    return F.when(is_weekly, _single_allocation(F.lit(None), credit)).otherwise(takes)


def _single_allocation(day: Column, credit: Column) -> Column:
    return F.array(F.struct(day, credit)).cast(ALLOCATIONS_TYPE)


def _sum_allocations(takes: Column) -> Column:
    return F.aggregate(
        takes, F.expr("0L"), lambda total, allocation: total + allocation["credit"]
    )
