"""Credit transfers: apply overrides in order to move credit between members.

The amount an override can transfer depends on earlier overrides. This module never reads invoices,
only the daily counts that overrides debit, as one array of *balances* per sender and slice.

Most overrides are independent (role ``lone``): the sender has no other override in the slice and
no earlier receipts. They depend only on the balances and are settled by a Spark expression. Those
of a high-volume sender (role ``run``) are too, using running totals, if the sender has no receipts
before their last override and always specifies the same country and type, always only a country,
or always only a type (see ``credit_draws``).

The rest (role ``chained``) are folded sequentially. A slice with many is split into *shards*, each
a range of senders. A sender's balance depends on other shards only through incoming transfers, so
shards are folded in parallel and then exchange receipts. Shards whose receipts changed are
recomputed until none change. This fixed point equals the result of processing the slice
sequentially. Overrides are ordered by date and sender, so a dependency chain of any length visits
each shard at most once per date, which bounds the number of passes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date
from operator import attrgetter
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyworks.domain import ENVOY, ENVOY_TYPE, WORK_TYPES
from tallyworks.functions.numbers import integer_divide
from tallyworks.functions.text import first_matching_label, default_if_empty
from tallyworks.operators import lookups
from tallyworks.operators.credit_draws import (
    SENDER_KEYS,
    LABEL_COLUMNS,
    ALLOCATIONS_TYPE,
    lone_takes,
    with_disjoint_allocations,
)
from tallyworks.operators.cubes import SLICE_KEYS
from tallyworks.operators.frames import diff_rows, number_rows, union_all
from tallyworks.operators.lookups import (
    flag_known,
    join_large,
    join_lookup,
    total_bytes,
)
from tallyworks.operators.rowwise import fold_groups
from tallyworks.session import materialize

OVERRIDES_PER_SHARD = 50_000

_WEEK_KEYS = ["week_start", "work_type"]
_OVERRIDE_ORDER = ["credit_date", "from_member", "to_member", "override_id"]
_SHARD_KEYS = [*SLICE_KEYS, "shard"]
_REQUEST_COLUMNS = [*SLICE_KEYS, *_OVERRIDE_ORDER, *LABEL_COLUMNS]
_SENDER_ATTRIBUTES = ["gifts", "first", "role"]
_TRANSFERS_SCHEMA = f"""
    extraction_date date, work_type string, credit_date date, from_member string, to_member string,
    override_id string, country string, document_type string, shard bigint, to_shard bigint,
    takes {ALLOCATIONS_TYPE}
"""


def settle_transfers(
    entries: DataFrame,
    slices: DataFrame,
    team_members: DataFrame,
    overrides: DataFrame,
    shard_overrides: int = OVERRIDES_PER_SHARD,
    pre_aggregate: bool = False,
) -> DataFrame:
    """Return one transfer per active override and matching slice, with its daily allocations.

    An undated allocation is debited from the weekly counts only. With ``pre_aggregate``, entries are
    summed first if the sender join needs a shuffle, which limits skew from high-volume senders.
    """
    active_overrides = _get_active_overrides(overrides)
    weeks = F.broadcast(slices.select("extraction_date", *_WEEK_KEYS))
    requests = _build_requests(active_overrides, weeks, team_members)
    sender_roles = _summarize_senders(
        requests, busy_above=max(shard_overrides // 10, 1)
    )
    sender_roles, size, chained_count, run_count = _checkpoint_with_stats(sender_roles)
    if pre_aggregate and size > lookups.BROADCAST_BYTES:
        grouped = entries.groupBy(
            *SLICE_KEYS, "team_member", "entry_date", *LABEL_COLUMNS
        )
        entries = grouped.agg(F.sum("credit").alias("credit"))
    senders = materialize(_with_balances(sender_roles, entries, size))
    independent = senders.filter("role = 'lone'").select(
        *SLICE_KEYS, "first.*", "balances"
    )
    transfers = independent.select(*_REQUEST_COLUMNS, lone_takes().alias("takes"))
    if run_count:
        run_senders = senders.filter("role = 'run'").select(
            *SLICE_KEYS, "first.*", "balances"
        )
        transfers = transfers.union(
            with_disjoint_allocations(requests, run_senders, _OVERRIDE_ORDER).select(
                transfers.columns
            )
        )

    if chained_count:
        chained = senders.filter("role = 'chained'")
        is_sharded = (
            chained_count > shard_overrides
            and _max_requests_per_slice(chained) > shard_overrides
        )
        # Opening balances have a null credit date, so they sort before all other rows.
        opening_balances = chained.selectExpr(
            *SENDER_KEYS, "balances", "'balances' AS kind"
        )
        shards = chained.selectExpr(*SENDER_KEYS, "0L AS shard")
        if is_sharded:
            shards = _assign_shards(
                join_large(requests, shards, SENDER_KEYS, "left_semi"), shard_overrides
            )
        ledger = _build_ledger(
            union_all([opening_balances, requests]), transfers, shards, size
        )
        settled = (
            _settle_until_converged(materialize(ledger))
            if is_sharded
            else _fold(ledger)
        )
        transfers = transfers.union(settled.select(transfers.columns))

    sum_credit_sql = "aggregate({}, 0L, (total, take) -> total + take.credit)"
    return transfers.selectExpr(
        "*",
        sum_credit_sql.format("filter(takes, take -> take.entry_date IS NOT NULL)")
        + " AS moved_daily",
        sum_credit_sql.format("takes") + " AS moved_weekly",
    )


def to_transfer_entries(transfers: DataFrame) -> DataFrame:
    """Expand each allocation into a sender debit and a receiver credit on the allocation's date."""
    allocations = transfers.select(
        *SLICE_KEYS, "from_member", "to_member", *LABEL_COLUMNS, F.inline("takes")
    )
    debit_credit_sql = (
        "stack(2, from_member, -credit, to_member, credit) AS (team_member, credit)"
    )
    return allocations.selectExpr(
        *SLICE_KEYS, "entry_date", *LABEL_COLUMNS, debit_credit_sql
    )


def find_shortfalls(
    overrides: DataFrame, transfers: DataFrame, team_members: DataFrame
) -> DataFrame:
    """Return the active overrides that transferred less than requested, per slice, with the cause."""
    transferred = F.zeroifnull("moved_weekly")
    cause = first_matching_label(
        no_slice=F.isnull("extraction_date"),
        off_roster=~F.col("both_known"),
        otherwise="too_little_credit",
    )
    return (
        _with_roster_check(_get_active_overrides(overrides), team_members)
        .join(
            transfers.select("override_id", "extraction_date", "moved_weekly"),
            "override_id",
            "left",
        )
        .filter(transferred < F.col("credit_count"))
        .withColumns({"moved": transferred, "cause": cause})
        .select(
            "override_id",
            "extraction_date",
            "created_by",
            "credit_count",
            "moved",
            "cause",
        )
    )


def _get_active_overrides(overrides: DataFrame) -> DataFrame:
    is_envoy = F.col("work_type") == WORK_TYPES[ENVOY]
    envoy_doc_type = F.when(is_envoy, default_if_empty("document_type", ENVOY_TYPE))
    return overrides.filter("deleted_at IS NULL").withColumn(
        "document_type", envoy_doc_type.otherwise(F.col("document_type"))
    )


def _summarize_senders(requests: DataFrame, busy_above: int) -> DataFrame:
    """Return each sender's request count, ``first`` request and ``role`` per slice.

    Most senders specify at most one label, so the min/max of their labels is a selective filter.
    """
    member_requests = requests.selectExpr(
        *SLICE_KEYS,
        f"struct({', '.join([*_OVERRIDE_ORDER, *LABEL_COLUMNS])}, credit) AS request",
        "stack(2, from_member, true, to_member, false) AS (member, gives)",
    )
    label_bounds = [
        f"{agg}(nullif(request.{name}, '')) FILTER (WHERE gives) AS {agg}_{name}"
        for name in LABEL_COLUMNS
        for agg in ("min", "max")
    ]
    first_request = "min(request) FILTER (WHERE gives)"
    country, doc_type = (f"if(gives, request.{name}, NULL)" for name in LABEL_COLUMNS)
    has_disjoint_balances = f"""min({country}) = max({country}) AND min({doc_type}) = max({doc_type})
        OR min({country}) != '' AND max({doc_type}) = '' OR min({doc_type}) != '' AND max({country}) = ''"""
    receives_before_last_request = (
        "min(if(gives, NULL, request)) < max(if(gives, request, NULL))"
    )
    role = f"""CASE WHEN {receives_before_last_request} THEN 'chained'
        WHEN count_if(gives) = 1 THEN 'lone'
        WHEN count_if(gives) > {busy_above} AND ({has_disjoint_balances}) THEN 'run'
        ELSE 'chained' END AS role"""
    aggregates = map(
        F.expr,
        ["count_if(gives) AS gifts", f"{first_request} AS first", role, *label_bounds],
    )
    roles = member_requests.groupBy(
        *SLICE_KEYS, F.col("member").alias("from_member")
    ).agg(*aggregates)
    return roles.filter("gifts > 0")


def _checkpoint_with_stats(
    senders: DataFrame,
) -> tuple[DataFrame, int, int | None, int]:
    """Checkpoint the senders while observing their byte size, chained override count and run count.

    The size covers only keys and labels, since no lookup join uses other columns. A retried task
    may be counted twice, which can only make the plan more conservative.
    """
    metrics = {
        "size": total_bytes(senders, *senders.drop(*_SENDER_ATTRIBUTES).columns),
        "chained": F.expr("sum(if(role = 'chained', gifts, 0))"),
        "runs": F.expr("count_if(role = 'run')"),
    }
    observation = Observation()
    senders = materialize(
        senders.observe(observation, *[m.alias(name) for name, m in metrics.items()])
    )
    return senders, *map(observation.get.get, metrics)


def _max_requests_per_slice(senders: DataFrame) -> int:
    return (
        senders.groupBy(*SLICE_KEYS)
        .agg(F.sum("gifts").alias("gifts"))
        .agg(F.max("gifts"))
        .first()[0]
    )


def _with_balances(senders: DataFrame, entries: DataFrame, size: int) -> DataFrame:
    """Add each sender's credit per day, country and type, merging labels outside the requested range."""
    label_exprs = [
        f"if({c} >= min_{c} AND {c} <= max_{c}, {c}, NULL) AS {c}"
        for c in LABEL_COLUMNS
    ]
    member_entries = entries.withColumnRenamed("team_member", "from_member")
    balances = (
        join_lookup(
            member_entries, senders.drop(*_SENDER_ATTRIBUTES), SENDER_KEYS, size=size
        )
        .groupBy(*SENDER_KEYS, "entry_date", *map(F.expr, label_exprs))
        .agg(F.sum("credit").alias("credit"))
        .select(
            *SENDER_KEYS, F.struct("entry_date", *LABEL_COLUMNS, "credit").alias("cell")
        )
    )
    grouped = union_all(
        [balances, senders.select(*SENDER_KEYS, *_SENDER_ATTRIBUTES)]
    ).groupBy(*SENDER_KEYS)
    attribute_aggs = [F.max(name).alias(name) for name in _SENDER_ATTRIBUTES]
    return grouped.agg(F.collect_list("cell").alias("balances"), *attribute_aggs)


def _with_roster_check(
    active_overrides: DataFrame, team_members: DataFrame
) -> DataFrame:
    return (
        active_overrides.transform(
            flag_known, "from_member", team_members, "from_known"
        )
        .transform(flag_known, "to_member", team_members, "to_known")
        .withColumn("both_known", F.expr("from_known AND to_known"))
    )


def _build_requests(
    active_overrides: DataFrame, weeks: DataFrame, team_members: DataFrame
) -> DataFrame:
    matched = _with_roster_check(active_overrides, team_members).join(weeks, _WEEK_KEYS)
    credit_sql = "if(both_known, credit_count, 0) AS credit"
    return matched.selectExpr(
        *_REQUEST_COLUMNS, credit_sql, "'request' AS kind"
    ).fillna("", LABEL_COLUMNS)


def _assign_shards(requests: DataFrame, size: int) -> DataFrame:
    """Assign each sender a ``shard``, starting a new one about every ``size`` requests in a slice."""
    sort_keys = ["from_member", "override_id"]
    return materialize(
        number_rows(
            requests.select(*SLICE_KEYS, *sort_keys), sort_keys, within=SLICE_KEYS
        )
        .groupBy(*SENDER_KEYS)
        .agg(integer_divide(F.min("sort_no") - 1, size).alias("shard"))
    )


def _build_ledger(
    sender_rows: DataFrame, settled: DataFrame, shards: DataFrame, size: int
) -> DataFrame:
    """Build the shards' initial input. ``to_shard`` is the receiver's shard, or null if not chained."""
    member_shards = shards.withColumnsRenamed(
        {"from_member": "member", "shard": "home"}
    )

    def with_shard(
        rows: DataFrame, member_column: str, shard_column: str, how: str = "inner"
    ) -> DataFrame:
        keyed = rows.withColumn("member", F.col(member_column))
        joined = join_lookup(keyed, member_shards, [*SLICE_KEYS, "member"], how, size)
        return joined.withColumnRenamed("home", shard_column).drop("member")

    sharded = with_shard(
        with_shard(sender_rows, "from_member", "shard"), "to_member", "to_shard", "left"
    )
    return union_all(
        [sharded, _as_receipts(with_shard(settled, "to_member", "to_shard"))]
    )


def _as_receipts(transfers: DataFrame) -> DataFrame:
    return transfers.selectExpr(
        *_REQUEST_COLUMNS, "takes", "to_shard AS shard", "'receipt' AS kind"
    )


def _settle_until_converged(ledger: DataFrame) -> DataFrame:
    """Fold all shards, recompute those whose receipts changed, and return each shard's last pass."""
    is_cross_shard = "to_shard != shard AND size(takes) > 0"
    passes = [materialize(_fold(ledger))]
    outgoing = materialize(passes[0].filter(is_cross_shard))
    changes = outgoing
    while True:
        stale = materialize(_as_receipts(changes).select(*_SHARD_KEYS).distinct())
        if stale.isEmpty():
            break
        pass_input = join_lookup(
            union_all([ledger, _as_receipts(outgoing)]), stale, _SHARD_KEYS, "left_semi"
        )
        passes.append(materialize(_fold(pass_input)))
        updated = passes[-1].filter(is_cross_shard)
        changes = diff_rows(
            join_lookup(outgoing, stale, _SHARD_KEYS, "left_semi"), updated
        )
        outgoing = materialize(
            union_all([join_lookup(outgoing, stale, _SHARD_KEYS, "left_anti"), updated])
        )
    transfers = union_all(
        df.withColumn("pass_no", F.lit(n)) for n, df in enumerate(passes)
    )
    last_passes = materialize(
        transfers.groupBy(*_SHARD_KEYS).agg(F.max("pass_no").alias("pass_no"))
    )
    return join_lookup(transfers, last_passes, last_passes.columns, "left_semi")


def _fold(ledger: DataFrame) -> DataFrame:
    return fold_groups(
        ledger, _SHARD_KEYS, _OVERRIDE_ORDER, _settle_shard, _TRANSFERS_SCHEMA
    )


def _settle_shard(rows: Iterator[Any]) -> Iterator[tuple]:
    """Settle one shard: load opening balances, then apply requests and receipts in order."""
    accounts: dict[tuple[str, str, str], Counter] = defaultdict(Counter)
    get_transfer_fields = attrgetter(*_REQUEST_COLUMNS, "shard", "to_shard")

    def get_accounts(member: str, row: Any) -> list[Counter]:
        labels = {dimension: getattr(row, dimension) for dimension in LABEL_COLUMNS}
        label_accounts = [
            accounts[member, dimension, label]
            for dimension, label in labels.items()
            if label
        ]
        return [accounts[member, "total", ""], *label_accounts]

    for row in rows:
        if row.kind == "balances":
            for day, *labels, credit in row.balances:
                for dimension, label in zip(
                    ("total", *LABEL_COLUMNS), ("", *labels), strict=True
                ):
                    if label is not None:
                        accounts[row.from_member, dimension, label][day] += credit
        elif row.kind == "receipt":
            for account in get_accounts(row.to_member, row):
                account.update(dict(row.takes))
        else:
            sender_accounts = get_accounts(row.from_member, row)
            allocations = _allocate_daily_debits(
                sender_accounts, row.credit_date, row.credit
            )
            for account in sender_accounts:
                account.subtract(allocations)
            if row.to_shard == row.shard:
                for account in get_accounts(row.to_member, row):
                    account.update(allocations)
            yield *get_transfer_fields(row), list(allocations.items())


def _allocate_daily_debits(
    accounts: list[Counter], credit_date: date, amount: int
) -> dict[date | None, int]:
    """Allocate debits per day from the credit date forward, then backward, up to the available credit."""
    remaining = min(amount, *(account.total() for account in accounts))
    if remaining <= 0:
        return {}
    days = sorted(
        filter(None, accounts[0]), key=lambda d: (d < credit_date, abs(d - credit_date))
    )
    allocations: dict[date | None, int] = {}
    for day in days:
        debit = min(remaining, *(account[day] for account in accounts))
        if debit > 0:
            allocations[day] = debit
            remaining -= debit
    return allocations or {None: remaining}
