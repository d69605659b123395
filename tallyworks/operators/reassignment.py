"""Reassign envoy invoices between team members using ordered, optionally capped rules.

Rules interact only within a week and company, where each rule operates on the output of earlier
ones. These groups can be very large, so their invoices are split into consecutive *blocks* of
bounded size, and each block applies its relevant rules independently.

The only dependency between blocks is the *quota* (the ``allowance`` column): how much of a rule's
cap remains after the preceding blocks. Quotas are computed iteratively, by counting the rows
updated in each block and recomputing the blocks whose result would change under a new quota. Each
iteration finalizes at least one more block, and in practice a few are enough to converge. The
result is identical to applying the rules to the whole group. A rule is skipped for a block if its
cap is already exhausted or the block has no invoices for its supplier.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count, pairwise
from operator import attrgetter
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.domain import ENVOY
from tallyworks.functions.numbers import sum_or_zero, integer_divide
from tallyworks.operators import sheets
from tallyworks.operators.frames import max_group_size, number_rows, union_all
from tallyworks.operators.lookups import join_lookup
from tallyworks.operators.rowwise import RowFunction, fold_columns
from tallyworks.session import materialize

BLOCK_ROWS = 100_000

INVOICE_KEYS = ["extraction_date", "invoice_id"]
_GROUP_KEYS = ["week_start", "company_code"]
_INVOICE_ORDER = ["entry_date", "invoice_id", "extraction_date"]
_OWNER_COLUMNS = ["team_member", "original_team_member"]
_BLOCK_KEYS = [*_GROUP_KEYS, "block"]
_RULE_COLUMNS = [
    "row_no",
    "days",
    "supplier_number",
    "from_member",
    "to_member",
    "allowance",
]
_NO_RULE = -1
_NO_CAP = np.iinfo(np.int64).max
_INITIAL_SCAN_ROWS = 256
_EMPTY_POSITIONS = np.empty(0, np.intp)
_COUNTS_SCHEMA = """
    week_start date, company_code string, block bigint, row_no bigint, allowance bigint,
    rows_updated bigint, rows_moved bigint, rows_kept bigint
"""
_REASSIGNED_SCHEMA = """
    extraction_date date, invoice_id bigint, team_member string, original_team_member string,
    last_rule bigint
"""


def preview(invoices: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the invoices each valid rule would match and update if applied in isolation.

    Invoices are pre-aggregated for every combination of rule conditions, so each rule joins to one
    count per weekday instead of to individual invoices.
    """
    optional_keys = ["supplier_number", "team_member"]
    join_keys = [*_GROUP_KEYS, "weekday", *optional_keys]
    conditions = (
        _normalize_conditions(rules)
        .withColumnRenamed("from_member", "team_member")
        .fillna("", optional_keys)
        .withColumn("weekday", F.explode("weekdays"))
    )
    counts = (
        _filter_candidates(invoices, rules)
        .withColumn("weekday", F.weekday("entry_date"))
        .withColumn(
            "supplier_number", F.explode(_value_and_wildcard("supplier_number"))
        )
        .withColumn("team_member", F.explode(_value_and_wildcard("team_member")))
        # Grouping by a struct forces a new shuffle for the join, which lets Spark split a
        # partition skewed by a heavily duplicated rule across tasks.
        .groupBy(F.struct(*join_keys).alias("selection"))
        .count()
        .select("selection.*", "count")
    )
    matched = sum_or_zero("count")
    return (
        conditions.join(counts, join_keys, "left")
        .groupBy("row_no", "invoice_cap")
        .agg(
            matched.alias("matched_rows"),
            F.least(matched, "invoice_cap").alias("would_update"),
        )
        .drop("invoice_cap")
    )


def _value_and_wildcard(column: str) -> Column:
    """Return an array of the value, if any, and the wildcard '', which no rule uses as a value."""
    return F.when(F.col(column) != "", F.array(column, F.lit(""))).otherwise(
        F.array(F.lit(""))
    )


def reassign_invoices(
    invoices: DataFrame, rules: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the invoices updated by the valid ``rules``, with their final owners and last rule."""
    return _fold(
        *_build_blocks_and_quotas(invoices, rules, block_rows),
        _get_block_reassignments,
        _REASSIGNED_SCHEMA,
    )


def compute_rule_effects(
    invoices: DataFrame, rules: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Count invoices per valid rule: updated, moved to a new owner, and not overridden later."""
    counts = _fold(
        *_build_blocks_and_quotas(invoices, rules, block_rows),
        _count_block_matches,
        _COUNTS_SCHEMA,
    )
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("rows_updated", "rows_moved", "rows_kept")
    ]
    return union_all([rules.select("row_no"), counts]).groupBy("row_no").agg(*sums)


def with_new_owners(invoices: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Return all invoices with reassignments applied, recording prior owners on updated rows."""
    changes = reassignments.select(
        *INVOICE_KEYS, F.struct(*_OWNER_COLUMNS, "last_rule").alias("new")
    )
    is_updated = F.col("new").isNotNull()
    is_envoy = F.col("is_csv").eqNullSafe(ENVOY)
    envoy_invoices = (
        invoices.filter(is_envoy)
        .join(changes, INVOICE_KEYS, "left")
        .withColumns(
            {
                **{
                    c: F.when(is_updated, F.col(f"new.{c}")).otherwise(F.col(c))
                    for c in _OWNER_COLUMNS
                },
                "last_rule": F.col("new.last_rule"),
                "member_before_rules": F.when(is_updated, F.col("team_member")),
                "original_before_rules": F.when(
                    is_updated, F.col("original_team_member")
                ),
            }
        )
        .drop("new")
    )
    # Rules apply only to envoy invoices, so the rest bypass the join.
    return union_all([invoices.filter(~is_envoy), envoy_invoices])


def split_envoy(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split invoices into envoy and non-envoy. Only envoy invoices can be reassigned."""
    is_envoy = F.col("is_csv").eqNullSafe(ENVOY)
    return invoices.filter(is_envoy), invoices.filter(~is_envoy)


def restore_original_owners(invoices: DataFrame) -> DataFrame:
    """Revert ``with_new_owners`` so that rules can be reapplied from scratch."""
    column_pairs = zip(
        _OWNER_COLUMNS, ("member_before_rules", "original_before_rules"), strict=True
    )
    restored = {
        current: F.nvl2("last_rule", prior, current) for current, prior in column_pairs
    }
    return invoices.withColumns(restored).drop(
        "last_rule", "member_before_rules", "original_before_rules"
    )


def _normalize_conditions(rules: DataFrame) -> DataFrame:
    """Normalize the rules so that unspecified conditions are null."""
    supplier = F.when(
        F.col("rule_scope") == sheets.ONE_SUPPLIER, F.col("supplier_number")
    )
    return rules.withColumns(
        {"supplier_number": supplier, "weekdays": sheets.parse_weekdays()}
    ).select(
        *_GROUP_KEYS,
        "row_no",
        "weekdays",
        "supplier_number",
        "from_member",
        "to_member",
        "invoice_cap",
    )


def _filter_candidates(invoices: DataFrame, rules: DataFrame) -> DataFrame:
    return _filter_to_rule_groups(rules, invoices.filter(F.col("is_csv") == ENVOY))


def _filter_to_rule_groups(rules: DataFrame, df: DataFrame) -> DataFrame:
    return join_lookup(
        df, rules.select(*_GROUP_KEYS).distinct(), _GROUP_KEYS, "left_semi"
    )


def _build_blocks_and_quotas(
    invoices: DataFrame, rules: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate invoices split into blocks, and each rule's quota per block."""
    conditions = _normalize_conditions(rules).withColumn(
        "cap", F.ifnull("invoice_cap", F.lit(_NO_CAP))
    )
    columns = [
        *_GROUP_KEYS,
        *INVOICE_KEYS,
        "entry_date",
        "supplier_number",
        *_OWNER_COLUMNS,
    ]
    candidates = materialize(_filter_candidates(invoices, rules).select(columns))
    if max_group_size(candidates, _GROUP_KEYS) <= block_rows:
        quotas = conditions.selectExpr("*", "0L AS block", "cap AS allowance")
        return candidates.selectExpr("*", "0L AS block"), quotas
    numbered = number_rows(candidates, _INVOICE_ORDER, "place", within=_GROUP_KEYS)
    block_id = integer_divide(F.col("place") - 1, block_rows)
    blocks = materialize(numbered.withColumn("block", block_id).drop("place"))
    return blocks, _converge_quotas(blocks, _with_target_blocks(conditions, blocks))


def _with_target_blocks(conditions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``homes``, a rule's target blocks: all in its group, or those containing its supplier."""
    exploded = blocks.withColumn(
        "wanted", F.explode(_value_and_wildcard("supplier_number"))
    )
    targets = (
        exploded.select(*_BLOCK_KEYS, "wanted")
        .distinct()
        .groupBy(*_GROUP_KEYS, "wanted")
    )
    targets = materialize(targets.agg(F.collect_list("block").alias("homes")))
    keyed_conditions = conditions.withColumn(
        "wanted", F.ifnull("supplier_number", F.lit(""))
    )
    return join_lookup(keyed_conditions, targets, [*_GROUP_KEYS, "wanted"]).drop(
        "wanted"
    )


def _converge_quotas(blocks: DataFrame, rules: DataFrame) -> DataFrame:
    """Recompute quotas until they are consistent with the rows updated in each block."""
    is_capped = F.col("cap") < _NO_CAP
    shared_cap_rules = rules.filter(is_capped & (F.size("homes") > 1))
    # Start by allocating each cap in full to the rule's first target block.
    initial_blocks = F.when(is_capped, F.array(F.array_min("homes"))).otherwise(
        F.col("homes")
    )
    quotas = rules.withColumn("block", F.explode(initial_blocks)).withColumn(
        "allowance", F.col("cap")
    )
    fixed_quotas = quotas.filter(~is_capped | (F.size("homes") == 1))
    stale = materialize(
        shared_cap_rules.select(
            *_GROUP_KEYS, F.array_min("homes").alias("block")
        ).distinct()
    )
    counts = None
    while not stale.isEmpty():
        inputs = (
            join_lookup(df, stale, _BLOCK_KEYS, "left_semi") for df in (blocks, quotas)
        )
        new_counts = _fold(*inputs, _count_block_matches, _COUNTS_SCHEMA).filter(
            F.col("allowance") < _NO_CAP
        )
        valid_counts = (
            []
            if counts is None
            else [join_lookup(counts, stale, _BLOCK_KEYS, "left_anti")]
        )
        counts = materialize(union_all([*valid_counts, new_counts]))
        remaining_quotas = materialize(
            _compute_remaining_quotas(shared_cap_rules, counts)
        )
        quotas = union_all([fixed_quotas, remaining_quotas])
        stale = materialize(_find_stale_blocks(quotas.filter(is_capped), counts))
    return quotas


def _compute_remaining_quotas(rules: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each rule's remaining cap per block, up to the block that exhausts it."""
    rule_window = Window.partitionBy("row_no").orderBy("block")
    usage = counts.select("row_no", "block", "rows_updated")
    cutoffs = (
        usage.join(rules.select("row_no", "cap"), "row_no")
        .withColumn("so_far", F.sum("rows_updated").over(rule_window))
        .groupBy("row_no")
        .agg(F.expr("min(block) FILTER (WHERE so_far >= cap) AS used_up_in"))
    )
    eligible_blocks = F.expr(
        "filter(homes, home -> used_up_in IS NULL OR home <= used_up_in)"
    )
    prior_usage = F.sum("rows_updated").over(
        rule_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rules.join(cutoffs, "row_no", "left")
        .withColumn("block", F.explode(eligible_blocks))
        .drop("homes", "used_up_in")
        .join(usage, ["row_no", "block"], "left")
        .withColumn("allowance", F.col("cap") - F.zeroifnull(prior_usage))
        .drop("rows_updated")
    )


def _find_stale_blocks(quotas: DataFrame, counts: DataFrame) -> DataFrame:
    """Return blocks that exceed their new quota, or exhausted a quota that has since increased."""
    join_keys = [*_BLOCK_KEYS, "row_no"]
    joined = quotas.selectExpr(*join_keys, "allowance AS offered").join(
        counts, join_keys, "full"
    )
    is_stale = (
        "offered < rows_updated OR (rows_updated = allowance AND offered > allowance)"
    )
    return joined.fillna(0).filter(is_stale).select(*_BLOCK_KEYS).distinct()


def _fold(
    blocks: DataFrame, quotas: DataFrame, func: RowFunction, schema: str
) -> DataFrame:
    """Stream each block's sorted invoices, followed by its sorted rules, through ``func``."""
    day_mask = F.aggregate("weekdays", F.lit(0), lambda acc, day: acc + _day_bit(day))
    rules = quotas.withColumn("days", day_mask).drop(
        "weekdays", "invoice_cap", "cap", "homes"
    )
    invoices = blocks.withColumn("days", _day_bit(F.weekday("entry_date")))
    defaults = {"row_no": _NO_RULE, "allowance": 0, "invoice_id": 0, "days": 0}
    combined = union_all([invoices, rules]).fillna(defaults)
    return fold_columns(
        combined, _BLOCK_KEYS, ["row_no", *_INVOICE_ORDER], func, schema
    )


def _day_bit(weekday: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), weekday)


class _InvoiceBlock:
    """A block's invoices as arrays, with suppliers and members dictionary-encoded (0 for null).

    Row positions are indexed by supplier and by member, and a capped rule stops scanning once it
    fills its quota. A rule's cost therefore scales roughly with the rows it updates rather than
    with the block size.
    """

    def __init__(self, invoices: Any) -> None:
        self._invoices = invoices
        self._numbers: dict[str | None, int] = defaultdict(count(1).__next__, {None: 0})
        self._supplier, self._member, self._original = (
            np.fromiter(
                map(self._numbers.__getitem__, getattr(invoices, name)), np.int32
            )
            for name in ("supplier_number", *_OWNER_COLUMNS)
        )
        self._all = np.arange(len(self._member))
        self.last_rule = np.full(len(self._member), _NO_RULE)
        # The member index may contain stale positions for invoices that were since reassigned.
        self._of_supplier, self._of_member = _index_positions(
            self._supplier
        ), _index_positions(self._member)

    def apply(
        self,
        row_no: int,
        day_mask: int,
        supplier: str,
        from_member: str,
        to_member: str,
        quota: int,
    ) -> tuple[int, int]:
        """Apply a rule to at most ``quota`` matches and return the updated and moved row counts."""
        supplier, from_member, to_member = (
            self._numbers[name] for name in (supplier, from_member, to_member)
        )
        matches = self._matches(day_mask, supplier, from_member, quota)
        owners = self._member[matches]
        original_owners = self._original[matches]
        self._original[matches] = np.where(
            original_owners == 0, owners, original_owners
        )
        self._member[matches], self.last_rule[matches] = to_member, row_no
        moved = matches[owners != to_member]
        if len(moved):
            indexed = self._of_member.get(to_member, _EMPTY_POSITIONS)
            # If a member owns a sizable share of the block, a full scan is as fast as the index.
            is_dense = len(indexed) + len(moved) > len(self._all) // 32
            self._of_member[to_member] = (
                self._all if is_dense else np.union1d(indexed, moved)
            )
        return len(matches), len(moved)

    def taken(self) -> Iterator[tuple]:
        """Return the current state of every invoice updated by a rule."""
        names = np.array(list(self._numbers), object)
        key_columns = [getattr(self._invoices, name) for name in INVOICE_KEYS]
        columns = [
            *key_columns,
            names[self._member],
            names[self._original],
            self.last_rule,
        ]
        return zip(
            *(c[self.last_rule != _NO_RULE].tolist() for c in columns), strict=True
        )

    def _matches(
        self, day_mask: int, supplier: int, from_member: int, quota: int
    ) -> np.ndarray:
        member_rows = (
            self._of_member.get(from_member, _EMPTY_POSITIONS)
            if from_member
            else self._all
        )
        supplier_rows = (
            self._of_supplier.get(supplier, _EMPTY_POSITIONS) if supplier else self._all
        )
        candidates = min(member_rows, supplier_rows, key=len)
        scan_limit = min(quota, len(candidates)) + _INITIAL_SCAN_ROWS
        while True:
            scanned = candidates[:scan_limit]
            owned = (
                scanned[self._member[scanned] == from_member]
                if from_member
                else scanned
            )
            is_day_match = self._invoices.days[owned] & day_mask != 0
            matches = owned[
                (
                    is_day_match & (self._supplier[owned] == supplier)
                    if supplier
                    else is_day_match
                )
            ]
            if len(matches) >= quota or scan_limit >= len(candidates):
                break
            scan_limit *= 4
        if (
            from_member
            and candidates is member_rows
            and 8 * len(scanned) > len(candidates)
        ):
            self._of_member[from_member] = np.append(owned, candidates[scan_limit:])
        return matches[:quota]


def _index_positions(codes: np.ndarray) -> dict[int, np.ndarray]:
    """Build an inverted index from each code to its positions, in ascending order."""
    order = np.argsort(codes, kind="stable")
    bounds = np.append(0, np.bincount(codes).cumsum()).tolist()
    return {
        code: order[start:end]
        for code, (start, end) in enumerate(pairwise(bounds))
        if start < end
    }


def _split(stretches: Iterator[Any]) -> tuple[_InvoiceBlock, Iterator[tuple]]:
    """Load a block's invoices and return them with a lazy iterator of rules prefixed by block key."""
    buffered = []
    for chunk in stretches:
        buffered.append(chunk)
        if chunk.row_no[-1] != _NO_RULE:
            break
    columns = [np.concatenate(parts) for parts in zip(*buffered, strict=True)]
    num_invoices = np.count_nonzero(chunk._make(columns).row_no == _NO_RULE)
    invoices, first_rules = (
        chunk._make(c[span] for c in columns)
        for span in np.s_[:num_invoices, num_invoices:]
    )
    get_columns = attrgetter(*_BLOCK_KEYS, *_RULE_COLUMNS)
    rules = (
        zip(*(c.tolist() for c in get_columns(rule_chunk)))
        for rule_chunk in chain([first_rules], stretches)
    )
    return _InvoiceBlock(invoices), chain.from_iterable(rules)


def _count_block_matches(stretches: Iterator[Any]) -> Iterator[tuple]:
    """Yield each rule's updated and moved counts, then the kept counts with a null quota."""
    block, rules = _split(stretches)
    for week, company, block_id, *rule in rules:
        yield week, company, block_id, rule[0], rule[-1], *block.apply(*rule), 0
    for row_no, rows_kept in Counter(
        block.last_rule[block.last_rule != _NO_RULE].tolist()
    ).items():
        yield None, None, None, row_no, None, 0, 0, rows_kept


def _get_block_reassignments(stretches: Iterator[Any]) -> Iterator[tuple]:
    block, rules = _split(stretches)
    for rule in rules:
        block.apply(*rule[len(_BLOCK_KEYS) :])
    return block.taken()
