"""Tests for credit transfers, settled in one or multiple shards."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyworks import plans
from tallyworks.operators import transfers
from tallyworks.plans.productivity import queries
from tallyworks.plans.productivity.book import CreditAttribution
from tallyworks.sources.warehouse import Warehouse
from tests.support import by_hand
from tests.support.checks import NO_COALESCE_CONF, assert_same_rows, rows, settings
from tests.support.tables import FRI, MON, THU, TUE, WED, read_table


def collect_credit_totals(spark, data):
    totals = plans.transferred_cubes(spark, data).filter("measure = 'total'")
    return rows(totals, "team_member", "entry_date", "doc_count")


def moves(spark, data, shard_overrides):
    attribution = CreditAttribution(Warehouse(spark, data))
    overrides = attribution.warehouse.read("credit_overrides")
    settled = transfers.settle_transfers(
        attribution.earned,
        attribution.slices,
        attribution.team_members,
        overrides,
        shard_overrides,
    )
    return rows(
        settled, "override_id", "extraction_date", "moved_daily", "moved_weekly"
    )


def test_deducts_credit_from_credit_date_forward_then_backward(spark, tables):
    data = tables(
        invoices=[{"entry_date": day} for day in (MON, MON, TUE, WED, WED)],
        credit_overrides=[{"credit_date": TUE, "credit_count": 4}],
    )
    assert collect_credit_totals(spark, data) == [
        *[("Ada", None, 1), ("Ada", MON, 1)],
        *[("Bo", None, 4), ("Bo", MON, 1), ("Bo", TUE, 1), ("Bo", WED, 2)],
    ]


def test_transfers_only_weekly_credit_when_no_single_day_matches(spark, tables):
    data = tables(
        invoices=[{}, {"entry_date": TUE, "country": "South", "document_type": "RE"}],
        credit_overrides=[{"country": "North", "document_type": "RE"}],
    )
    expected = [("Ada", None, 1), ("Ada", MON, 1), ("Ada", TUE, 1), ("Bo", None, 1)]
    assert collect_credit_totals(spark, data) == expected


@pytest.mark.parametrize("shard_overrides", [1000, 15, 1])
def test_sharded_transfers_match_sequential_reference(spark, awkward, shard_overrides):
    roster = {row["team_member"] for row in read_table(awkward, "team_members")}
    invoices, overrides = (
        read_table(awkward, name) for name in ("invoices", "credit_overrides")
    )
    expected = by_hand.reference_transfers(invoices, roster, overrides)
    assert_same_rows(moves(spark, awkward, shard_overrides), expected)


@pytest.fixture
def folded(monkeypatch) -> list[int]:
    """Record the number of overrides processed by the Python fold in each pass."""
    override_counts = []
    original_fold = transfers._fold

    def fold_spy(ledger):
        override_counts.append(ledger.filter("kind = 'request'").count())
        return original_fold(ledger)

    monkeypatch.setattr(transfers, "_fold", fold_spy)
    return override_counts


def test_folds_only_dependent_overrides(spark, tables, folded):
    independent_overrides = [{"from_member": "Cy"}, {"work_type": "csv"}]
    dependent_override = {"from_member": "Bo", "to_member": "Ada", "credit_date": TUE}
    data = tables(
        invoices=[{"team_member": "Cy"}, {"is_csv": 1}],
        credit_overrides=[*independent_overrides, dependent_override],
    )
    assert [transfer[2:] for transfer in moves(spark, data, shard_overrides=1000)] == [
        (1, 1)
    ] * 3
    assert folded == [1]


def test_chained_transfers_propagate_without_recomputing_settled_shards(
    spark, tables, folded
):
    members = ["Ada", *[f"Member {i}" for i in range(8)]]
    data = tables(
        team_members=[{"team_member": name} for name in members],
        invoices=[{}, {}],
        credit_overrides=[
            {"from_member": sender, "to_member": receiver, "credit_count": 5}
            for sender, receiver in pairwise(members)
        ],
    )
    assert [transfer[2:] for transfer in moves(spark, data, shard_overrides=1)] == [
        (2, 2)
    ] * 8
    assert folded == [7, 1, 1, 1, 1, 1, 1]


def test_high_volume_senders_with_uniform_labels_skip_fold(spark, tables, folded):
    rng, days = random.Random(1), [FRI, MON, TUE, WED]
    labels_by_sender = {
        f"Giver {i}": {"country": country, "document_type": doc_type}
        for i, (country, doc_type) in enumerate(
            [("", ""), ("North", ""), *[("North", "KR")] * 8]
        )
    }
    invoice_labels = [("North", "RE"), ("South", "KR")] * 2 + [("North", "KR")]
    invoices = [
        {"team_member": sender, "entry_date": rng.choice(days)}
        | dict(
            zip(("country", "document_type"), rng.choice(invoice_labels), strict=True)
        )
        for sender in labels_by_sender
        for _ in range(rng.choice([0, 30, 60, 300]))
    ]
    counts = [-1, 0, *[1, 2, 3, 5] * 9, 2**63 - 1]
    overrides = [
        {"from_member": sender, "credit_date": rng.choice(days), "credit_count": count}
        | labels
        for sender, labels in labels_by_sender.items()
        for count in rng.choices(counts, k=25)
    ]
    dependent_override = {
        "from_member": "Bo",
        "to_member": "Giver 0",
        "credit_date": THU,
    }
    roster = [*labels_by_sender, "Bo"]
    data = tables(
        team_members=[{"team_member": name} for name in roster],
        invoices=invoices,
        credit_overrides=[*overrides, dependent_override | {"credit_count": 999}],
    )
    reference_inputs = (
        read_table(data, "invoices"),
        set(roster),
        read_table(data, "credit_overrides"),
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = moves(spark, data, shard_overrides=100)
    assert_same_rows(actual, by_hand.reference_transfers(*reference_inputs))
    assert (
        folded == [1] and sum(daily == 0 < weekly for *_, daily, weekly in actual) > 5
    )


def test_high_volume_sender_is_folded_only_when_labels_overlap(spark, tables, folded):
    rng, days = random.Random(2), [FRI, MON, TUE, WED]
    countries = [{"country": name} for name in ("East", "North", "South")]
    doc_types = [{"document_type": name} for name in ("KG", "KR", "RE")]
    labels_by_sender = {
        "By country": [countries[0], countries[2], {"country": "West"}],
        "By type": doc_types,
        "By either": [*countries, *doc_types],
        "By country or not": [*countries, {}],
    }
    invoices = [
        {"team_member": sender, "entry_date": day}
        | rng.choice(countries)
        | rng.choice(doc_types)
        for sender in labels_by_sender
        for day in rng.choices(days, k=70)
    ]
    overrides = [
        {"from_member": sender, "credit_date": day, "credit_count": rng.randrange(7)}
        | rng.choice(labels)
        for sender, labels in labels_by_sender.items()
        for day in rng.choices(days, k=30)
    ]
    roster = [*labels_by_sender, "Bo"]
    members = [{"team_member": name} for name in roster]
    data = tables(team_members=members, invoices=invoices, credit_overrides=overrides)
    reference_inputs = (
        read_table(data, "invoices"),
        set(roster),
        read_table(data, "credit_overrides"),
    )
    assert_same_rows(
        moves(spark, data, shard_overrides=100),
        by_hand.reference_transfers(*reference_inputs),
    )
    assert folded == [60]

    attribution = CreditAttribution(Warehouse(spark, data))
    inputs = (
        attribution.earned,
        attribution.slices,
        attribution.team_members,
        attribution.overrides,
    )
    optimized_df, sequential_df = (
        transfers.settle_transfers(*inputs, shard_size) for shard_size in (100, 1000)
    )
    assert rows(optimized_df, "override_id", "takes") == rows(
        sequential_df, "override_id", "takes"
    )
    assert folded == [60, 60, 120]


def capture_results(monkeypatch, module, name):
    results, original = [], getattr(module, name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def test_transfers_preserve_total_credit(spark, awkward):
    group_keys = ["extraction_date", "work_type", "entry_date", "measure", "label"]
    weekly_cube = plans.member_week_cube(spark, awkward)
    daily_cube = plans.member_day_cube(spark, awkward)
    before = daily_cube.unionByName(weekly_cube, allowMissingColumns=True).filter(
        "doc_count > 0"
    )
    after = plans.transferred_cubes(spark, awkward).checkpoint()
    assert after.filter("doc_count <= 0").isEmpty()
    assert_same_rows(
        *(
            cube.groupBy(group_keys).agg(F.sum("doc_count")).collect()
            for cube in (after, before)
        )
    )
