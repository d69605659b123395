"""Tests that commits are atomic, never delete files, and detect concurrent writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyworks.errors import ConcurrentWriteError, JobError, NoInputError
from tallyworks.session import CHECKPOINT_DIR, get_checkpoint_root
from tallyworks.sources.warehouse import Warehouse
from tests.support.checks import get_physical_plan, rows

DATES = [date(2025, 7, day) for day in (4, 11, 18)]


@pytest.fixture
def warehouse(spark, tables, out) -> Warehouse:
    instance = Warehouse(
        spark, out, inputs=tables(invoices=[{"extraction_date": d} for d in DATES])
    )
    with instance.transaction() as tx:
        tx.replace("invoices", instance.read("invoices"))
    return instance


def test_reopened_warehouse_reads_committed_and_input_tables(spark, warehouse, out):
    reopened = Warehouse(spark, out)
    assert reopened.holds("invoices") and reopened.read("invoices").count() == 3
    assert (
        not reopened.holds("team_members")
        and reopened.read("team_members").count() == 3
    )
    assert reopened.read("invoices").dtypes == warehouse.inputs.read("invoices").dtypes


@pytest.mark.parametrize("table", ["invoices", "member_slices"])
def test_missing_table_error_includes_table_name(spark, out, table):
    with pytest.raises(NoInputError, match=f"no table {table}"):
        Warehouse(spark, out).read(table)


def test_partition_overwrite_replaces_or_clears_only_listed_partitions(warehouse, out):
    folders_before = warehouse.folders("invoices")
    files_before = set(Path(out).rglob("*.parquet"))
    updated_df = warehouse.read("invoices", DATES[:1]).withColumn(
        "team_member", F.lit("Bo")
    )
    with warehouse.transaction() as tx:
        tx.replace("invoices", updated_df, partitions=DATES[:2])
    stored_rows = rows(warehouse.read("invoices"), "extraction_date", "team_member")
    assert stored_rows == [(DATES[0], "Bo"), (DATES[2], "Ada")]
    assert folders_before[2] in warehouse.folders("invoices")
    assert files_before < set(Path(out).rglob("*.parquet"))


def test_only_fully_replaced_versions_are_superseded(warehouse):
    first_version = warehouse.folders("invoices")[0].rpartition("/")[0]
    for dates, expected_folders in ((DATES[:2], []), (DATES[2:], [first_version])):
        with warehouse.transaction() as tx:
            tx.replace("invoices", warehouse.read("invoices", dates), partitions=dates)
        assert warehouse.superseded_folders() == expected_folders


def test_date_filter_prunes_partitions(warehouse):
    plan = get_physical_plan(
        warehouse.read("invoices").filter(F.col("extraction_date") == DATES[0])
    )
    assert "PartitionFilters: [isnotnull(extraction_date" in plan


def test_failed_write_aborts_transaction(spark, warehouse, out):
    with pytest.raises(Exception, match="lost"), warehouse.transaction() as tx:
        tx.replace("invoices", warehouse.read("invoices").limit(1))
        tx.replace(
            "other", spark.range(1).selectExpr("string(raise_error('lost')) AS value")
        )
    reopened = Warehouse(spark, out)
    assert reopened.read("invoices").count() == 3 and not reopened.has("other")


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse, out):
    second_writer = Warehouse(spark, out)
    third_writer = Warehouse(spark, out)
    with warehouse.transaction() as tx:
        tx.append("a", spark.range(1))
    with second_writer.transaction() as tx:
        tx.append("b", spark.range(2))
    with pytest.raises(ConcurrentWriteError), third_writer.transaction() as tx:
        tx.append("a", spark.range(3))
    assert [Warehouse(spark, out).read(name).count() for name in "ab"] == [1, 2]


def test_job_without_output_folder_defaults_to_checkpoint_root(spark, tables):
    root = Warehouse.for_job(spark, tables(), None).root.path
    assert root.startswith(get_checkpoint_root(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match=CHECKPOINT_DIR):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
