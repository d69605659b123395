"""Productivity cubes: each member's credit by slice, day, country and document type.

A *slice* is one extraction and one work type. Every metric is a sum over *entries*: an invoice is
an entry worth one credit, and a credit transfer is a pair of offsetting entries. The same
functions therefore build the cubes both before and after transfers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.domain import CREDIT_NOTE_TYPES, OTHER_COUNTRY, WORK_TYPES
from tallyworks.functions.dates import format_week_label
from tallyworks.functions.text import default_if_empty
from tallyworks.operators.frames import for_each_period, number_rows, union_all
from tallyworks.operators.rowwise import map_columns

SLICE_KEYS = ["extraction_date", "work_type"]
CELL_KEYS = ["team_member", "measure", "label"]
# Columns that attribute an invoice to a member's total, and dimensions that break that total down.
OWNERSHIP_COLUMNS = [
    "extraction_date",
    "week_start",
    "week_end",
    "is_csv",
    "team_member",
]
BREAKDOWN_COLUMNS = ["entry_date", "country", "document_type", "is_reversal"]
CORE_SLICES = 2
ENTRIES_PER_TASK = 100_000

# SQL expression for an entry's label in each measure; null if the measure excludes the entry.
MEASURES = {
    "total": "''",
    "country": "nullif(country, '')",
    "document_type": "nullif(document_type, '')",
    "reversal": "if(is_reversal, '', NULL)",
    "credit_note": "if(is_credit_note, '', NULL)",
}

_CUBE_SCHEMA = """
    extraction_date date, work_type string, entry_date date, team_member string, measure string,
    label string, doc_count bigint
"""


def extractions(invoices: DataFrame) -> DataFrame:
    """Return one row per extraction date, with its period and the work types present."""
    present_types = [
        F.when(F.bool_or(F.col("is_csv") == i), name)
        for i, name in enumerate(WORK_TYPES)
    ]
    return invoices.groupBy("extraction_date").agg(
        F.min("week_start").alias("week_start"),
        F.min("week_end").alias("week_end"),
        F.array_compact(F.array(*present_types)).alias("work_types"),
    )


def slices(extractions: DataFrame) -> DataFrame:
    """Return one row per slice with its extraction's period (at most three per calendar day)."""
    work_type = F.explode("work_types").alias("work_type")
    return extractions.select("extraction_date", work_type, "week_start", "week_end")


def preaggregate_invoices(invoices: DataFrame, *extra_columns: str) -> DataFrame:
    """Group invoices by all cube dimensions and store each group's row count in ``copies``.

    The functions in this module accept the result in place of raw invoices, so they share one scan.
    """
    dimensions = [
        "is_csv",
        "entry_date",
        "team_member",
        "country",
        "document_type",
        "is_reversal",
    ]
    return invoices.groupBy(
        "extraction_date", "week_start", "week_end", *dimensions, *extra_columns
    ).agg(F.count("*").alias("copies"))


def without_breakdown(invoices: DataFrame) -> DataFrame:
    """Set the breakdown columns to null so that the invoices pre-aggregate to totals."""
    dtypes = dict(invoices.dtypes)
    return invoices.withColumns(
        {name: F.lit(None).cast(dtypes[name]) for name in BREAKDOWN_COLUMNS}
    )


def to_invoice_entries(invoices: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each invoice, or pre-aggregated row, with a known work type to an entry."""
    credit = (
        F.col("copies") if "copies" in invoices.columns else F.lit(1).cast("bigint")
    )
    return invoices.filter(F.col("is_csv").between(0, len(WORK_TYPES) - 1)).select(
        "extraction_date",
        F.get(F.lit(list(WORK_TYPES)), "is_csv").alias("work_type"),
        "entry_date",
        "team_member",
        default_if_empty("country", OTHER_COUNTRY).alias("country"),
        "document_type",
        credit.alias("credit"),
        F.lit(True).alias("is_invoice"),
        (F.col("is_reversal") != 0).alias("is_reversal"),
        F.col("document_type").isin(*CREDIT_NOTE_TYPES).alias("is_credit_note"),
        *extra_columns,
    )


def filter_to_roster(frame: DataFrame, team_members: DataFrame) -> DataFrame:
    """Keep the rows whose member is on the roster, including former members.

    Call this on aggregated rows. If the roster is small enough to broadcast, Spark pushes the semi
    join down to the scan; otherwise a high-volume member's rows are combined before the shuffle.
    """
    return frame.join(team_members.select("team_member"), "team_member", "left_semi")


def explode_measures(
    entries: DataFrame, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Explode each entry into one row per ``measure`` and ``label`` that it contributes to."""
    pairs = [f"'{measure}', {MEASURES[measure]}" for measure in measures]
    stack_sql = f"stack({len(pairs)}, {', '.join(pairs)}) AS (measure, label)"
    return entries.selectExpr("*", stack_sql).filter("label IS NOT NULL")


def sum_credit_by_cell(measure_rows: DataFrame, *period_keys: str) -> DataFrame:
    """Sum the credit in each cell, grouped by slice and any finer-grained ``period_keys``."""
    return measure_rows.groupBy(*SLICE_KEYS, *period_keys, *CELL_KEYS).agg(
        F.sum("credit").alias("doc_count")
    )


def get_worked_days(entries: DataFrame, team_members: DataFrame) -> DataFrame:
    """Return the distinct dates in each slice on which a roster member has an invoice."""
    member_days = entries.select(*SLICE_KEYS, "entry_date", "team_member").distinct()
    return filter_to_roster(member_days, team_members).drop("team_member").distinct()


def build_zero_filled_cube(
    entries: DataFrame, team_members: DataFrame, periods: DataFrame
) -> DataFrame:
    """Build the cube for roster members, with a zero-filled 'total' for every member and period.

    ``periods`` contains slices for a weekly cube, or slices and entry dates for a daily one.
    """
    zero_rows = for_each_period(
        team_members.select("team_member"), periods
    ).withColumns({"measure": F.lit("total"), "label": F.lit(""), "credit": F.lit(0)})
    period_keys = [column for column in periods.columns if column not in SLICE_KEYS]
    cells = sum_credit_by_cell(
        union_all([explode_measures(entries), zero_rows]), *period_keys
    )
    return filter_to_roster(cells, team_members).select(cells.columns)


def build_day_and_week_cube(entries: DataFrame, team_members: DataFrame) -> DataFrame:
    """Build the non-zero daily and weekly (null ``entry_date``) cells for roster members.

    An entry contributes to up to ten cells, so this shuffles entries rather than cells. The output
    is clustered by extraction. The entries are read twice and should be pre-aggregated, because
    all of a member's entries in one extraction are processed by a single task.
    """
    labels = [f"{label} AS {measure}" for measure, label in MEASURES.items()]
    labelled = entries.selectExpr(
        *SLICE_KEYS, "entry_date", "team_member", "credit", *labels
    )
    sizes = (
        entries.groupBy("extraction_date").agg(F.count("*").alias("_size")).toArrow()
    )
    return map_columns(
        _repartition_by_size(filter_to_roster(labelled, team_members), sizes),
        _cells,
        _CUBE_SCHEMA,
    )


def _repartition_by_size(entries: DataFrame, sizes: pa.Table) -> DataFrame:
    """Assign extractions to contiguous partitions according to their row counts in ``sizes``.

    A member's entries within one extraction always stay in the same partition.
    """
    *offsets, total_rows = accumulate(sizes["_size"].to_pylist(), initial=0)
    offset_table = sizes.append_column("_start", pa.array(offsets, pa.int64()))
    extraction_ranges = entries.sparkSession.createDataFrame(offset_table)
    position = F.col("_start") + F.pmod(F.xxhash64("team_member"), "_size")
    return (
        entries.join(F.broadcast(extraction_ranges), "extraction_date")
        .select(
            *entries.columns, (position / ENTRIES_PER_TASK).cast("int").alias("_task")
        )
        .repartitionById(total_rows // ENTRIES_PER_TASK + 1, "_task")
        .drop("_task")
    )


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Aggregate a partition's entries into cells. Expects a label column named for each measure."""

    def sum_credit(table: pa.Table, *keys: str) -> pa.Table:
        groups = table.group_by([*SLICE_KEYS, "team_member", *keys], use_threads=False)
        return groups.aggregate([("credit", "sum")]).rename_columns(
            {"credit_sum": "credit"}
        )

    if not (input_batches := list(batches)):
        return
    entries = pa.Table.from_batches(input_batches)
    for measure in MEASURES:
        daily = sum_credit(
            entries.filter(entries[measure].is_valid()), measure, "entry_date"
        )
        rollups = [
            daily.filter(daily["entry_date"].is_valid()),
            sum_credit(daily, measure),
        ]
        cells = pa.concat_tables(rollups, promote_options="default")
        for batch in cells.filter(pc.not_equal(cells["credit"], 0)).to_batches():
            keys = batch.select([*SLICE_KEYS, "entry_date", "team_member"]).columns
            yield [
                *keys,
                pa.repeat(measure, len(batch)),
                batch[measure],
                batch["credit"],
            ]


def compute_slice_totals(
    entries: DataFrame, team_members: DataFrame, slices: DataFrame
) -> DataFrame:
    """Compute weekly credit, summed daily credit and quality counts for every member and slice."""
    dated_credit = F.when(F.col("entry_date").isNotNull(), F.col("credit"))
    metrics = {"weekly_total": F.sum("credit"), "daily_total": F.sum(dated_credit)}
    return _aggregate_on_grid(
        entries, for_each_period(team_members.select("team_member"), slices), metrics
    )


def compute_extraction_totals(
    entries: DataFrame, members: DataFrame, extractions: DataFrame
) -> DataFrame:
    """Compute credit (overall and by work type) and quality counts for every member and extraction.

    All columns of ``members`` and ``extractions`` are preserved.
    """
    metrics = {"total": F.sum("credit")} | {
        name: F.sum(F.when(F.col("work_type") == name, F.col("credit")))
        for name in WORK_TYPES
    }
    return _aggregate_on_grid(entries, for_each_period(members, extractions), metrics)


def _aggregate_on_grid(
    entries: DataFrame, grid: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    metrics = metrics | {
        "reversal_count": F.expr("sum(credit) FILTER (WHERE is_reversal)"),
        "credit_note_count": F.expr("sum(credit) FILTER (WHERE is_credit_note)"),
    }
    keys = [key for key in (*SLICE_KEYS, "team_member") if key in grid.columns]
    totals = entries.groupBy(*keys).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return grid.join(totals, keys, "left").fillna(0, list(metrics))


def build_credit_bridge(
    invoice_entries: DataFrame,
    transfers: DataFrame,
    team_members: DataFrame,
    slices: DataFrame,
) -> DataFrame:
    """Break down each member's total per slice into original credit, reassignments and transfers.

    ``invoice_entries`` are the entries after reassignment, each with its ``holder_before``.
    """
    reassigned_sql = "if(team_member <=> holder_before, 0, credit)"
    invoice_args = (
        "holder_before, 'held_before', credit, "
        f"team_member, 'reassigned_in', {reassigned_sql}, holder_before, 'reassigned_out', {reassigned_sql}"
    )
    transfer_args = (
        "to_member, 'credit_in', moved_weekly, from_member, 'credit_out', moved_weekly"
    )
    postings = union_all(
        frame.selectExpr(
            *SLICE_KEYS,
            f"stack({num_rows}, {stack_args}) AS (team_member, figure, credit)",
        )
        for frame, num_rows, stack_args in (
            (invoice_entries, 3, invoice_args),
            (transfers, 2, transfer_args),
        )
    )
    metrics = [
        "held_before",
        "reassigned_in",
        "reassigned_out",
        "credit_in",
        "credit_out",
    ]
    sums = [
        F.expr(f"sum(credit) FILTER (WHERE figure = '{name}') AS {name}")
        for name in metrics
    ]
    keys = [*SLICE_KEYS, "team_member"]
    total_sql = "{} + {} - {} + {} - {}".format(*metrics)
    return (
        for_each_period(team_members.select("team_member"), slices.select(*SLICE_KEYS))
        .join(postings.groupBy(*keys).agg(*sums), keys, "left")
        .fillna(0, metrics)
        .withColumn("total", F.expr(total_sql))
    )


def with_tier(slices: DataFrame, core_slices: int = CORE_SLICES) -> DataFrame:
    """Add ``tier``: 'core' for each work type's most recent slices, 'history' for the rest."""
    recency_rank = F.row_number().over(
        Window.partitionBy("work_type").orderBy(
            F.desc("week_start"), F.desc("extraction_date")
        )
    )
    return slices.withColumn(
        "tier", F.when(recency_rank <= core_slices, "core").otherwise("history")
    )


def week_index(tiered_slices: DataFrame, worked_days: DataFrame) -> DataFrame:
    """List the slices for the dashboard, each with a label and its number of worked days."""
    day_counts = worked_days.groupBy(*SLICE_KEYS).count()
    return tiered_slices.join(F.broadcast(day_counts), SLICE_KEYS, "left").select(
        *SLICE_KEYS,
        "week_start",
        "week_end",
        format_week_label("week_start", "week_end").alias("label"),
        F.coalesce("count", F.lit(1)).alias("working_days"),
        "tier",
    )


def get_facet_values(
    entries: DataFrame, team_members: DataFrame, *group_keys: str
) -> DataFrame:
    """Return the distinct countries and document types of roster invoices, by ``group_keys``."""
    facets = ["country", "document_type"]
    return (
        filter_to_roster(
            entries.select(*group_keys, "team_member", *facets).distinct(), team_members
        )
        .drop("team_member")
        .distinct()
        .unpivot(list(group_keys), facets, "facet", "facet_value")
        .filter("facet_value != ''")
        .distinct()
    )


def with_display_order(facet_values: DataFrame) -> DataFrame:
    """Add a 1-based sort position to the values of each facet."""
    return number_rows(facet_values, ["facet_value"], within=["facet"])


def filter_facets(entries: DataFrame, team_members: DataFrame) -> DataFrame:
    """Return the options for each dashboard filter, with their display order."""
    return with_display_order(get_facet_values(entries, team_members))
