"""Credit attribution for a warehouse, exposed as lazily built DataFrames."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators import absences, cubes, transfers
from tallyworks.operators.frames import union_all
from tallyworks.operators.lookups import measure_known
from tallyworks.session import materialize, run_concurrently
from tallyworks.sources.warehouse import Warehouse, get_affected_partitions


class CreditAttribution:
    """Attributes credit to members from the stored invoices, roster, overrides and absences.

    ``scope`` is an optional predicate: only extractions with a matching invoice are included.
    """

    def __init__(self, warehouse: Warehouse, scope: Column | None = None) -> None:
        self.warehouse = warehouse
        self.team_members = warehouse.read("team_members")
        self._scope, self._is_reused = scope, False

    @classmethod
    def of_counts(cls, warehouse: Warehouse, counts: DataFrame) -> CreditAttribution:
        """Build from pre-aggregated invoices; transfers are computed once across Spark actions."""
        attribution = cls(warehouse)
        attribution.counted, attribution._is_reused = counts, True
        attribution.extractions = materialize(cubes.extractions(counts))
        return attribution

    @cached_property
    def invoices(self) -> DataFrame:
        """The stored invoices of the extractions in scope."""
        invoices = self.warehouse.read("invoices")
        if self._scope is None:
            return invoices
        dates = get_affected_partitions("invoices", invoices.filter(self._scope))
        return invoices.filter(F.col("extraction_date").isin(dates))

    @cached_property
    def counted(self) -> DataFrame:
        """The cube input: either the invoices or their pre-aggregated counts."""
        return self.invoices

    @cached_property
    def extractions(self) -> DataFrame:
        """The stored extractions with their periods and work types."""
        return materialize(cubes.extractions(self.counted))

    @cached_property
    def slices(self) -> DataFrame:
        """One row per stored extraction and work type present in it."""
        return cubes.slices(self.extractions)

    @cached_property
    def earned(self) -> DataFrame:
        """The credit entries from invoices, before transfers."""
        return cubes.to_invoice_entries(self.counted)

    @cached_property
    def overrides(self) -> DataFrame:
        """The stored credit overrides and their tombstones."""
        return self.warehouse.read_or_empty("credit_overrides")

    @cached_property
    def moves(self) -> DataFrame:
        """The credit transferred by each active override."""
        measure_roster = partial(measure_known, self.team_members)
        slices, _ = run_concurrently(
            self.warehouse.spark, lambda: self.slices, measure_roster
        )
        transfers_df = transfers.settle_transfers(
            self.earned, slices, self.team_members, self.overrides
        )
        return materialize(transfers_df) if self._is_reused else transfers_df

    @cached_property
    def credited(self) -> DataFrame:
        """The union of invoice and transfer credit entries."""
        return union_all([self.earned, transfers.to_transfer_entries(self.moves)])

    @cached_property
    def week_index(self) -> DataFrame:
        """The slices with their labels, days worked and tiers."""
        worked_days = cubes.get_worked_days(self.earned, self.team_members)
        return cubes.week_index(cubes.with_tier(self.slices), worked_days)

    def cube(self) -> DataFrame:
        """Build the daily and weekly cube after transfers. Expects pre-aggregated invoices."""
        transfer_entries = transfers.to_transfer_entries(self.moves)
        net_transfers = transfer_entries.groupBy(
            *transfer_entries.drop("credit").columns
        ).agg(F.sum("credit").alias("credit"))
        return cubes.build_day_and_week_cube(
            union_all([self.earned, net_transfers]), self.team_members
        )

    def totals(self, members: DataFrame | None = None) -> DataFrame:
        """Sum credit after transfers per extraction for ``members`` (default: the full roster)."""
        members = (
            self.team_members.select("team_member") if members is None else members
        )
        return cubes.compute_extraction_totals(self.credited, members, self.extractions)

    def with_working_days(self, df: DataFrame) -> DataFrame:
        """Add the member's absent and working days for each row's week."""
        return absences.with_working_days(df, self.warehouse.read_or_empty("absences"))
