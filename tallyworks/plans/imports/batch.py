"""A batch import of ERP exports, modelled as a pipeline of lazily built DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.operators import exports, ingest
from tallyworks.session import materialize
from tallyworks.sources.warehouse import Warehouse


class ImportBatch:
    """Stages for importing all extractions, or only ``dates_to_reload`` from their latest files.

    Set ``reused`` when several actions share the batch, so that file listing and selection are
    computed only once.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        dates_to_reload: Sequence[date] = (),
        policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
        reused: bool = False,
    ) -> None:
        self._reloaded = dates_to_reload
        self._warehouse = warehouse
        self._policy = policy
        self._reused = reused

    @classmethod
    def of_landed(
        cls,
        warehouse: Warehouse,
        selected_files: DataFrame,
        dates: list[date] | None,
        policy: UploadPolicy,
    ) -> ImportBatch:
        """Create a batch for files selected from the registry, reading only rows for ``dates``."""
        batch = cls(warehouse, policy=policy)
        batch.chosen = selected_files
        batch._rows = warehouse.read("erp_rows", dates and map(exports.as_named, dates))
        return batch

    @cached_property
    def _rows(self) -> DataFrame:
        rows = self._warehouse.read("erp_rows")
        return exports.filter_to_dates(rows, self._reloaded) if self._reloaded else rows

    @cached_property
    def team_members(self) -> DataFrame:
        """The team members and their logins."""
        return self._warehouse.read("team_members")

    @cached_property
    def companies(self) -> DataFrame:
        """The companies with their countries and upload rules."""
        return self._warehouse.read("companies")

    @cached_property
    def files(self) -> DataFrame:
        """All export files, with metadata parsed from their file names."""
        files = exports.list_files(self._rows)
        return materialize(files) if self._reused else files

    @cached_property
    def chosen(self) -> DataFrame:
        """The file selected for each extraction date and source system."""
        selected_files = exports.choose_files(
            self.files, prefer_incoming=bool(self._reloaded)
        )
        return materialize(selected_files) if self._reused else selected_files

    def latest_date(self) -> date | None:
        """Return the latest extraction date that has a usable file."""
        return self.chosen.agg(F.max("extraction_date")).first()[0]

    @cached_property
    def conformed(self) -> DataFrame:
        """Rows from the selected files, conformed to the common schema."""
        return ingest.conform(ingest.filter_to_chosen_files(self._rows, self.chosen))

    def parse_once(self) -> None:
        """Checkpoint the conformed rows so that downstream stages don't re-parse the raw cells."""
        self.conformed = materialize(
            self.conformed.selectExpr(*ingest.CONFORMED_COLUMNS)
        )

    @cached_property
    def team_rows(self) -> DataFrame:
        """The conformed rows posted by a team member."""
        return ingest.attribute_members(self.conformed, self.team_members)

    @cached_property
    def classified(self) -> DataFrame:
        """The team's rows with classification columns added."""
        return ingest.classify(
            self.conformed, self.team_members, self.companies, self._policy
        )

    @cached_property
    def windows(self) -> DataFrame:
        """The date range covered by each extraction."""
        return ingest.compute_windows_from_rows(self.team_rows)

    @cached_property
    def ledger(self) -> DataFrame:
        """The expected import ledger row for each extraction."""
        return ingest.compute_expected_ledger(self.team_rows, self.chosen)
