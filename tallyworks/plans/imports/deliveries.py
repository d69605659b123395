"""Incremental ingestion of delivered files into the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import has_extension
from tallyworks.operators.frames import union_all
from tallyworks.operators.lookups import join_large, join_lookup
from tallyworks.session import materialize, run_concurrently
from tallyworks.sources import file_parts, handed_in, landing
from tallyworks.sources.snapshot_files import TEXT_FORMATS
from tallyworks.sources.warehouse import Transaction, Warehouse, get_affected_partitions

FILE_REGISTRY_TABLE = "landed_files"
RAW_TABLES = tuple(landing.FILE_IDENTITY_KEYS)


def land(
    warehouse: Warehouse,
    drop_dir: str | None = None,
    tables: Sequence[str] = RAW_TABLES,
) -> None:
    """Ingest and register the files in ``drop_dir``, or by default in the source file tables."""
    Delivery(warehouse, drop_dir, tables).commit()


class Delivery:
    """A batch of files to ingest from a folder, a DataFrame or, by default, the source file tables.

    Only unregistered files are read, so ingestion is idempotent. Files that target a table outside
    ``tables``, or are missing from ``announced`` when it is given, are deferred to a later run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        files: str | DataFrame | None = None,
        tables: Sequence[str] = RAW_TABLES,
        announced: DataFrame | None = None,
    ) -> None:
        self._warehouse, self._tables = warehouse, tables
        self._folder = files if isinstance(files, str) else None
        if self._folder:
            files = handed_in.from_folder(warehouse.spark, files)
        elif not files:
            files = handed_in.from_tables(
                {t: warehouse.read_or_empty(t) for t in handed_in.SOURCE_FILE_TABLES}
            )
        self._files = files
        self._earlier = warehouse.read_own(
            FILE_REGISTRY_TABLE, landing.FILE_REGISTRY_SCHEMA
        )
        new_files = handed_in.list_new_files(
            files if announced is None else announced, self._earlier
        )
        is_in_scope = F.isnull("table_name") | F.col("table_name").isin(*tables)
        self._new = materialize(
            landing.with_target_table(new_files).filter(is_in_scope)
        )

    @cached_property
    def receipts(self) -> DataFrame:
        """The file registry after this delivery, with each file's previous status in ``was``."""
        resolved = materialize(
            landing.resolve_file_status(self._earlier, self._new, self._records)
        )
        numbered = landing.assign_file_numbers(resolved)
        unnumbered = resolved.join(numbered.select("digest"), "digest", "left_anti")
        return materialize(
            union_all([numbered.withColumn("is_numbered", F.lit(True)), unnumbered])
        )

    def is_empty(self) -> bool:
        """Return whether there are no new files to ingest."""
        return self._new.isEmpty()

    def preview(self, table: str) -> DataFrame:
        """Return a raw table as it would be after the commit."""
        return (
            self._after(table)
            if self._warehouse.holds(table)
            else self._arriving(table)
        )

    def commit(self) -> None:
        """Update the raw tables and the file registry in one transaction."""
        if all(map(self._warehouse.holds, self._tables)) and self.is_empty():
            return
        with self._warehouse.transaction() as tx:
            tx.replace(
                FILE_REGISTRY_TABLE, self.receipts.select(*landing.FILE_REGISTRY_SCHEMA)
            )
            run_concurrently(
                tx.warehouse.spark, *[partial(self._stage, tx, t) for t in self._tables]
            )

    @cached_property
    def _records(self) -> DataFrame:
        files_to_read = self._new.filter("table_name IS NOT NULL")
        files, parts = self._files, {}
        for extension in self._large_formats(files_to_read):
            # Read large list exports by byte range so they need not fit in a single row or task.
            reader = TEXT_FORMATS[extension]
            is_large = _is_large_file(extension)
            lines = handed_in.read_folder_lines(
                self._warehouse.spark, self._folder, reader.SEPARATOR
            )
            lines = handed_in.fetch_file_contents(lines.filter(is_large), files_to_read)
            parts[extension] = join_lookup(
                reader.parts_of_lines(
                    lines.selectExpr("digest AS file", "split", "line")
                ),
                files_to_read.filter(is_large).selectExpr(
                    "digest AS file", "list_name", "file_size"
                ),
                ["file"],
            )
            files = files.filter(~is_large)
        return landing.read_records(
            landing.with_target_table(
                handed_in.fetch_file_contents(files, files_to_read)
            ),
            parts,
        )

    def _large_formats(self, files_to_read: DataFrame) -> list[str]:
        """Return the extensions of list exports too large for one task (folder sources only)."""
        if not self._folder:
            return []
        large_file_flags = files_to_read.agg(
            *[F.bool_or(_is_large_file(ext)) for ext in TEXT_FORMATS]
        ).first()
        return list(compress(TEXT_FORMATS, large_file_flags))

    def _stage(self, tx: Transaction, table: str) -> None:
        """Stage new rows, rewriting existing ones only if a file was superseded or renumbered."""
        entries = self._receipts_of(table)
        if not self._warehouse.holds(table):
            tx.append(table, self._arriving(table))
        elif not entries.filter(
            landing.is_newly_superseded() | landing.is_renumbered()
        ).isEmpty():
            superseded = entries.filter(landing.is_newly_superseded())
            partitions = (
                get_affected_partitions(table, superseded)
                if table == "erp_rows"
                else None
            )
            tx.replace(table, self._after(table, partitions), partitions)
        elif not entries.filter(landing.is_newly_current()).isEmpty():
            tx.append(table, self._arriving(table))

    def _receipts_of(self, table: str) -> DataFrame:
        entries = self.receipts.filter(F.col("table_name") == table)
        return entries.withColumn("folder", F.col("place"))

    def _arriving(self, table: str) -> DataFrame:
        return landing.build_raw_table_rows(table, self._records, self.receipts)

    def _after(self, table: str, partitions: list[object] | None = None) -> DataFrame:
        """Union the new rows with the rows retained from the table or the given partitions."""
        entries = self._receipts_of(table)
        join_keys = landing.FILE_IDENTITY_KEYS[table]
        superseded = entries.filter(landing.is_newly_superseded())
        retained = self._warehouse.read(table, partitions)
        if join_keys:
            retained = join_lookup(
                retained, superseded.select(*join_keys), join_keys, "left_anti"
            )
        elif not superseded.isEmpty():
            retained = retained.limit(0)
        if table == "change_files":
            renumbered = entries.filter(landing.is_renumbered()).select(
                *join_keys, "file_no"
            )
            retained = join_large(retained, renumbered, join_keys, "left")
            retained = retained.withColumn("file_id", F.coalesce("file_no", "file_id"))
        new_rows = self._arriving(table)
        return new_rows.union(retained.select(new_rows.columns))


def _is_large_file(extension: str) -> Column:
    return has_extension("file_name", extension) & (
        F.col("file_size") > file_parts.PART_BYTES
    )
