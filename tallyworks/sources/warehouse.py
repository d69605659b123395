"""A folder of Parquet tables with atomic multi-table commits.

Spark's overwrite mode can neither replace a table that it is reading nor update two tables
atomically. Every write therefore goes to a new folder, and a numbered manifest lists the folders
that make up each table::

    tables/invoices/version=v3f9.../extraction_date=2025-07-04/part-....parquet
    manifests/0000000007.json

A run that stops before writing its manifest has no visible effect. Files are never deleted. A
table that is not in the manifest is read from the warehouse's inputs, or from ``<name>.parquet``,
so a plain folder of input tables is also a valid warehouse.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, TypedDict

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import schemas
from tallyworks.errors import ConcurrentWriteError, NoInputError
from tallyworks.operators.frames import keep_last
from tallyworks.session import new_scratch_path
from tallyworks.sources.filesystem import Folder

log = logging.getLogger(__name__)

MIN_ROWS_PER_FILE = 20_000

_MAX_CONCURRENT_WRITES = 12
_COMMIT_LOCK = threading.Lock()


class _Table(TypedDict):
    columns: dict[str, str]
    folders: list[str]


@dataclass
class _Manifest:
    number: int = 0
    inputs: str | None = None
    tables: dict[str, _Table] = field(default_factory=dict)
    reports: dict[str, dict[str, Any]] = field(default_factory=dict)


class Warehouse:
    """The tables under ``root`` as of the latest commit, falling back to ``inputs`` for others."""

    def __init__(
        self, spark: SparkSession, root: str, inputs: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._manifest = self._latest_manifest()
        has_separate_inputs = (
            inputs and Folder(spark, inputs).qualified() != self.root.qualified()
        )
        inputs = inputs if has_separate_inputs else self._manifest.inputs
        self.inputs = Warehouse(spark, inputs) if inputs else None
        self._given: dict[str, DataFrame] = {}

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str | None, output_dir: str | None
    ) -> Warehouse:
        """Open the warehouse at ``output_dir``, or a new one in the shared scratch space."""
        return cls(spark, output_dir or new_scratch_path(spark), inputs=data_dir)

    def refresh(self) -> None:
        """Reload the latest manifest to pick up commits from other runs."""
        self._manifest, self._given = self._latest_manifest(), {}
        if self.inputs:
            self.inputs.refresh()

    def holds(self, name: str) -> bool:
        """Return whether the table has been committed to this warehouse."""
        return name in self._manifest.tables

    def has(self, name: str) -> bool:
        """Return whether the table exists in this warehouse or its inputs."""
        if self.holds(name):
            return True
        return (
            self.inputs.has(name)
            if self.inputs
            else self.root.exists(f"{name}.parquet")
        )

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a table. The ``partitions`` filter applies only to tables committed here."""
        if self.holds(name):
            return self._scan(name, self._manifest.tables[name], partitions)
        if self.inputs:
            return self.inputs.read(name)
        if name not in schemas.INPUT_TABLES or not self.has(name):
            raise NoInputError(f"there is no table {name}")
        return self.read_input(name)

    def read_input(self, name: str) -> DataFrame:
        """Read the original input table, ignoring commits to this warehouse; empty if missing."""
        if self.inputs:
            return self.inputs.read_or_empty(name)
        if name not in self._given:
            columns = schemas.get_stored_columns(name)
            file_name = f"{name}.parquet"
            if not self.root.exists(file_name):
                return self.empty(columns)
            reader = self.spark.read.schema(schemas.to_ddl(columns))
            self._given.setdefault(name, reader.parquet(self.root / file_name))
        return self._given[name]

    def read_own(
        self,
        name: str,
        columns: dict[str, str],
        partitions: Iterable[object] | None = None,
    ) -> DataFrame:
        """Read a table committed to this warehouse, ignoring the inputs; empty if not committed."""
        return self.read(name, partitions) if self.holds(name) else self.empty(columns)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read an input table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name)
            if self.has(name)
            else self.empty(schemas.get_stored_columns(name))
        )

    def empty(self, columns: dict[str, str]) -> DataFrame:
        """Return a DataFrame with the given columns that the optimizer knows to be empty."""
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def folders(self, name: str) -> list[str]:
        """Return the folders that hold the current files of a committed table or export."""
        return [
            self.root / f"tables/{name}/{f}"
            for f in self._manifest.tables[name]["folders"]
        ]

    def version(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table's files do, without reading rows."""
        if self.holds(name):
            return hashlib.sha256(
                str(self._manifest.tables[name]["folders"]).encode()
            ).hexdigest()
        if self.inputs or not self.has(name):
            return self.inputs.version(name) if self.inputs else ""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load(self.root / f"{name}.parquet")
        file_hash = F.xxhash64("path", "length", "modificationTime")
        return listing.agg(F.hex(F.bit_xor(file_hash))).first()[0] or ""

    def partition_versions(self, name: str) -> dict[str, str]:
        """Map each partition committed here to its latest version, using '' if unpartitioned."""
        return (
            _get_partition_versions(self._manifest.tables[name]["folders"])
            if self.holds(name)
            else {}
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced version folders, which a retention policy can delete between runs."""
        unused = []
        for name in self.root.matching("tables/*"):
            folders = self._manifest.tables[name]["folders"] if self.holds(name) else []
            in_use = {folder.partition("/")[0] for folder in folders}
            versions = self.root.matching(f"tables/{name}/version=*")
            unused += [
                self.root / f"tables/{name}/{v}" for v in versions if v not in in_use
            ]
        return unused

    def report(self, name: str) -> dict[str, Any]:
        """Return a step's most recently committed metrics, or an empty dict if there are none."""
        return self._manifest.reports.get(name, {})

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them atomically if the block and every write succeed."""
        base_manifest = self._manifest
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            transaction = Transaction(self, pool)
            yield transaction
            tables = {
                name: future.result() for name, future in transaction.writes.items()
            }
        self._commit(base_manifest, tables, transaction.reports)

    def _commit(
        self, base_manifest: _Manifest, tables: dict[str, _Table], reports: dict
    ) -> None:
        with _COMMIT_LOCK:
            latest = self._latest_manifest()
            has_conflict = any(
                latest.tables.get(t) != base_manifest.tables.get(t) for t in tables
            )
            manifest = _Manifest(
                number=latest.number + 1,
                inputs=self.inputs.root.qualified() if self.inputs else None,
                tables=latest.tables | tables,
                reports=latest.reports | reports,
            )
            path = f"manifests/{manifest.number:010d}.json"
            manifest_json = json.dumps(asdict(manifest))
            if has_conflict or not self.root.create_text(path, manifest_json):
                raise ConcurrentWriteError(
                    "another run committed first; run this one again"
                )
            self._manifest = manifest

    def _latest_manifest(self) -> _Manifest:
        name = self.root.last_matching("manifests/[0-9]*.json")
        if name is None:
            return _Manifest()
        return _Manifest(**json.loads(self.root.read_text(f"manifests/{name}")))

    def _scan(
        self, name: str, table: _Table, partitions: Iterable[object] | None
    ) -> DataFrame:
        folders = (
            table["folders"]
            if partitions is None
            else _prune_partition_folders(table["folders"], partitions)
        )
        if not folders:
            return self.empty(table["columns"])
        base_path = self.root / f"tables/{name}"
        reader = self.spark.read.schema(schemas.to_ddl(table["columns"])).option(
            "basePath", base_path
        )
        df = reader.parquet(*[f"{base_path}/{f}" for f in folders]).selectExpr(
            *table["columns"]
        )
        if name not in schemas.MERGE_ON_READ_KEYS or len(folders) == 1:
            return df
        merge_key, order_col = schemas.MERGE_ON_READ_KEYS[name]
        return keep_last(df, [merge_key], F.struct(order_col))


class Transaction:
    """A set of writes that commit atomically. Writes run concurrently, one per table."""

    def __init__(self, warehouse: Warehouse, pool: ThreadPoolExecutor) -> None:
        self.warehouse = warehouse
        self._pool = pool
        self._clustered: set[str] = set()
        self.version = f"version=v{uuid.uuid4().hex}"
        self.writes: dict[str, Future[_Table]] = {}
        self.reports: dict[str, dict[str, Any]] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Iterable[object] | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite a table, or only the given partitions; those missing from ``df`` are emptied.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by partition.
        """
        retained_folders: list[str] = []
        if partitions is not None:
            committed = self._committed_folders(name)
            retained_folders = sorted(
                set(committed) - set(_prune_partition_folders(committed, partitions))
            )
        if clustered:
            self._clustered.add(name)
        self._start(name, lambda: self._write(name, df, retained_folders))

    def replace_where(self, name: str, df: DataFrame, condition: Column) -> None:
        """Replace the rows of a small table that match ``condition``, keeping the rest."""
        if self.warehouse.holds(name):
            df = self.warehouse.read(name).filter(~condition).unionByName(df)
        self.replace(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a committed table, creating it if needed."""
        self._start(name, lambda: self._write(name, df, self._committed_folders(name)))

    def export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Replace a non-table output. ``write_fn`` is called with the new output folder."""

        def write_export() -> _Table:
            write_fn(self.warehouse.root / f"tables/{name}/{self.version}")
            return _Table(columns={}, folders=[self.version])

        self._start(name, write_export)

    def wait_for(self, name: str) -> None:
        """Block until the table's write finishes, re-raising any error."""
        self.writes[name].result()

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a table including its staged changes, blocking on any pending write."""
        if name not in self.writes:
            return self.warehouse.read(name, partitions)
        return self.warehouse._scan(name, self.writes[name].result(), partitions)

    def partition_versions(self, name: str) -> dict[str, str]:
        """Return a table's post-commit partition versions, blocking on any pending write."""
        if name not in self.writes:
            return self.warehouse.partition_versions(name)
        return _get_partition_versions(self.writes[name].result()["folders"])

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log a step's metrics and store them with the commit."""
        self.reports[name] = json.loads(json.dumps(metrics, default=str))
        log.info("%s: %s", name, self.reports[name])

    def _committed_folders(self, name: str) -> list[str]:
        table = self.warehouse._manifest.tables.get(name)
        return table["folders"] if table else []

    def _start(self, name: str, write_fn: Callable[[], _Table]) -> None:
        if name in self.writes:
            raise ValueError(f"{name} is already written in this transaction")
        inherit_job_group = inheritable_thread_target(self.warehouse.spark)
        self.writes[name] = self._pool.submit(inherit_job_group(write_fn))

    def _write(self, name: str, df: DataFrame, retained_folders: list[str]) -> _Table:
        root = self.warehouse.root
        folder = f"tables/{name}/{self.version}"
        # Metadata columns missing from the DataFrame are read back as null.
        columns = dict(df.dtypes) | schemas.METADATA_COLUMNS.get(name, {})
        if name not in schemas.PARTITIONING:
            df.write.parquet(root / folder)
            return _Table(columns=columns, folders=[*retained_folders, self.version])
        partition_col, _, is_clustered = schemas.PARTITIONING[name]
        output_df = df.withColumn(partition_col, get_partition_expr(name))
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        balanced_df = (
            output_df
            if is_clustered or name in self._clustered
            else output_df.hint("rebalance", partition_col)
        )
        balanced_df.write.partitionBy(partition_col).parquet(root / folder)
        new_folders = [
            f"{self.version}/{partition}"
            for partition in root.matching(f"{folder}/{partition_col}=*")
        ]
        return _Table(columns=columns, folders=retained_folders + new_folders)


def get_partition_expr(table: str) -> Column:
    """Return the expression that computes a row's partition value for the table."""
    column, derived_from, _ = schemas.PARTITIONING[table]
    return F.expr(derived_from or column)


def get_affected_partitions(table: str, df: DataFrame) -> list[object]:
    """Collect the distinct partition values in ``df``: dates or list names, so low cardinality."""
    return df.agg(F.collect_set(get_partition_expr(table))).first()[0]


def is_scan_clustered(table: str, scan_df: DataFrame) -> bool:
    """Return whether writing without a shuffle would average at least ``MIN_ROWS_PER_FILE``."""
    task_partitions = scan_df.select(
        F.spark_partition_id().alias("task"), get_partition_expr(table).alias("part")
    )
    rows_per_file = (
        task_partitions.groupBy("task", "part").count().agg(F.avg("count")).first()[0]
    )
    return (rows_per_file or 0) >= MIN_ROWS_PER_FILE


def _get_partition_versions(folders: list[str]) -> dict[str, str]:
    split_paths = (folder.partition("/") for folder in folders)
    return {
        partition.partition("=")[2]: version for version, _, partition in split_paths
    }


def _prune_partition_folders(
    folders: list[str], partitions: Iterable[object]
) -> list[str]:
    partition_values = set(map(str, partitions))
    return [
        folder for folder in folders if folder.rpartition("=")[2] in partition_values
    ]
