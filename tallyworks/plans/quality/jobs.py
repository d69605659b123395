"""Jobs for release validation, log redaction and schema migration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.domain import SHEET_ORIGIN
from tallyworks.operators import cubes, redaction
from tallyworks.operators.release import run_release_checks
from tallyworks.plans import defaults
from tallyworks.sources.warehouse import Warehouse


def contract_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a release: the invoice detail must have rows, an ID on each row, and facet values.

    The metrics, status and names of failed checks are written to ``release_manifest``.
    A 'RED' result does not raise; it is returned just like a 'GREEN' one.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    invoices = warehouse.read("invoices")
    facets = cubes.get_facet_values(
        cubes.to_invoice_entries(invoices), warehouse.read("team_members")
    )
    with warehouse.transaction() as tx:
        tx.replace("release_manifest", run_release_checks(invoices, facets))
    return warehouse.read("release_manifest").drop("failed")


def redact_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    known_values: Mapping[str, str] = defaults.LOG_REDACTIONS,
) -> DataFrame:
    """Return the lines of all run logs with account names and absolute paths redacted.

    ``known_values`` maps each sensitive value to its placeholder. Logs that are not UTF-8 are
    recorded in ``undecodable_logs``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    logs = redaction.log_files(warehouse.read("raw_files"))
    with warehouse.transaction() as tx:
        tx.replace("undecodable_logs", logs.filter(F.isnull("text")).drop("text"))
    return redaction.redacted_lines(logs, known_values)


def evolve_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite invoices and absences with the current schema and return the added columns.

    Reading with the declared schema yields null for columns missing from older files. That is
    correct for ``original_team_member``. Absences without ``origin`` predate the calendar, so they
    are backfilled with the sheet origin.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    with warehouse.transaction() as tx:
        tx.replace("invoices", warehouse.read("invoices"))
        tx.replace(
            "absences", warehouse.read("absences").fillna({"origin": SHEET_ORIGIN})
        )
    invoices = warehouse.read("invoices").selectExpr(
        "'invoices' AS table_name",
        "invoice_id AS row_id",
        "original_team_member AS added_value",
    )
    absences = warehouse.read("absences").selectExpr(
        "'absences' AS table_name", "absence_id AS row_id", "origin AS added_value"
    )
    return invoices.unionByName(absences)
