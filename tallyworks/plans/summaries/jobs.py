"""Jobs that export the stored invoices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import detail
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.warehouse import Warehouse


def export_detail_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the invoice detail as CSV files, sorted newest first when read in file name order.

    Overwrites the previous ``invoice_detail_csv`` export and returns the detail rows.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    invoices = warehouse.read("invoices")
    with warehouse.transaction() as tx:
        tx.export(
            "invoice_detail_csv", partial(write_csv, detail.newest_first(invoices))
        )
    return detail.detail(invoices)
