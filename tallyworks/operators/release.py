"""Pre-release data quality checks for the invoice detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import sum_or_zero
from tallyworks.functions.text import format_failed_checks


def run_release_checks(invoices: DataFrame, facet_values: DataFrame) -> DataFrame:
    """Return one row with the invoice detail's data quality metrics, failed checks and status."""

    def is_missing(column: str) -> Column:
        return F.isnull(column) | (F.col(column) == "")

    facet_counts = facet_values.agg(
        F.struct(
            F.count_if(F.col("facet") == "country").alias("country_facets"),
            F.count_if(F.col("facet") == "document_type").alias("doc_type_facets"),
        )
    )
    failed = format_failed_checks(
        no_rows=F.col("row_count") == 0,
        missing_ids=F.col("missing_ids") > 0,
        no_country_facets=F.col("country_facets") == 0,
        no_doc_type_facets=F.col("doc_type_facets") == 0,
    )
    metrics = invoices.agg(
        F.count("*").alias("row_count"),
        sum_or_zero("amount").alias("amount_total"),
        F.count_if(is_missing("reference") & is_missing("document_number")).alias(
            "missing_ids"
        ),
        F.count_if(is_missing("team_member")).alias("unassigned_rows"),
        F.count_if(is_missing("country")).alias("unknown_country_rows"),
    )
    return (
        metrics.withColumn("facets", facet_counts.scalar())
        .select(*metrics.columns, "facets.*")
        .withColumns(
            {"status": F.when(failed == "", "GREEN").otherwise("RED"), "failed": failed}
        )
    )
