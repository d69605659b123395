"""Document aging metrics: days from document date to entry date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.domain import WORK_TYPES
from tallyworks.functions.numbers import rounded_ratio
from tallyworks.operators.ingest import DOCUMENT_KEYS

GROUP_KEYS = ["entry_month", "company_code", "work_type"]


def compute_document_ages(invoices: DataFrame) -> DataFrame:
    """Compute each document's ``age`` in days from its first row in its latest extraction.

    The age is 0 if the document date is after the entry date, and null if the document is undated.
    Each row with a null document number is treated as a separate document.
    """
    age_days = F.date_diff("entry_date", "document_date")
    ages_df = invoices.select(
        *DOCUMENT_KEYS,
        F.when(F.isnull("document_number"), F.col("invoice_id")).alias("own_id"),
        # Bitwise NOT reverses the sort order of the ids and, unlike negation, cannot overflow.
        F.struct("extraction_date", F.bitwise_not("invoice_id")).alias("precedence"),
        F.trunc("entry_date", "month").alias("entry_month"),
        "company_code",
        F.get(F.lit(list(WORK_TYPES)), "is_csv").alias("work_type"),
        F.when(age_days < 0, 0).otherwise(age_days).alias("age"),
    )
    latest_record = F.max_by(F.struct(*GROUP_KEYS, "age"), "precedence").alias(
        "counted"
    )
    return (
        ages_df.groupBy(*DOCUMENT_KEYS, "own_id").agg(latest_record).select("counted.*")
    )


def summarize_ages(documents: DataFrame) -> DataFrame:
    """Compute the mean, exact median, 90th percentile and maximum age per group.

    Statistics are computed from a histogram, so each group's task processes one row per distinct
    age, even when document volume is skewed towards one company.
    """
    histogram = documents.groupBy(*GROUP_KEYS, "age").agg(
        F.count("*").alias("documents"), F.count("age").alias("dated")
    )
    window = Window.partitionBy(*GROUP_KEYS)
    window_sums = {
        "up_to": F.sum("dated").over(window.orderBy("age")),
        "of": F.sum("dated").over(window),
    }

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to") >= percent * F.col("of"), F.col("age"))
        )

    mean_age = rounded_ratio(F.sum(F.col("dated") * F.col("age")), F.sum("dated"))
    return (
        histogram.withColumns(window_sums)
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("documents").alias("doc_count"),
            (F.sum("documents") - F.sum("dated")).alias("undated_count"),
            mean_age.alias("avg_age_days"),
            percentile(50).alias("median_age_days"),
            percentile(90).alias("p90_age_days"),
            F.max("age").alias("max_age_days"),
        )
    )
