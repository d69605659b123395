"""ERP export files: file name parsing, selection of the files to import, and archive planning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import SYSTEMS
from tallyworks.functions.dates import to_iso_date
from tallyworks.functions.text import first_matching_label, anchor_pattern
from tallyworks.operators.frames import keep_last, with_computed

FILE_KEYS = ["folder", "file_name"]
INCOMING = "incoming"

_EXPORT_NAME_PATTERN = "(?i)" + anchor_pattern(
    rf"({'|'.join(SYSTEMS)})_(\d\d)_(\d\d)_(\d{{4}})\.xlsx"
)
_EXPORT_FOLDER_PATTERN = anchor_pattern(f"{INCOMING}|archive/[^/]+/[^/]+")


def list_files(erp_rows: DataFrame) -> DataFrame:
    """Return one row per file with its row count and, if its name is valid, its system and date."""
    files = erp_rows.groupBy(*FILE_KEYS).agg(
        F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )
    return with_export_name(files)


def with_export_name(files: DataFrame) -> DataFrame:
    """Parse the system and date from ``SYSTEM_DD_MM_YYYY.xlsx``; both are null for other names."""
    system = F.upper(F.regexp_extract("file_name", _EXPORT_NAME_PATTERN, 1))
    return with_computed(files, "extraction_date", parse_extraction_date()).withColumn(
        "source_system", F.when(F.col("extraction_date").isNotNull(), system)
    )


def parse_extraction_date() -> Column:
    """Parse the extraction date from ``file_name``; null if it is not a valid export name."""
    file_name = F.col("file_name")
    date_str = F.when(
        file_name.rlike(_EXPORT_NAME_PATTERN),
        F.regexp_replace(file_name, _EXPORT_NAME_PATTERN, "$4-$3-$2"),
    )
    return to_iso_date(date_str)


def as_named(day: date) -> str:
    """Format a date as ``DD_MM_YYYY``, as used in export file names."""
    return f"{day:%d_%m}_{day.year:04d}"


def is_candidate() -> Column:
    """Check whether a file has a valid export name and is in the incoming or an archive folder."""
    # A single predicate on the computed date is not pushed below the file listing aggregation,
    # so it is evaluated once per file.
    return F.when(
        F.col("folder").rlike(_EXPORT_FOLDER_PATTERN), F.col("extraction_date")
    ).isNotNull()


def filter_to_dates(erp_rows: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Keep rows whose file name has one of a few dates. The filter is pushed down to the scan."""
    predicates = [F.col("file_name").contains(f"_{as_named(day)}.") for day in dates]
    return erp_rows.filter(reduce(or_, predicates))


def choose_files(
    files: DataFrame, prefer_incoming: bool = False, *extra_columns: str
) -> DataFrame:
    """Select one file per extraction date and system (at most five rows per calendar day).

    Archived files were imported earlier, so they take precedence unless a date is being corrected
    with incoming files. Ties are broken by folder and then file name, both descending.
    """
    is_preferred = (F.col("folder") == INCOMING) == F.lit(prefer_incoming)
    export_keys = ["extraction_date", "source_system"]
    candidates = files.filter(is_candidate()).select(
        *FILE_KEYS, *export_keys, *extra_columns
    )
    return keep_last(candidates, export_keys, F.struct(is_preferred, *FILE_KEYS))


def build_file_catalog(files: DataFrame, chosen_files: DataFrame) -> DataFrame:
    """List every file with its status: chosen, superseded or ignored."""
    chosen_flags = chosen_files.select(*FILE_KEYS, F.lit(True).alias("is_chosen"))
    status = first_matching_label(
        chosen=F.col("is_chosen"), superseded=is_candidate(), otherwise="ignored"
    )
    return files.join(F.broadcast(chosen_flags), FILE_KEYS, "left").select(
        *FILE_KEYS,
        "source_system",
        "extraction_date",
        status.alias("status"),
        "row_count",
    )


def system_lists() -> list[Column]:
    """Return aggregate expressions that list each group's present and missing source systems."""
    present = F.sort_array(F.collect_set("source_system"))
    missing = F.array_except(F.lit(sorted(SYSTEMS)), present)
    return [
        F.array_join(present, ",").alias("systems"),
        F.array_join(missing, ",").alias("missing_systems"),
    ]


def find_missing_exports(chosen_files: DataFrame) -> DataFrame:
    """Find the systems with no export on a date for which other systems have one."""
    missing = F.array_except(F.lit(list(SYSTEMS)), F.collect_set("source_system"))
    return chosen_files.groupBy("extraction_date").agg(
        F.explode(missing).alias("source_system")
    )


def plan_archive(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the incoming files for imported dates, each with its target archive folder."""
    imported_dates = F.broadcast(ledger.select("extraction_date"))
    target_folder = F.concat(
        F.lit("archive/"), F.date_format("extraction_date", "yyyy/MM")
    )
    return (
        files.join(imported_dates, "extraction_date", "left_semi")
        .withColumn("target_folder", target_folder)
        .groupBy("file_name", "extraction_date", "target_folder")
        .agg(
            F.bool_or(F.col("folder") == F.col("target_folder")).alias("replaces_copy"),
            F.bool_or(F.col("folder") == INCOMING).alias("is_incoming"),
        )
        .filter("is_incoming")
        .drop("is_incoming")
    )
