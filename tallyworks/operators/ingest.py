"""Transform raw export rows into invoices: conform, attribute, classify, filter and deduplicate.

Only tables keyed by date are always broadcast. Logins, companies and upload rules grow with the
office, so they go through the size check in ``join_lookup``. Logins and upload rules require a
shuffle to build, so they are checkpointed once and reused for that check and for every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks import domain
from tallyworks.domain import DEFAULT_UPLOAD_POLICY, UploadPolicy
from tallyworks.functions.dates import to_export_date
from tallyworks.functions.numbers import to_amount
from tallyworks.functions.text import (
    anchor_padded_pattern,
    trim,
    trim_to_empty,
    anchor_pattern,
)
from tallyworks.functions.values import built_once, complex_literal
from tallyworks.operators.exports import FILE_KEYS, system_lists
from tallyworks.operators.frames import keep_first, with_computed
from tallyworks.operators.lookups import join_lookup, once_per_frame, size_in_bytes
from tallyworks.schemas import INPUT_TABLES
from tallyworks.session import materialize, run_concurrently

CONFORMED_COLUMNS = [
    "row_id",
    "extraction_date",
    "source_system",
    *domain.EXPORT_FIELDS,
]
CLASSIFIED_COLUMNS = [
    *CONFORMED_COLUMNS,
    "team_member",
    "country",
    "is_csv",
    "is_reversal",
]
LOADED_COLUMNS = [
    *CLASSIFIED_COLUMNS[:2],
    "week_start",
    "week_end",
    *CLASSIFIED_COLUMNS[2:],
]

DOCUMENT_KEYS = ["source_system", "document_number", "supplier_number", "posting_date"]
LOGIN_KEYS = ["source_system", "user_id"]
SUPPLIER = ["company_code", "supplier_number"]


def filter_to_chosen_files(erp_rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Keep rows from the chosen files and add each file's source system and extraction date."""
    return erp_rows.join(F.broadcast(chosen), FILE_KEYS)


def conform(rows: DataFrame) -> DataFrame:
    """Convert rows with a ``source_system`` and raw ``cells`` to the common typed schema."""
    return clean_fields(pick_fields(rows))


def pick_fields(rows: DataFrame) -> DataFrame:
    """Replace ``cells`` with one string column per field, using the source system's headings."""
    headings_by_system = {
        system: [headings.get(field) for field in domain.EXPORT_FIELDS]
        for system, headings in domain.EXPORT_HEADINGS.items()
    }
    cell_exprs = {
        field: f"get(cells, int(array_position(_headings, _wanted[{index}])) - 1)"
        for index, field in enumerate(domain.EXPORT_FIELDS)
    }
    has_no_fallback = f"source_system = '{domain.SYSTEM_WITH_OWN_ENTRY_DATE}'"
    fallback = f"if({has_no_fallback}, NULL, {cell_exprs['posting_date']})"
    cell_exprs["entry_date"] = f"coalesce({cell_exprs['entry_date']}, {fallback})"
    expected = complex_literal(headings_by_system, "map<string, array<string>>")[
        F.col("source_system")
    ]
    return (
        with_computed(
            rows.withColumn("_wanted", expected), "_headings", F.col("cells.heading")
        )
        .selectExpr(
            "*", *[f"{expr}.cell_text AS {field}" for field, expr in cell_exprs.items()]
        )
        .drop("cells", "_headings", "_wanted")
    )


def clean_fields(rows: DataFrame) -> DataFrame:
    """Parse dates and amounts and strip spreadsheet artifacts from IDs. Bad values become null."""
    return rows.withColumns(_cleaned_fields())


@built_once
def _cleaned_fields() -> dict[str, Column]:
    user_id = F.replace(trim_to_empty("user_id"), F.lit("\N{NO-BREAK SPACE}"))
    return {
        "user_id": F.upper(F.regexp_replace(user_id, anchor_pattern("nan"), "")),
        "amount": to_amount(F.col("amount")),
        **{
            c: _clean_id(F.col(c))
            for c in ("document_number", "supplier_number", "company_code")
        },
        **{
            c: to_export_date(F.col(c))
            for c in ("entry_date", "posting_date", "document_date")
        },
    }


def _clean_id(raw_id: Column) -> Column:
    """Trim an ID and strip the '.0' suffix added when a spreadsheet treats it as a number."""
    is_missing = raw_id.contains("n") & raw_id.rlike(
        anchor_padded_pattern(r"(?:None|nan)(?:\.0)?")
    )
    return F.when(
        ~is_missing, F.regexp_extract(raw_id, r"(?sU)\A\s*+(.*(?=\.0\s*+\z)|.*\S|)", 1)
    )


@once_per_frame
def logins(team_members: DataFrame) -> DataFrame:
    """Map each login to its team member. Shared logins resolve to the name that sorts first."""
    exploded = team_members.select("team_member", F.inline("logins"))
    return materialize(
        exploded.groupBy(*LOGIN_KEYS).agg(F.min("team_member").alias("team_member"))
    )


def attribute_members(rows: DataFrame, team_members: DataFrame) -> DataFrame:
    """Keep rows posted under a team login and add the matching ``team_member``."""
    return join_lookup(rows, logins(team_members), LOGIN_KEYS)


def enrich_country(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the country of each row's company."""
    enriched = join_lookup(rows, _country_lookup(companies), ["company_code"], "left")
    return enriched.fillna({"country": domain.OTHER_COUNTRY})


def get_supplier_rules(companies: DataFrame) -> DataFrame:
    """Return one row per company upload rule. A null ``reference_prefix`` matches any reference."""
    exploded = companies.select("company_code", F.explode("upload_rules").alias("rule"))
    return exploded.filter("rule IS NOT NULL").select("company_code", "rule.*")


def with_prefixes(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``_prefixes``: the distinct upload rules for the row's company and supplier."""
    return join_lookup(rows, _prefixes(companies), SUPPLIER, "left")


def measure_lookups(team_members: DataFrame, companies: DataFrame) -> None:
    """Concurrently compute and cache the sizes of the lookup tables that ``classify`` joins."""
    run_concurrently(
        companies.sparkSession,
        lambda: size_in_bytes(logins(team_members)),
        lambda: size_in_bytes(_country_lookup(companies)),
        lambda: size_in_bytes(_prefixes(companies)),
    )


@once_per_frame
def _country_lookup(companies: DataFrame) -> DataFrame:
    return companies.select("company_code", "country")


@once_per_frame
def _prefixes(companies: DataFrame) -> DataFrame:
    # Aggregate to one row per company and supplier so overlapping rules cannot fan out the join.
    prefixes = F.collect_set(F.struct("reference_prefix")).alias("_prefixes")
    return materialize(get_supplier_rules(companies).groupBy(*SUPPLIER).agg(prefixes))


def has_prefix(rule: Column) -> Column:
    """Check whether a row's reference matches ``rule``, an element of its ``_prefixes``."""
    prefix = rule["reference_prefix"]
    return prefix.isNull() | trim("reference").startswith(prefix)


def policy_rules(policy: UploadPolicy) -> dict[tuple[str, str], Column]:
    """Return the match condition for each distinct policy rule, keyed by rule kind and text."""
    session = trim("session_name")
    vendor = F.lower("vendor_name")
    return {("session", name): session == name for name in policy.session_names} | {
        ("vendor", pattern): vendor.rlike(f"(?iu){pattern}")
        for pattern in policy.vendor_patterns
    }


def classify_work_type(
    rows: DataFrame, companies: DataFrame, policy: UploadPolicy = DEFAULT_UPLOAD_POLICY
) -> DataFrame:
    """Add ``is_csv`` and assign a separate document type to bulk-uploaded envoy documents."""
    is_uploaded = F.exists("_prefixes", has_prefix)
    for condition in policy_rules(policy).values():
        is_uploaded |= condition
    document_type = F.col("document_type")
    is_envoy = document_type == domain.ENVOY_TYPE
    work_type = F.when(is_uploaded, domain.BULK_UPLOAD).when(is_envoy, domain.ENVOY)
    type_override = F.when(
        is_envoy & (F.col("is_csv") == domain.BULK_UPLOAD), domain.UPLOADED_ENVOY_TYPE
    )
    return (
        with_prefixes(rows, companies)
        .withColumn("is_csv", work_type.otherwise(domain.MANUAL))
        .withColumn("document_type", type_override.otherwise(document_type))
        .drop("_prefixes")
    )


def flag_reversals(rows: DataFrame) -> DataFrame:
    """Add ``is_reversal``: 1 for a positive amount on a document type that is normally negative."""
    is_reversal = (F.col("amount") > 0) & F.col("document_type").isin(
        *domain.REVERSIBLE_TYPES
    )
    return rows.withColumn("is_reversal", F.when(is_reversal, 1).otherwise(0))


def classify(
    conformed: DataFrame,
    team_members: DataFrame,
    companies: DataFrame,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Filter to the team's rows and add the member, country, work type and reversal flag."""
    measure_lookups(team_members, companies)
    return (
        attribute_members(conformed, team_members)
        .transform(enrich_country, companies)
        .transform(classify_work_type, companies, policy)
        .transform(flag_reversals)
    )


def summarize_activity(conformed: DataFrame) -> DataFrame:
    """Compute the row count and entry date range per extraction, login and document type.

    Import windows, unknown users and unknown types are all derived from this small table, so an
    import scans the raw cells once for all three.
    """
    return conformed.groupBy("extraction_date", *LOGIN_KEYS, "document_type").agg(
        F.count("*").alias("row_count"),
        F.min("entry_date").alias("first_entry"),
        F.max("entry_date").alias("last_entry"),
    )


def compute_import_windows(team_activity: DataFrame) -> DataFrame:
    """Compute each extraction's import window from ``first_entry`` and ``last_entry``.

    An export that spans the full week before its extraction date is clipped to that week. A
    partial export uses its own entry date range.
    """
    return team_activity.groupBy("extraction_date").agg(*_window_bounds())


def _regular_week() -> tuple[Column, Column]:
    return F.date_sub("extraction_date", 7), F.date_sub("extraction_date", 1)


def _is_partial() -> Column:
    start, end = _regular_week()
    return (F.min("first_entry") > start) | (F.max("last_entry") < end)


def _window_bounds() -> list[Column]:
    start, end = _regular_week()
    return [
        F.when(_is_partial(), F.min("first_entry"))
        .otherwise(start)
        .alias("week_start"),
        F.when(_is_partial(), F.max("last_entry")).otherwise(end).alias("week_end"),
    ]


def compute_windows_from_rows(team_rows: DataFrame) -> DataFrame:
    """Compute import windows from row-level ``entry_date`` values."""
    date = F.col("entry_date")
    return compute_import_windows(
        team_rows.withColumns({"first_entry": date, "last_entry": date})
    )


def filter_to_window(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep rows entered within their extraction's import window and add the window bounds."""
    return rows.join(F.broadcast(windows), "extraction_date").filter(in_window())


def in_window() -> Column:
    """Check whether ``entry_date`` is between ``week_start`` and ``week_end``, inclusive."""
    # The null-safe comparison stops Spark from inferring a null check that would reparse every date.
    return F.expr("(entry_date >= week_start AND entry_date <= week_end) <=> true")


def deduplicate_documents(rows: DataFrame) -> DataFrame:
    """Keep the first row of each document within an extraction."""
    return keep_first(rows, ["extraction_date", *DOCUMENT_KEYS], "row_id")


def load(classified: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter classified rows to their window, deduplicate and project to the invoices schema."""
    deduplicated = deduplicate_documents(
        filter_to_window(classified, windows).selectExpr(*LOADED_COLUMNS)
    )
    return (
        deduplicated.withColumnRenamed("row_id", "invoice_id")
        .withColumn("original_team_member", F.lit(None).cast("string"))
        .selectExpr(*INPUT_TABLES["invoices"])
    )


def as_loaded_rows(invoices: DataFrame) -> DataFrame:
    """Project imported invoices to ``LOADED_COLUMNS``, keyed by their source ``row_id``."""
    return invoices.withColumnRenamed("invoice_id", "row_id").selectExpr(
        *LOADED_COLUMNS
    )


def ledger(windows: DataFrame, chosen: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build one audit row per imported extraction with its window, source systems and row count."""
    row_counts = invoices.groupBy("extraction_date").agg(
        F.count("*").alias("total_rows")
    )
    window_counts = windows.join(F.broadcast(row_counts), "extraction_date", "left")
    return _with_systems(window_counts.fillna({"total_rows": 0}), chosen)


def compute_expected_ledger(team_rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Compute, in a single pass, the ledger that loading these rows would produce.

    A window is either the regular week or covers every dated row, so documents are counted for
    both cases before it is known which applies.
    """
    documents = team_rows.groupBy("extraction_date", *DOCUMENT_KEYS).agg(
        F.min("entry_date").alias("first_entry"),
        F.max("entry_date").alias("last_entry"),
        F.bool_or(F.col("entry_date").between(*_regular_week())).alias("in_week"),
    )
    row_count = F.when(_is_partial(), F.count("first_entry")).otherwise(
        F.count_if("in_week")
    )
    window_counts = documents.groupBy("extraction_date").agg(
        *_window_bounds(), row_count.alias("total_rows")
    )
    return _with_systems(window_counts, chosen)


def _with_systems(window_counts: DataFrame, chosen: DataFrame) -> DataFrame:
    systems = chosen.groupBy("extraction_date").agg(*system_lists())
    return window_counts.join(F.broadcast(systems), "extraction_date").selectExpr(
        "extraction_date",
        "week_start",
        "week_end",
        "systems",
        "missing_systems",
        "total_rows",
    )


def ledger_of_classified(invoices: DataFrame) -> DataFrame:
    """Build the ledger for pre-classified invoices, which have no export files."""
    return invoices.groupBy("extraction_date").agg(
        F.min("week_start").alias("week_start"),
        F.min("week_end").alias("week_end"),
        *system_lists(),
        F.count("*").alias("total_rows"),
    )
