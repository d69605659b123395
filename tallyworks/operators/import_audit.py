"""Audit the rows an import loaded or dropped, and reconcile it with the stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.domain import DOCUMENT_TYPE_LABELS, ENVOY_TYPE, WORK_TYPES, UploadPolicy
from tallyworks.functions.text import first_matching_label
from tallyworks.operators import ingest
from tallyworks.operators.exports import FILE_KEYS, is_candidate
from tallyworks.operators.frames import global_window, union_all, with_computed
from tallyworks.operators.ingest import DOCUMENT_KEYS, LOGIN_KEYS, SUPPLIER
from tallyworks.operators.lookups import join_lookup
from tallyworks.operators.summaries import work_type_split
from tallyworks.session import materialize

BUSY_USER_ROWS = 10


def unknown_users(
    activity: DataFrame, team_members: DataFrame, min_rows: int = BUSY_USER_ROWS
) -> DataFrame:
    """Return user IDs with at least ``min_rows`` rows in a system and no matching team login."""
    return (
        activity.groupBy("extraction_date", *LOGIN_KEYS)
        .agg(
            F.sum(F.when(F.col("user_id") != "", F.col("row_count"))).alias("row_count")
        )
        .filter(F.col("row_count") >= min_rows)
        .join(ingest.logins(team_members), LOGIN_KEYS, "left_anti")
        .select("extraction_date", *LOGIN_KEYS, "row_count")
    )


def find_unknown_document_types(team_activity: DataFrame) -> DataFrame:
    """Return document types in the team's rows that have no report label."""
    return (
        team_activity.filter(~F.col("document_type").isin(*DOCUMENT_TYPE_LABELS))
        .groupBy("extraction_date", "document_type")
        .agg(F.sum("row_count").alias("row_count"))
    )


def upload_rule_hits(
    team_rows: DataFrame, companies: DataFrame, policy: UploadPolicy
) -> DataFrame:
    """Count total, exclusive and exclusive envoy matches for each distinct upload rule."""
    rule_keys = ["rule_kind", *SUPPLIER, "rule_text"]
    rules_type = f"array<struct<{', '.join(f'{name}: string' for name in rule_keys)}>>"

    def build_policy_rule(kind: str, text: str) -> Column:
        return F.struct(*map(F.lit, (kind, None, None, text)))

    def build_supplier_rule(prefix: Column) -> Column:
        return F.struct(F.lit("supplier"), *SUPPLIER, prefix)

    conditions = ingest.policy_rules(policy)
    matched = F.array(
        *[F.when(cond, build_policy_rule(*rule)) for rule, cond in conditions.items()]
    )
    prefixes = F.filter(F.ifnull("_prefixes", F.array()), ingest.has_prefix)[
        "reference_prefix"
    ]
    matched = F.concat(
        matched.cast(rules_type),
        F.transform(prefixes, build_supplier_rule).cast(rules_type),
    )
    hits = with_computed(
        ingest.with_prefixes(team_rows, companies), "met", F.array_compact(matched)
    )
    hits = hits.select(
        F.inline("met"), (F.size("met") == 1).alias("is_sole"), "document_type"
    )

    policy_rules = F.array(*[build_policy_rule(*rule) for rule in conditions]).cast(
        rules_type
    )
    all_rules = [
        team_rows.sparkSession.range(1).select(F.inline(policy_rules)),
        ingest.get_supplier_rules(companies)
        .select(F.lit("supplier"), "*")
        .toDF(*rule_keys),
    ]
    is_sole = F.col("is_sole")
    return (
        union_all([hits, *all_rules])
        .groupBy(*rule_keys)
        .agg(
            F.count(is_sole).alias("matched_rows"),
            F.count_if(is_sole).alias("sole_rows"),
            F.count_if(is_sole & (F.col("document_type") == ENVOY_TYPE)).alias(
                "envoy_rows"
            ),
        )
    )


def batch_profile(classified: DataFrame) -> DataFrame:
    """Count work types and reversals per extraction, before and after the import window filter.

    Counts within the window are reported at total, member and member-country grain.
    """
    extraction, member, country = keys = ["extraction_date", "team_member", "country"]
    metrics = ["total", *WORK_TYPES, "reversals"]
    daily_counts = materialize(
        classified.groupBy(*keys, "entry_date").agg(
            *work_type_split(), F.count_if(F.col("is_reversal") == 1).alias("reversals")
        )
    )
    sums = [F.sum(metric).alias(metric) for metric in metrics]
    grain = first_matching_label(
        total=F.grouping(member) == 1,
        member=F.grouping(country) == 1,
        otherwise="member_country",
    )
    filtered = (
        ingest.filter_to_window(
            daily_counts, ingest.compute_windows_from_rows(daily_counts)
        )
        .groupingSets([[extraction], [extraction, member], keys], *keys)
        .agg(grain.alias("grain"), *sums)
    )
    unfiltered = daily_counts.groupBy(extraction).agg(
        F.lit("before_window").alias("grain"), *sums
    )
    return union_all([filtered, unfiltered]).select(
        extraction, "grain", member, country, *metrics
    )


def count_row_outcomes(
    files: DataFrame, chosen: DataFrame, conformed: DataFrame, team_members: DataFrame
) -> DataFrame:
    """Count the raw rows per file that were loaded or were dropped at each import stage."""
    skipped_files = files.join(F.broadcast(chosen), FILE_KEYS, "left_anti").withColumn(
        "outcome",
        first_matching_label(superseded_file=is_candidate(), otherwise="ignored_file"),
    )
    rows = materialize(
        join_lookup(conformed, ingest.logins(team_members), LOGIN_KEYS, "left").select(
            "row_id",
            "extraction_date",
            "entry_date",
            *DOCUMENT_KEYS,
            F.col("team_member").isNotNull().alias("is_team"),
        )
    )
    export_keys = ["extraction_date", "source_system"]
    outcomes = _count_stage_outcomes(rows, export_keys).join(
        F.broadcast(chosen), export_keys
    )
    return union_all([skipped_files, outcomes]).select(
        *FILE_KEYS, "outcome", "row_count", "first_row_id"
    )


def _count_stage_outcomes(rows: DataFrame, export_keys: list[str]) -> DataFrame:
    windows = ingest.compute_windows_from_rows(rows.filter("is_team"))
    labeled_rows = rows.join(
        F.broadcast(windows), "extraction_date", "left"
    ).withColumn(
        "dropped_by",
        first_matching_label(
            not_team=~F.col("is_team"),
            no_entry_date=F.col("entry_date").isNull(),
            outside_window=~ingest.in_window(),
        ),
    )
    stage_counts = labeled_rows.groupBy(*export_keys, "dropped_by").agg(
        F.count("*").alias("rows"), F.min("row_id").alias("first_row")
    )
    # Only the first two rows per document are needed, so Spark prunes the rest before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("extraction_date", *DOCUMENT_KEYS).orderBy("row_id")
    )
    document_counts = (
        labeled_rows.filter("dropped_by IS NULL")
        .withColumn("copy_no", row_number)
        .filter("copy_no <= 2")
        .groupBy(*export_keys)
        .agg(
            F.count_if(F.col("copy_no") == 1).alias("documents"),
            F.min(F.when(F.col("copy_no") == 2, F.col("row_id"))).alias("first_repeat"),
        )
    )
    dropped = F.array(_outcome_struct(F.col("dropped_by"), "rows", "first_row"))
    valid = F.array(
        _outcome_struct(F.lit("loaded"), "documents", "first_row"),
        _outcome_struct(F.lit("duplicate"), "rows - documents", "first_repeat"),
    )
    return (
        stage_counts.join(F.broadcast(document_counts), export_keys, "left")
        .select(
            *export_keys,
            F.inline(F.when(F.col("dropped_by").isNull(), valid).otherwise(dropped)),
        )
        .filter("row_count > 0")
    )


def _outcome_struct(outcome: Column, row_count: str, first_row_id: str) -> Column:
    return F.struct(
        outcome.alias("outcome"),
        F.expr(row_count).alias("row_count"),
        F.expr(first_row_id).alias("first_row_id"),
    )


def reconcile(ledger: DataFrame, invoices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compare ledger and stored row counts per extraction, including any ``extra_aggs``."""
    stored = invoices.groupBy("extraction_date").agg(
        F.count("*").alias("stored_rows"),
        F.min("entry_date").alias("first_entry"),
        F.max("entry_date").alias("last_entry"),
        *extra_aggs,
    )
    expected = ledger.select(
        "extraction_date",
        "week_start",
        "week_end",
        F.col("total_rows").alias("ledger_rows"),
    )
    in_ledger = F.col("ledger_rows").isNotNull()
    status = first_matching_label(
        no_ledger=~in_ledger,
        match=F.col("ledger_rows") == F.col("stored_rows"),
        not_stored=F.col("stored_rows") == 0,
        otherwise="differs",
    )
    # A global window is safe here because there is only one row per date.
    latest_date = F.max(F.when(in_ledger, F.col("extraction_date"))).over(
        global_window()
    )
    return (
        expected.join(stored, "extraction_date", "full")
        .fillna({"stored_rows": 0})
        .withColumns(
            {
                "status": status,
                "is_latest": F.col("extraction_date").eqNullSafe(latest_date),
            }
        )
    )


def find_overlapping_documents(invoices: DataFrame) -> DataFrame:
    """Return documents stored under multiple extractions, which reports double-count."""
    # Overlaps are rare, so find candidates first by an 8-byte hash, which is cheap to shuffle.
    # Hash collisions only add false positives, which the exact grouping below removes.
    rows = invoices.filter("document_number IS NOT NULL").withColumn(
        "digest", F.xxhash64(*DOCUMENT_KEYS)
    )
    digests = rows.groupBy("digest").agg(
        (F.min("extraction_date") < F.max("extraction_date")).alias("is_repeated")
    )
    repeated_digests = materialize(digests.filter("is_repeated").select("digest"))
    return (
        join_lookup(rows, repeated_digests, ["digest"], "left_semi")
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.count_distinct("extraction_date").alias("extraction_count"),
            F.min("extraction_date").alias("first_extraction"),
            F.max("extraction_date").alias("last_extraction"),
            F.count("*").alias("row_count"),
            F.count_distinct("team_member").alias("member_count"),
        )
        .filter("extraction_count > 1")
    )
