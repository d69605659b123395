"""Entry points for reports and jobs.

Each takes a session and ``data_dir`` (a directory of input tables or a warehouse) and returns a
DataFrame. Jobs also take ``output_dir``, the warehouse to commit to; if it is omitted, they write
to a new warehouse in the cluster's shared scratch space.
"""

from tallyworks.plans.corrections.jobs import (
    apply_calendar_changes,
    apply_credit_changes,
    intake_change_requests,
    purge_legacy_absences,
    quarantine_change_files,
    reassign_invoices,
    seed_absence_log,
    upsert_sheet_absences,
)
from tallyworks.plans.corrections.queries import (
    absence_calendar,
)
from tallyworks.plans.imports.jobs import (
    archive_plan,
    bootstrap_invoices,
    extract_select,
    import_deliveries,
    land_files,
    load_extractions,
    reclassify_history,
    reload_extraction,
    scan_workbooks,
    take_over_history,
)
from tallyworks.plans.imports.queries import (
    batch_profile,
    check_ledger,
    classify_invoices,
    conform_sources,
    import_ledger,
    import_row_outcomes,
    import_window,
    missing_systems,
    overlapping_extractions,
    reconcile_imports,
    unknown_doc_types,
    unknown_users,
    upload_rule_hits,
)
from tallyworks.plans.mailbox.queries import (
    approx_resolution_percentiles,
    assign_stable_keys,
    derive_supplier_keys,
    sla_backlog_aging,
    sla_backlog_history,
    sla_daily_history,
    sla_freshness,
    sla_load_actions,
    sla_load_open,
    sla_load_summaries,
    sla_oldest_open,
    sla_owner_summary,
    sla_recent_actions,
    sla_resolution_time,
    sla_search_open,
    sla_supplier_summary,
    sla_weekly_flow,
    sla_weekly_history,
    snapshot_faults,
)
from tallyworks.plans.predictions import (
    forecast_member_volume,
    predict_slow_emails,
    score_open_emails,
)
from tallyworks.plans.productivity.jobs import publish_marts
from tallyworks.plans.productivity.queries import (
    filter_facets,
    member_day_cube,
    member_week_cube,
    member_working_days,
    override_shortfalls,
    transfer_credit,
    transferred_cubes,
    week_index,
)
from tallyworks.plans.quality.jobs import contract_check, evolve_schema, redact_messages
from tallyworks.plans.quality.queries import (
    denylist_scan,
    file_hygiene_scan,
    text_hygiene_scan,
)
from tallyworks.plans.refresh.mailbox import mailbox_refresh
from tallyworks.plans.refresh.updates import republish_changes
from tallyworks.plans.summaries.jobs import export_detail_csv
from tallyworks.plans.summaries.queries import (
    all_weeks,
    approx_supplier_counts,
    country_breakdown,
    country_summary,
    daily_summary,
    doc_type_breakdown,
    doc_type_summary,
    invoice_aging,
    kpi_overview,
    latest_extraction,
    member_daily_performance,
    member_weekly_totals,
    register_views,
    system_summary,
    trend_weekly,
    weekly_summary,
)

__all__ = [
    "absence_calendar",
    "all_weeks",
    "apply_calendar_changes",
    "apply_credit_changes",
    "approx_resolution_percentiles",
    "approx_supplier_counts",
    "archive_plan",
    "assign_stable_keys",
    "batch_profile",
    "bootstrap_invoices",
    "check_ledger",
    "classify_invoices",
    "conform_sources",
    "contract_check",
    "country_breakdown",
    "country_summary",
    "daily_summary",
    "denylist_scan",
    "derive_supplier_keys",
    "doc_type_breakdown",
    "doc_type_summary",
    "evolve_schema",
    "export_detail_csv",
    "extract_select",
    "file_hygiene_scan",
    "filter_facets",
    "forecast_member_volume",
    "import_deliveries",
    "import_ledger",
    "import_row_outcomes",
    "import_window",
    "intake_change_requests",
    "invoice_aging",
    "kpi_overview",
    "land_files",
    "latest_extraction",
    "load_extractions",
    "mailbox_refresh",
    "member_daily_performance",
    "member_day_cube",
    "member_week_cube",
    "member_weekly_totals",
    "member_working_days",
    "missing_systems",
    "overlapping_extractions",
    "override_shortfalls",
    "predict_slow_emails",
    "publish_marts",
    "purge_legacy_absences",
    "quarantine_change_files",
    "reassign_invoices",
    "reclassify_history",
    "reconcile_imports",
    "redact_messages",
    "register_views",
    "reload_extraction",
    "republish_changes",
    "scan_workbooks",
    "score_open_emails",
    "seed_absence_log",
    "sla_backlog_aging",
    "sla_backlog_history",
    "sla_daily_history",
    "sla_freshness",
    "sla_load_actions",
    "sla_load_open",
    "sla_load_summaries",
    "sla_oldest_open",
    "sla_owner_summary",
    "sla_recent_actions",
    "sla_resolution_time",
    "sla_search_open",
    "sla_supplier_summary",
    "sla_weekly_flow",
    "sla_weekly_history",
    "snapshot_faults",
    "system_summary",
    "take_over_history",
    "text_hygiene_scan",
    "transfer_credit",
    "transferred_cubes",
    "trend_weekly",
    "unknown_doc_types",
    "unknown_users",
    "upload_rule_hits",
    "upsert_sheet_absences",
    "week_index",
    "weekly_summary",
]
