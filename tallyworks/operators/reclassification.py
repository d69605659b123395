"""Reclassify existing invoices using the current logins, countries and upload rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.domain import (
    DEFAULT_UPLOAD_POLICY,
    ENVOY_TYPE,
    UPLOADED_ENVOY_TYPE,
    UploadPolicy,
)
from tallyworks.operators import ingest
from tallyworks.operators.lookups import join_lookup

_OWNER_COLUMNS = ("team_member", "original_team_member")
FIELDS = (*_OWNER_COLUMNS, "country", "is_csv", "document_type", "is_reversal")


def reclassify(
    invoices: DataFrame,
    team_members: DataFrame,
    companies: DataFrame,
    policy: UploadPolicy = DEFAULT_UPLOAD_POLICY,
) -> DataFrame:
    """Rerun ingest classification on every invoice, saving its previous ``FIELDS`` in ``before``.

    The member currently mapped to the invoice's login becomes its original owner, which preserves
    any reassignment. If the login is unmapped, the owners are unchanged.
    """
    ingest.measure_lookups(team_members, companies)
    posted_type = F.when(F.col("document_type") == UPLOADED_ENVOY_TYPE, ENVOY_TYPE)
    df = (
        invoices.withColumn("before", F.struct(*FIELDS))
        .withColumn("document_type", posted_type.otherwise(F.col("document_type")))
        .drop("team_member", "country")
        .transform(join_lookup, ingest.logins(team_members), ingest.LOGIN_KEYS, "left")
        .withColumns(
            {"holder": F.col("team_member"), "team_member": F.col("before.team_member")}
        )
        .withColumns(_original_owner_updates(*_OWNER_COLUMNS, F.col("holder")))
    )
    if "last_rule" in invoices.columns:
        # Also update the saved pre-rule owners, since the next reassignment run starts from them.
        login_owner = F.when(F.isnotnull("last_rule"), F.col("holder"))
        updates = _original_owner_updates(
            "member_before_rules", "original_before_rules", login_owner
        )
        df = df.withColumns(updates)
    return (
        df.transform(ingest.enrich_country, companies)
        .transform(ingest.classify_work_type, companies, policy)
        .transform(ingest.flag_reversals)
        .select(*invoices.columns, "before")
    )


def _original_owner_updates(
    member_column: str, original_column: str, login_owner: Column
) -> dict[str, Column]:
    return {
        member_column: F.coalesce(
            F.when(F.isnull(original_column), login_owner), member_column
        ),
        original_column: F.when(
            F.isnotnull(original_column), F.coalesce(login_owner, original_column)
        ),
    }


def get_changed_values(reclassified: DataFrame) -> DataFrame:
    """Return one row per invoice and changed field, with the old and new values as strings."""
    stack_args = ", ".join(
        f"'{name}', string(before.{name}), string({name})" for name in FIELDS
    )
    stack_expr = (
        f"stack({len(FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)"
    )
    return (
        reclassified.selectExpr("invoice_id", "extraction_date", stack_expr)
        .filter("old_value IS DISTINCT FROM new_value")
        .select("invoice_id", "field_name", "extraction_date", "old_value", "new_value")
    )
