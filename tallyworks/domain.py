"""Domain definitions: ERP systems, document types, work types and business rules."""

from __future__ import annotations

from dataclasses import dataclass

EXPORT_FIELDS = (
    "document_type",
    "entry_date",
    "posting_date",
    "document_date",
    "user_id",
    "vendor_name",
    "supplier_number",
    "document_number",
    "company_code",
    "amount",
    "reference",
    "session_name",
    "payment_block",
)

# Source column header for each field, by ERP system. Not every system exports every field.
EXPORT_HEADINGS = {
    "SYS-A": {
        "document_type": "Document Type",
        "posting_date": "Posting Date",
        "document_date": "Document Date",
        "user_id": "User Name",
        "vendor_name": "Vendor Account: Name 1",
        "supplier_number": "Supplier",
        "document_number": "Document Number",
        "company_code": "Company Code",
        "amount": "Company Code Currency Value",
        "reference": "Reference",
        "session_name": "Session Name",
        "payment_block": "Payment Block",
    },
    "SYS-B": {
        "document_type": "Document type",
        "entry_date": "Entry Date",
        "posting_date": "Posting Date",
        "document_date": "Document Date",
        "user_id": "User Name",
        "vendor_name": "Text",
        "supplier_number": "Account",
        "document_number": "Document Number",
        "company_code": "Company Code",
        "amount": "Amount in Doc. Curr.",
        "reference": "Reference",
        "payment_block": "Payment block",
    },
    "SYS-C": {
        "document_type": "Document Type",
        "entry_date": "Entry Date",
        "posting_date": "Posting Date",
        "document_date": "Document Date",
        "user_id": "User name",
        "vendor_name": "Vendor Name 1",
        "supplier_number": "Vendor",
        "document_number": "Document Number",
        "company_code": "Company Code",
        "amount": "Amount in local currency",
        "reference": "Reference",
        "session_name": "Session name",
    },
    "SYS-D": {
        "document_type": "Document Type",
        "entry_date": "Entry Date",
        "posting_date": "Posting Date",
        "document_date": "Document Date",
        "user_id": "User name",
        "vendor_name": "Name 1",
        "supplier_number": "Supplier",
        "document_number": "Document Number",
        "company_code": "Company Code",
        "amount": "Amount in doc. curr.",
        "reference": "Reference",
        "session_name": "Session name",
        "payment_block": "Payment Block",
    },
    "UK": {
        "document_type": "Journal Entry Type",
        "posting_date": "Posting Date",
        "document_date": "Journal Entry Date",
        "user_id": "Journal Entry Created By",
        "vendor_name": "Supplier Name",
        "supplier_number": "Supplier",
        "document_number": "Journal Entry",
        "company_code": "Company Code",
        "amount": "Amount (Tran Cur.)",
        "reference": "Reference",
        "payment_block": "Item Payment Block",
    },
}
SYSTEMS = tuple(EXPORT_HEADINGS)

# All other systems fall back to the posting date when an export has no entry date column.
SYSTEM_WITH_OWN_ENTRY_DATE = "SYS-B"

# Recognized document types and their display labels in reports.
DOCUMENT_TYPE_LABELS = {
    "KR": "Supplier bill",
    "KG": "Supplier credit",
    "RE": "Bill against an order",
    "RB": "Bill against an order, series 48",
    "1H": "Received through the envoy",
    "1H-CSV": "Envoy document, loaded in bulk",
    "1P": "Between group companies",
    "ZP": "Paid by a payment run",
    "K1": "Supplier bill, other series",
    "KZ": "Paid by hand",
    "KA": "Other supplier entry",
    "ST": "Cancellation",
    "1R": "Cancelling entry",
}
ENVOY_TYPE = "1H"
UPLOADED_ENVOY_TYPE = "1H-CSV"
CREDIT_NOTE_TYPES = ("KG", "ST", "1R")
# These types are posted with a negative amount, so a positive one reverses an earlier document.
REVERSIBLE_TYPES = ("KR", "RE", "RB", ENVOY_TYPE, UPLOADED_ENVOY_TYPE)

# A work type's index is its code in the is_csv column.
WORK_TYPES = ("manual", "csv", "envoy")
MANUAL, BULK_UPLOAD, ENVOY = range(3)

OTHER_COUNTRY = "Other"
DEFAULT_DAILY_TARGET = 100
WORKING_DAYS_PER_WEEK = 5

HALF_DAY = "Half Day"
ABSENCE_TYPES = ("Holiday", "Sickness", "Other", HALF_DAY)
CALENDAR_ORIGIN = "calendar"
SHEET_ORIGIN = "weekly_overrides"

# Sheet names in the corrections workbook, and the first data row of each.
RULES_SHEET = "Overrides"
ABSENCES_SHEET = "Absences"
FIRST_DATA_ROW = {RULES_SHEET: 9, ABSENCES_SHEET: 2}

UNASSIGNED_OWNER = "Unassigned"
AGED_AFTER_DAYS = 5


@dataclass(frozen=True)
class UploadPolicy:
    """Global rules that classify a document as a bulk upload, in addition to per-company rules.

    Vendor patterns are case-insensitive regular expressions, matched anywhere in the vendor name.
    """

    session_names: tuple[str, ...] = ("BULKLOAD", "EDI_NIGHT")
    vendor_patterns: tuple[str, ...] = ("quorvex", "zelmira freight")


DEFAULT_UPLOAD_POLICY = UploadPolicy()
