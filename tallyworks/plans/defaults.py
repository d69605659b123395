"""Default reporting period and other plan parameters that callers can override."""

from datetime import date, datetime

from tallyworks.domain import UploadPolicy
from tallyworks.operators.dashboard import OverviewFilter
from tallyworks.operators.mailbox import Week

AS_OF = datetime(2025, 8, 1, 18)
EXTRACTION_DATE = date(2025, 7, 4)
RELOADED_DATES = (EXTRACTION_DATE, date(2025, 7, 11))
MAILBOX_WEEK = Week(date(2025, 7, 28), date(2025, 8, 1))
BACKLOG_FROM = date(2025, 4, 1)
BACKLOG_UNTIL = AS_OF.date()
FORECAST_AFTER = date(2025, 6, 6)
SCORE_EMAILS_FROM = date(2025, 7, 1)

INVOICE_SEARCH_TEXT, INVOICE_PAGE = "café", 2
EMAIL_SEARCH_TEXT = "reminder"

# The default upload policy plus a candidate vendor pattern under evaluation.
PROPOSED_UPLOAD_POLICY = UploadPolicy(
    vendor_patterns=(*UploadPolicy.vendor_patterns, "^zelmira [a-z ]+ (ltd|gmbh)")
)

_QUARTER_RANGE = (date(2025, 4, 1), date(2025, 6, 30))
OVERVIEW_SETTINGS = {
    "all": OverviewFilter(*_QUARTER_RANGE),
    "country": OverviewFilter(*_QUARTER_RANGE, country="Ostrevia"),
    "type": OverviewFilter(*_QUARTER_RANGE, work_types=("manual",), document_type="KR"),
    "both": OverviewFilter(*_QUARTER_RANGE, country="Ostrevia", document_type="KR"),
}

# Fictional sample values for the release denylist and log redaction.
DENIED_TOKENS = ("zq", "vantorix", "ombrel kest")
DENIED_FRAGMENTS = ("ledger-vault", ".corp.invalid")
LOG_REDACTIONS = {
    r"E:\Profiles\ovrana": "<USER_PROFILE>",
    r"VELDOMAR\ovrana": "<HOST_IDENTITY>",
    r"D:\Desk\pack": "<PACK_ROOT>",
    "VELDOMAR": "<HOST_IDENTITY>",
    "ovrana": "<HOST_IDENTITY>",
}
