"""Declarative schemas for the six lists exported from the shared mailbox."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MailboxList:
    """Schema of an exported list: target table, normalized header aliases and key columns."""

    name: str
    table: str
    aliases: dict[str, tuple[str, ...]]
    required: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """Column names of the target table."""
        *fields, updated_at = self.aliases
        return [
            *fields,
            *(["supplier_key"] if "sender_email" in fields else []),
            updated_at,
        ]


# Each field maps to its normalized header aliases in the exports, in order of precedence.
_UPDATED_AT_ALIASES = (
    "sourceupdatedat",
    "modified",
    "updated",
    "snapshotat",
    "lastauditat",
)
FOLDER_SUMMARY = MailboxList(
    name="SLA_Folder_Summary_FAST",
    table="folder_summary",
    aliases={
        "folder_path": ("folderpath", "folder"),
        "owner_name": ("owner", "ownerdisplay"),
        "open_count": ("opencount", "emailcount", "totalitemcount"),
        "unread_count": ("unreadcount", "unreademailcount", "unreaditemcount"),
        "oldest_received_at": ("oldestreceivedat", "oldestemailreceived"),
        "source_updated_at": _UPDATED_AT_ALIASES,
    },
    required=("folder_path",),
    key=("folder_path",),
)
FOLDER_HISTORY = MailboxList(
    name="SLA_Folder_Summary_Daily_History",
    table="folder_history",
    aliases={
        "snapshot_date": ("snapshotdate", "date"),
        "folder_path": ("folderpath", "folder"),
        "owner_name": ("owner", "ownerdisplay"),
        "open_count": ("opencount", "emailcount"),
        "unread_count": ("unreadcount", "unreademailcount"),
        "net_change": ("netchange", "netchangesincelastrun"),
        "source_updated_at": _UPDATED_AT_ALIASES,
    },
    required=("snapshot_date", "folder_path"),
    key=("snapshot_date", "folder_path"),
)
OWNER_WEEKS = MailboxList(
    name="SLA_Weekly_Owner_Summary",
    table="owner_weeks",
    aliases={
        "week_start": ("weekstart", "weekstartdate"),
        "week_end": ("weekend", "weekenddate"),
        "owner_name": ("owner", "ownerdisplay"),
        "open_count": ("opencount", "latestemailcount"),
        "folder_count": ("foldercount",),
        "start_count": ("startofweekemailcount", "startcount"),
        "net_change": ("netchangethisweek", "netchange"),
        "start_unread_count": ("startofweekunreadcount", "startunreadcount"),
        "unread_count": ("latestunreadcount", "unreadcount"),
        "net_unread_change": ("netunreadchangethisweek", "netunreadchange"),
        "last_snapshot_at": ("lastsnapshotat", "snapshotat"),
        "weekly_status": ("weeklystatus", "status"),
        "source_updated_at": _UPDATED_AT_ALIASES,
    },
    required=("week_start", "week_end", "owner_name"),
    key=("week_start", "owner_name"),
)
OPEN_EMAILS = MailboxList(
    name="SLA_Email_Tracker",
    table="open_emails",
    aliases={
        "email_key": ("emailkey", "itememailkey"),
        "received_at": ("receivedat",),
        "sender_email": ("senderemail", "from", "fromemail"),
        "sender_name": ("sendername", "fromname"),
        "subject": ("subject", "emailsubject"),
        "owner_name": ("owner", "ownerdisplay", "assignedto"),
        "folder_path": ("folderpath",),
        "sla_status": ("slastatus", "status"),
        "source_updated_at": _UPDATED_AT_ALIASES,
    },
    required=("received_at",),
    key=("email_key",),
)
ACTION_LOG = MailboxList(
    name="SLA_Action_Log",
    table="email_actions",
    aliases={
        "action_key": ("actionkey",),
        "email_key": ("emailkey", "itememailkey"),
        "received_at": ("receivedat",),
        "actioned_at": ("actionedat",),
        "sender_email": ("senderemail", "from", "fromemail"),
        "sender_name": ("sendername", "fromname"),
        "subject": ("subject", "emailsubject"),
        "owner_name": ("owner", "ownerdisplay", "actionedby"),
        "action_type": ("action", "actiondetectionmethod", "actiontype"),
        "folder_path": ("folderpath",),
        "source_updated_at": _UPDATED_AT_ALIASES,
    },
    required=("received_at", "actioned_at"),
    key=("action_key",),
)
FOLDER_AUDIT = MailboxList(
    name="SLA_Folder_Audit_State",
    table="folder_audit",
    aliases={
        "folder_path": ("folderpath", "folder"),
        "last_seen_at": ("lastseenat", "lastauditat", "lastsuccessat"),
        "oldest_received_at": ("oldestreceivedat", "oldestemailreceived"),
        "open_count": ("opencount", "openemailcountlastrun"),
        "source_updated_at": _UPDATED_AT_ALIASES,
    },
    required=("folder_path",),
    key=("folder_path",),
)

# Order matters: a file is assigned to the first list whose name appears in the file name.
LISTS = (
    FOLDER_SUMMARY,
    FOLDER_HISTORY,
    OWNER_WEEKS,
    OPEN_EMAILS,
    ACTION_LOG,
    FOLDER_AUDIT,
)
SUMMARY_LISTS = (FOLDER_SUMMARY, FOLDER_HISTORY, OWNER_WEEKS, FOLDER_AUDIT)
