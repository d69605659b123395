"""Streaming jobs that update the warehouse as files arrive in an input table or folder.

Each produces the same tables as its batch counterpart, regardless of how the input is ordered or
batched. No watermark is used, because late corrections must always be applied.
"""

from tallyworks.streaming.change_logs import (
    stream_calendar_changes,
    stream_credit_changes,
)
from tallyworks.streaming.deliveries import stream_deliveries
from tallyworks.streaming.extractions import stream_extractions
from tallyworks.streaming.mailbox import stream_owner_throughput, stream_sla_snapshots

__all__ = [
    "stream_calendar_changes",
    "stream_credit_changes",
    "stream_deliveries",
    "stream_extractions",
    "stream_owner_throughput",
    "stream_sla_snapshots",
]
