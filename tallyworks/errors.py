"""Custom exceptions raised by jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager


class JobError(RuntimeError):
    """A job cannot continue; tables remain in their last committed state."""


class NoInputError(JobError):
    """A job's required input was not found."""


class IncompleteOutputError(JobError):
    """Staged output does not reconcile with its input and is therefore not committed."""


class ConcurrentWriteError(JobError):
    """Another run committed to the warehouse first."""


class UnreadableFileError(ValueError):
    """A submitted file cannot be read. The message is the failure reason recorded in receipts."""


@contextmanager
def input_faults_as_job_errors() -> Iterator[None]:
    """Re-raise a plan's ``raise_error`` failures as ``JobError``."""
    try:
        yield
    except Exception as error:
        # Match on the message, since Spark's exception type depends on the stage that failed.
        if match := re.search(r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE", str(error)):
            raise JobError(match[1]) from error
        raise
