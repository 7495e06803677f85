"""Exceptions that callers are expected to handle."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError

FILES_CHANGED_MESSAGE = "Files changed during the load"


class TablegateError(Exception):
    """Base class for all tablegate exceptions."""


class UnreadableFeed(TablegateError):
    """An entire feed is unusable: its schema sheet or a header is invalid, or it has no files."""


class InvalidSchemaSheetError(UnreadableFeed):
    """A schema sheet is missing, declares an unknown type or has duplicate column names."""


class UnsupportedFormatError(TablegateError):
    """A path or table specifies an unsupported file format."""


class InvalidOption(TablegateError):
    """A feed's reader option or table format is unknown or has an invalid value."""


class JobFailed(TablegateError):
    """A load or rule suite ran to completion with at least one failure."""


class LoadInterrupted(TablegateError):
    """A load was cancelled. Every table remains consistent, at either its old or its new version."""


def describe_error(error: Exception) -> str:
    """Return a one-line error summary for reports, without query plans or stack traces."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return next(
        (line.strip() for line in message.splitlines() if line.strip()),
        type(error).__name__,
    )
