"""Column expressions for cleaning usage-record fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Services a switch reports; the raw column carries them in mixed case and
# sometimes with a leading blank.
SERVICES = ("voice", "sms", "data", "mms", "ussd")
MESSAGE_SERVICES = ("sms", "mms")
CALL_SERVICES = ("voice", "sms", "mms")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_service(service: Column | str = "service") -> Column:
    """Service code trimmed of blanks and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(service)))


def normalize_msisdn(number: Column | str) -> Column:
    """A phone number as plain digits.

    Every non-digit is removed, then one leading ``00`` (international
    prefix) is dropped; NULL when no digit remains. All written forms of a
    number, such as ``+999 001 234-56-78``, ``(999) 0012345678`` and
    ``009990012345678``, give ``9990012345678``.
    """
    digits = F.regexp_replace(_col(number), r"[^0-9]", "")
    stripped = F.regexp_replace(digits, r"^00", "")
    return F.when(stripped != "", stripped)


def event_date(ts: Column | str = "event_time") -> Column:
    """Calendar date of a local timestamp, as written."""
    return F.to_date(_col(ts))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def switch_of_file(source_file: Column | str = "source_file") -> Column:
    """Switch name of a CDR file name: the text between ``cdr_`` and the next ``_``."""
    return F.regexp_extract(_col(source_file), r"cdr_([^_]*)_", 1)
