"""Day-first ``dd.MM.yyyy`` date texts as DATE columns.

Report runs are requested with dates written day first. The lenient parser
behaves like a lenient ``dd.MM.yyyy`` date format: blanks before a field are
skipped, days and months out of range roll over into the next month or year,
and anything after the year is ignored. It is built from JVM-side string and
date functions, so it stays inside whole-stage code generation and a bad
text gives NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional blanks or tabs, day of 1-2 digits, '.', optional blanks, month of
# 1-2 digits, '.', optional blanks, a year of exactly four digits that is not
# followed by a fifth; anything after that is ignored.
LENIENT_PATTERN = r"^[ \t]*(\d{1,2})\.[ \t]*(\d{1,2})\.[ \t]*(\d{4})(?!\d)"
# Exactly two-digit day and month, four-digit year, nothing else.
STRICT_PATTERN = r"^\d{2}\.\d{2}\.\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(text: Column | str, lenient: bool = True) -> Column:
    """Parse ``dd.MM.yyyy`` text to DATE; NULL when it does not parse.

    Lenient: 1 January of the year, plus ``month - 1`` months, plus
    ``day - 1`` days (proleptic Gregorian), so ``31.02.2024`` is 2024-03-02,
    ``00.03.2024`` is 2024-02-29 and ``15.13.2024`` is 2025-01-15.
    Strict: only exact two-digit day and month and a real calendar date.
    """
    if not lenient:
        return parse_report_date_strict(text)
    t = _col(text)
    day = F.regexp_extract(t, LENIENT_PATTERN, 1).try_cast("int")
    month = F.regexp_extract(t, LENIENT_PATTERN, 2).try_cast("int")
    year = F.regexp_extract(t, LENIENT_PATTERN, 3).try_cast("int")
    first_of_year = F.make_date(F.when(t.rlike(LENIENT_PATTERN), year), F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(first_of_year, month - 1), day - 1)
    # Dates end with 9999; a roll-over past that day does not parse.
    return F.when(rolled <= F.lit(dt.date(9999, 12, 31)), rolled)


def parse_report_date_strict(text: Column | str) -> Column:
    """Parse text that is exactly ``dd.MM.yyyy`` and names a real day."""
    t = _col(text)
    return F.when(t.rlike(STRICT_PATTERN), F.try_to_date(t, "dd.MM.yyyy"))
