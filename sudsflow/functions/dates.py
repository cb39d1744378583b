"""Date and timestamp parsing that never raises: bad text becomes NULL.

Day-first text is rewritten to ISO order with a regular expression and then
``try_cast``, which keeps the result independent of the session time zone and of
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_dmy_date(c: Column | str) -> Column:
    """Exactly dd/mm/yyyy -> date; anything else (two-digit year, junk, 31/02) -> NULL."""
    c = _col(c)
    iso = F.regexp_replace(c, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1")
    return F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), iso.try_cast("date"))


def parse_dmy_date(c: Column | str) -> Column:
    """Day/month/four-digit year, one or two digits for day and month."""
    c = _col(c)
    padded = F.regexp_replace(c, r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$", "000$1/000$2/$3")
    iso = F.regexp_replace(padded, r"^0*(\d{2})/0*(\d{2})/(\d{4})$", "$3-$2-$1")
    return F.when(c.rlike(r"^\s*\d{1,2}/\d{1,2}/\d{4}\s*$"), iso.try_cast("date"))


def parse_dmy_timestamp(c: Column | str) -> Column:
    """dd/mm/yyyy HH:MM:SS -> timestamp_ntz; otherwise NULL."""
    c = _col(c)
    pattern = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
    iso = F.regexp_replace(c, pattern, "$3-$2-$1 $4")
    return F.when(c.rlike(pattern), iso.try_cast("timestamp_ntz"))


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text -> timestamp_ntz, a trailing 'Z' or offset dropped without shifting."""
    return _col(c).try_cast("timestamp_ntz")
