"""Date parsing rules shared by every recall feed.

Feeds mix several date spellings.  All rules here are plain Spark column
expressions (regex guards plus ``try_`` constructors), so they stay inside
whole-stage code generation and never raise on bad input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from safeplate.functions.text import with_value


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A real calendar date from integer parts, or null (never raises)."""
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(y >= 1, F.to_date(ts))


def parse_recall_date(col: Column | str) -> Column:
    """Parse the first 10 characters of a feed date.

    Formats are tried in order and the first that yields a real calendar
    date wins: exactly eight digits as ``yyyyMMdd``, ``yyyy-M-d``,
    ``M/d/yyyy``, ``d/M/yyyy``.  Anything else is null.
    """
    c = F.col(col) if isinstance(col, str) else col
    compact = r"^(\d{4})(\d{2})(\d{2})$"
    iso = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    slash = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

    def parsed(s: Column) -> Column:
        def grp(pattern: str, i: int) -> Column:
            return F.regexp_extract(s, pattern, i).try_cast("int")

        return F.coalesce(
            F.when(s.rlike(compact), _ymd(grp(compact, 1), grp(compact, 2), grp(compact, 3))),
            F.when(s.rlike(iso), _ymd(grp(iso, 1), grp(iso, 2), grp(iso, 3))),
            F.when(s.rlike(slash), _ymd(grp(slash, 3), grp(slash, 1), grp(slash, 2))),
            F.when(s.rlike(slash), _ymd(grp(slash, 3), grp(slash, 2), grp(slash, 1))),
        )

    return with_value(F.substring(c, 1, 10), parsed)


def date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` integer of a date or timestamp; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def _clock(iso: Column) -> Column:
    """ISO text as a timestamp without time zone, whatever the session's zone; null if there is no such time."""
    return iso.try_cast("timestamp_ntz")


def parse_legacy_notification_date(col: Column | str) -> Column:
    """Older EU worksheet date: ``yyyy-MM-dd`` with an optional ``HH:mm:ss``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"), _clock(c))


def parse_current_notification_date(col: Column | str) -> Column:
    """Current EU worksheet date: only ``dd-MM-yyyy HH:mm:ss``."""
    c = F.col(col) if isinstance(col, str) else col
    day_first = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}:\d{2}:\d{2})$"
    return F.when(c.rlike(day_first), _clock(F.regexp_replace(c, day_first, "$3-$2-$1 $4")))


def parse_alert_created(col: Column | str) -> Column:
    """UK alert creation time: a date or a date-time; a trailing ``Z`` is dropped, the clock kept."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(F.trim(c), r"Z$", "")
    known = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,9})?| \d{2}:\d{2}:\d{2})?$"
    return F.when(s.rlike(known), _clock(s))
