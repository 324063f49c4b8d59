"""Column expressions that parse elapsed-time text.

Event times arrive as the time since a fixed origin, written
``'D days HH:MM:SS'`` with an optional fraction (``'.000000000'``), e.g.
``'19 days 09:02:45.900'``.  The fraction is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# D, then 'day' or 'days', then HH:MM:SS with hours 00-23 and minutes,
# seconds 00-59, then an optional '.' and digits.  A day number of more than
# nine digits doesn't fit the parsed columns, so such text doesn't count as a time.
ELAPSED_PATTERN = r"^0*(\d{1,9}) days? ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d+)?\z"


def well_formed(col: Column) -> Column:
    """True when the text is an elapsed time with any number of days, also one that the parsed columns can't hold."""
    return F.coalesce(col.rlike(ELAPSED_PATTERN.replace(r"\d{1,9}", r"\d+")), F.lit(False))


def parses(col: Column) -> Column:
    """True when the text is a well-formed elapsed time."""
    return F.coalesce(col.rlike(ELAPSED_PATTERN), F.lit(False))


def elapsed_seconds(col: Column) -> Column:
    """86400*D + 3600*H + 60*M + S as a long; null when the text does not parse.

    One pattern match validates the text.  The fields are then cut at its two
    spaces and by position, which is far cheaper than extracting them by pattern.
    """
    hms = F.substring_index(col, " ", -1)
    parts = [F.substring_index(col, " ", 1), *(F.substring(hms, at, 2) for at in (1, 4, 7))]
    d, h, m, sec = (p.cast("long") for p in parts)
    return F.when(parses(col), d * 86400 + h * 3600 + m * 60 + sec)


# Day and hour follow from the seconds, so that Spark parses each text once for all columns.
def days_part(col: Column) -> Column:
    return F.floor(elapsed_seconds(col) / 86400).cast("int")


def hour_part(col: Column) -> Column:
    return F.floor(elapsed_seconds(col) % 86400 / 3600).cast("int")


def week_slot(days: Column) -> Column:
    """Days since the origin modulo 7 (0-6); not a calendar weekday."""
    return F.pmod(days, F.lit(7)).cast("int")


def time_columns(col_name: str = "tm_diff", with_week: bool = True) -> dict[str, Column]:
    """The parsed time columns added to a log: timestamp, days_diff, hour[, week]."""
    c = F.col(col_name)
    cols = {
        "timestamp": elapsed_seconds(c),
        "days_diff": days_part(c),
        "hour": hour_part(c),
    }
    if with_week:
        cols["week"] = week_slot(days_part(c))
    return cols
