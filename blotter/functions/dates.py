"""Occurrence-date parsing.

Report days arrive as text such as ``03/29/2012 12:00:00 AM``. Text that is
NULL, in another form (ISO), or names an impossible day (``02/30``, month 13)
parses to NULL rather than failing the job, so such rows stay countable as
their own "unknown date" group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.util import as_col

# Text form of the report feed's day columns (12-hour clock with AM/PM).
OCCURRENCE_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def occurrence_time(c: Column | str) -> Column:
    """Parse day text into a timestamp (session time zone); NULL if invalid."""
    return F.try_to_timestamp(as_col(c), F.lit(OCCURRENCE_FORMAT))


def occurrence_year(c: Column | str) -> Column:
    """Calendar year of a parsed day text, as int; NULL if the text is invalid."""
    return F.year(occurrence_time(c))


def occurrence_month(c: Column | str) -> Column:
    """Month (1-12) of a parsed day text; NULL if the text is invalid."""
    return F.month(occurrence_time(c))


def text_year(c: Column | str) -> Column:
    """Characters 7-10 of the day text, the year, taken without parsing.

    This is the cheap year test of the victim analyses: an impossible day of
    the right year still counts, while ISO text does not.
    """
    return F.substring(as_col(c), 7, 4)


def text_year_int(c: Column | str) -> Column:
    """:func:`text_year` as an int when it is four digits, else NULL."""
    y = text_year(c)
    return F.when(y.rlike(r"^[0-9]{4}$"), y.cast("int"))
