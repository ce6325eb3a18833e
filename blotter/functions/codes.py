"""Codes held as numbers or text: weapon codes, ZIP codes and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.util import as_col


def firearm_by_prefix(c: Column | str) -> Column:
    """Weapon code whose decimal text starts with 1 (15, 102, 1000; not 210).

    The station-join jobs' firearm rule. NULL is never a firearm.
    """
    return F.coalesce(as_col(c).cast("string").startswith("1"), F.lit(False))


def firearm_by_pattern(c: Column | str) -> Column:
    """Weapon code whose decimal text contains a 1 followed by two digits.

    The distance jobs' firearm rule: 102, 1000 and 2100 match, 15 and 210 do
    not. NULL is never a firearm.
    """
    return F.coalesce(as_col(c).cast("string").rlike(r"1[0-9]{2}"), F.lit(False))


def zip5(c: Column | str) -> Column:
    """First five characters of a ZIP text, so ZIP+4 becomes its 5-digit part."""
    return F.substring(as_col(c), 1, 5)


def integer_key(c: Column | str) -> Column:
    """Text read as an integer with surrounding spaces trimmed; else NULL.

    Used to join ZIP codes held as text on both sides: ``'90001'`` and
    ``' 90001'`` meet, ``'n/a'`` meets nothing.
    """
    return F.trim(as_col(c).cast("string")).try_cast("bigint")


def money_to_int(c: Column | str) -> Column:
    """Money text to whole units: ``'$33,887'`` gives 33887.

    Every ``$`` and ``,`` is removed, then the rest must be an integer;
    ``'---'``, ``'$12.50'`` and NULL give NULL.
    """
    return F.regexp_replace(as_col(c), r"[$,]", "").try_cast("int")
