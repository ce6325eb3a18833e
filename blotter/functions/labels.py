"""Category labels: descent codes and parts of the day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.util import as_col

# Victim descent codes of the report feed and their labels.
DESCENT_LABELS: dict[str, str] = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}

# Parts of the day by HHMM occurrence time: [start, end) bounds; anything
# outside the three ranges (including NULL) is Night.
DAY_PARTS: list[tuple[str, int, int]] = [
    ("Morning", 500, 1200),
    ("Afternoon", 1200, 1700),
    ("Evening", 1700, 2100),
]
NIGHT = "Night"


def descent_label(c: Column | str) -> Column:
    """Replace a descent code by its label; unknown codes pass unchanged.

    Codes compare exactly (a lower-case letter is not decoded); NULL stays NULL.
    """
    code = as_col(c)
    mapping = F.create_map(*[F.lit(x) for kv in DESCENT_LABELS.items() for x in kv])
    return F.coalesce(mapping[code], code)


def day_part(c: Column | str) -> Column:
    """Label an HHMM time with its part of the day. Minutes are not checked."""
    t = as_col(c)
    expr = None
    for label, lo, hi in DAY_PARTS:
        cond = (t >= lo) & (t < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)
