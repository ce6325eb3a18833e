"""``Column`` builders shared by the analyses.

Every builder returns a native Spark expression, so the analyses stay inside
whole-stage code generation; none of them needs a Python worker.
"""

from blotter.functions.codes import (
    firearm_by_prefix,
    firearm_by_pattern,
    integer_key,
    money_to_int,
    zip5,
)
from blotter.functions.dates import (
    OCCURRENCE_FORMAT,
    occurrence_month,
    occurrence_time,
    occurrence_year,
    text_year,
)
from blotter.functions.labels import DAY_PARTS, DESCENT_LABELS, day_part, descent_label

__all__ = [
    "DAY_PARTS",
    "DESCENT_LABELS",
    "OCCURRENCE_FORMAT",
    "day_part",
    "descent_label",
    "firearm_by_pattern",
    "firearm_by_prefix",
    "integer_key",
    "money_to_int",
    "occurrence_month",
    "occurrence_time",
    "occurrence_year",
    "text_year",
    "zip5",
]
