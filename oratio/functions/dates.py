"""Calendar days from written or typed dates.

A written date is read in one of three shapes:

* ``YYYY-MM-DD``, optionally followed by a blank or ``T`` and a time of day
  with an optional UTC offset; the day is taken as written, with no time-zone
  conversion (``2020-01-02T23:30:00-05:00`` is 2020-01-02);
* ``DD.MM.YYYY``;
* ``MM/DD/YYYY``.

Anything else that is not missing, and any impossible day such as
``2019-02-30``, is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oratio.functions.missing import _col, is_missing

# Written date shapes: ISO day with optional time and offset, day.month.year,
# month/day/year.
ISO_DAY = r"^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
DOTTED_DAY = r"^(\d{2})\.(\d{2})\.(\d{4})\z"
SLASHED_DAY = r"^(\d{2})/(\d{2})/(\d{4})\z"


def _canonical_day(c: Column) -> Column:
    """The written day rewritten as YYYY-MM-DD, or NULL when no shape fits."""
    return (
        F.when(c.rlike(ISO_DAY), F.substring(c, 1, 10))
        .when(
            c.rlike(DOTTED_DAY),
            F.concat_ws("-", F.regexp_extract(c, DOTTED_DAY, 3), F.regexp_extract(c, DOTTED_DAY, 2),
                        F.regexp_extract(c, DOTTED_DAY, 1)),
        )
        .when(
            c.rlike(SLASHED_DAY),
            F.concat_ws("-", F.regexp_extract(c, SLASHED_DAY, 3), F.regexp_extract(c, SLASHED_DAY, 1),
                        F.regexp_extract(c, SLASHED_DAY, 2)),
        )
    )


def written_day(c: Column | str) -> Column:
    """The day of a date written in one of the accepted shapes, else NULL (missing tokens included)."""
    return _canonical_day(_col(c)).try_cast("date")


def parse_written_date(c: Column | str) -> Column:
    """The calendar day of a written date; NULL when missing or malformed.

    try_cast rejects impossible days (month 13, February 30) with NULL
    instead of failing the job.
    """
    c = _col(c)
    return F.when(~is_missing(c), _canonical_day(c).try_cast("date"))


def written_date_status(c: Column | str) -> Column:
    """'missing', 'ok' or 'malformed' for a written date."""
    c = _col(c)
    return (
        F.when(is_missing(c), F.lit("missing"))
        .when(_canonical_day(c).try_cast("date").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def calendar_day(c: Column | str) -> Column:
    """The calendar day of a typed date or wall-clock timestamp.

    A timestamp without time zone casts to its own day, so no session time
    zone can shift it.
    """
    return _col(c).cast("date")


def date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Day of month, month and year of a date."""
    c = _col(c)
    return F.dayofmonth(c), F.month(c), F.year(c)
