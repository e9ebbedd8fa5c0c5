"""Date-as-text parsing over an ordered list of formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date formats, tried in this order; the first one that reads a
# value wins. Each may be followed by a time of day (HH:mm:ss or HH:mm),
# and the ISO date also by 'T' and a time.
DATE_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "d MMM yyyy",
    "MMM d, yyyy",
)

_TIME = r"( \d{2}:\d{2}(:\d{2})?)?"

# ISO dates, alone or with a time of day, need no format.
_ISO = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"
_ISO_MINUTES = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}\z"

# Each other format with the text shape it can read, so that a value costs one parse
# attempt instead of one per format. A failed attempt costs many times a good one. With slashes,
# a first number up to 12 can only be a month: if the date then is impossible, so is its reading day first.
_SHAPES: tuple[tuple[str, str], ...] = (
    (r"^\d{4}/\d{1,2}/\d{1,2}", "yyyy/M/d"),
    (r"^(0?\d|1[0-2])/\d{1,2}/", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/", "d/M/yyyy"),
    (r"^\d{1,2} ", "d MMM yyyy"),
    (r"^[A-Za-z]", "MMM d, yyyy"),
)

# Any accepted shape; values without one skip the parsers entirely.
DATE_SHAPE = (
    r"^(\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2})?)?"
    rf"|\d{{4}}/\d{{1,2}}/\d{{1,2}}{_TIME}"
    rf"|\d{{1,2}}/\d{{1,2}}/\d{{4}}{_TIME}"
    rf"|\d{{1,2}} [A-Za-z]{{3}} \d{{4}}{_TIME}"
    rf"|[A-Za-z]{{3}} \d{{1,2}}, \d{{4}}{_TIME})$"
)


def parse_datetime(col: Column | str) -> Column:
    """Parse text as a wall-clock timestamp (timestamp_ntz), or null.

    Impossible dates such as 31/02/2024 do not parse. The session time zone
    is used only to carry the wall-clock value and does not shift it.
    """
    c = F.col(col) if isinstance(col, str) else col
    timed = F.length(F.regexp_extract(c, _TIME + "$", 1))
    branches = None
    for shape, date in _SHAPES:
        attempt = (F.when(timed == 0, F.try_to_timestamp(c, F.lit(date)))
                   .when(timed == 6, F.try_to_timestamp(c, F.lit(f"{date} HH:mm")))
                   .otherwise(F.try_to_timestamp(c, F.lit(f"{date} HH:mm:ss"))))
        branches = F.when(c.rlike(shape), attempt) if branches is None else branches.when(c.rlike(shape), attempt)
    # Every date starts with a digit, or with three letters and a blank. Most other text so meets no pattern.
    no_date = (c >= ":") & (F.substring(c, 4, 1) != " ")
    return (F.when(no_date, F.lit(None).cast("timestamp_ntz"))
            .when(c.rlike(_ISO), c.try_cast("timestamp_ntz"))
            .when(c.rlike(_ISO_MINUTES), F.concat(c, F.lit(":00")).try_cast("timestamp_ntz"))
            .when(c.rlike(DATE_SHAPE), branches.cast("timestamp_ntz")))
