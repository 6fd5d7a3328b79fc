"""Time helpers: local business time, working hours and periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetline.functions.casts import _col
from facetline.settings import LOCAL_ZONE


def local_time(c, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant (with or without zone)."""
    c = _col(c)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c.cast("timestamp_ntz"))


def local_date(c, zone: str = LOCAL_ZONE) -> Column:
    """Business date in ``zone`` of a UTC instant."""
    return F.to_date(local_time(c, zone))


def completed_years(birth, as_of) -> Column:
    """Whole years from ``birth`` to ``as_of`` (29 February handled as a calendar)."""
    return F.timestamp_diff("YEAR", _col(birth).cast("timestamp"), _col(as_of).cast("timestamp"))


# Seconds from the spreadsheet day-serial origin (1899-12-30) to the Unix epoch.
SERIAL_EPOCH_OFFSET = 2209161600


def serial_to_timestamp(c, dtype: str = "timestamp") -> Column:
    """Spreadsheet day serials (days since 1899-12-30, fraction = time of day)
    to UTC timestamps rounded half-even to the second, or to dates."""
    seconds = F.bround(_col(c).cast("double") * F.lit(86400.0)) - F.lit(SERIAL_EPOCH_OFFSET)
    ts = F.timestamp_seconds(seconds.cast("bigint"))
    if dtype == "timestamp":
        return ts
    # UTC wall clock, whatever the session time zone.
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts)
    return F.to_date(wall) if dtype == "date" else wall
