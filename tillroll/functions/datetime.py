"""Date and time expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of the report's local time: UTC-07:00 all year, no daylight saving.
REPORT_UTC_OFFSET_HOURS = -7


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """The reference date: a given date, or today."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def age_in_years(birth_date: str | Column, as_of: str | _dt.date | None = None) -> Column:
    """Calendar-year difference: year(as_of) - year(birth_date), ignoring
    whether the birthday has passed."""
    b = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    return (F.year(as_of_date(as_of)) - F.year(b)).cast("int")


def utc_to_fixed_offset(ts: str | Column, offset_hours: int = REPORT_UTC_OFFSET_HOURS) -> Column:
    """Wall time at a fixed UTC offset for a timestamp_ntz holding UTC wall time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t + F.make_dt_interval(hours=F.lit(offset_hours))
