"""Calendar expressions on wall-clock (``timestamp_ntz``) times.

Every expression here is built from date parts of the wall-clock value, so the
result never depends on the session time zone or on daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_crossed(start, end) -> Column:
    """Number of minute boundaries between two times (both truncated to the minute).

    10:00:59 to 10:01:01 gives 1 and 10:00:01 to 10:00:59 gives 0, which is the
    documented duration rule, not the number of whole elapsed minutes.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s))
    return (days.cast("long") * 1440
            + (F.hour(e) * 60 + F.minute(e)).cast("long")
            - (F.hour(s) * 60 + F.minute(s)).cast("long"))


def pickup_hour(ts) -> Column:
    """Hour of day, 0-23, as a long."""
    return F.hour(_col(ts)).cast("long")


def day_of_week_sun0(ts) -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("long")


def is_weekend(ts) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(ts)).isin(1, 7)


def month_index(ts) -> Column:
    """Months since year 0 of a time: ``year * 12 + month - 1``."""
    t = _col(ts)
    return F.year(t).cast("long") * 12 + F.month(t).cast("long") - 1


def month_of_text(ym) -> Column:
    """Months since year 0 of a ``YYYY-MM`` text (an error unless the month is 01 to 12)."""
    m = _col(ym)
    month = F.substring(m, 6, 2).cast("long")
    return (F.when(month.between(1, 12), F.substring(m, 1, 4).cast("long") * 12 + month - 1)
            .when(m.isNotNull(), F.raise_error(F.concat(F.lit("not a month: "), m)).cast("long")))


def in_month(ts, ym) -> Column:
    """True when ``ts`` lies in ``[first instant of ym, first instant of next month)``.

    NULL when either side is NULL, so a filter drops such rows.
    """
    return month_index(ts) == month_of_text(ym)


def month_text(ts) -> Column:
    """``YYYY-MM`` of a time, NULL for NULL."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))
