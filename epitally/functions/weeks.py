"""Column expressions for dates and the three week calendars used in surveillance data.

* A *Monday week* is calendar year * 100 + week. Week 1 starts on the year's first Monday and earlier days
  are week 0, so a week that spans a year boundary has two IDs. It is not the ISO week.
* A *Sunday week* follows the same rules but starts on Sunday.
* An *epiweek* runs from Sunday to Saturday and is never split at a year boundary. Week 1 contains 4 January.

The IDs share a format but differ (1 March 2020 is 202008, 202009 and 202010), so never join across calendars.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    dayofweek,
    dayofyear,
    greatest,
    lit,
    make_date,
    month,
    raise_error,
    sequence,
    substring,
    transform,
    weekday,
    when,
)

# The calendar has no year 0000.
_YEAR = r"^(?!0000)[0-9]{4}"
_LAST_WEEK_NUMBER = 53


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value


def _whole_weeks(days: Column) -> Column:
    return (days / 7).cast("int")


def parse_day(text: str | Column, strict: bool = False) -> Column:
    """Parse the date prefix of a string or timestamp, which must match ``yyyy-MM-dd`` exactly.

    Invalid input returns null, or fails the job if ``strict`` is set.
    """
    prefix = substring(_to_column(text).cast("string"), 1, 10)
    day = when(prefix.rlike(_YEAR + "-[0-9]{2}-[0-9]{2}"), prefix.try_cast("date"))
    if strict:
        return coalesce(day, raise_error(concat_ws(" ", lit("Not a day:"), prefix)))
    return day


def monday_of(day: str | Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def sunday_of(day: str | Column) -> Column:
    """Return the Sunday on or before ``day``."""
    return date_sub(day, dayofweek(day) - 1)


def monday_week(day: str | Column) -> Column:
    """Return the ID of the Monday week containing ``day``."""
    return F.year(day) * 100 + _whole_weeks(dayofyear(day) + 6 - weekday(day))


def sunday_week(day: str | Column) -> Column:
    """Return the ID of the Sunday week containing ``day``."""
    return F.year(day) * 100 + _whole_weeks(dayofyear(day) + 7 - dayofweek(day))


def epiweek_of(day: str | Column) -> Column:
    """Return the epiweek containing ``day``. The week's Wednesday determines its year."""
    wednesday = date_add(day, 4 - dayofweek(day))
    return F.year(wednesday) * 100 + _whole_weeks(dayofyear(wednesday) + 6)


def epiweek_start(epiweek: str | Column) -> Column:
    """Return the Sunday that starts a six-digit epiweek, or null if the week does not exist (e.g. 202153)."""
    epiweek_id = _to_column(epiweek)
    year = when(epiweek_id.between(100_000, 999_999), (epiweek_id / 100).cast("int"))
    first_sunday = sunday_of(make_date(year, lit(1), lit(4)))
    week_start = date_add(first_sunday, ((epiweek_id % 100 - 1) * 7).cast("int"))
    return when(F.year(date_add(week_start, 3)) == year, week_start)


def _parse_week(week_code: str | Column) -> tuple[Column, Column, Column]:
    """Parse an integer or string Monday week code into ``(is_valid, year, week)`` columns."""
    text = _to_column(week_code).cast("string")
    week = coalesce(substring(text, 5, 2).try_cast("int"), lit(0))
    is_valid = text.rlike(_YEAR + r"[0-9]{0,2}\z") & (week <= _LAST_WEEK_NUMBER)
    return is_valid, substring(text, 1, 4).try_cast("int"), week


def week_id_of(week_code: str | Column) -> Column:
    """Normalize any week code accepted by ``decode_week`` to a Monday week ID, or return null if it is invalid."""
    is_valid, year, week = _parse_week(week_code)
    return when(is_valid, year * 100 + week)


def decode_week(week_id: str | Column) -> Column:
    """Return the start date of a Monday week given as an integer or string, or null if it is invalid.

    The week number may be unpadded or omitted (week 0). Week 0 starts on or before 1 January, so both
    IDs of a week split at a year boundary map to the same date. Week 53 may start in the next year.
    """
    is_valid, year, week = _parse_week(week_id)
    day_in_week = date_add(
        make_date(year, lit(1), lit(1)), greatest(week * 7 - 1, lit(0))
    )
    return when(is_valid, monday_of(day_in_week))


def next_month_start(day: str | Column) -> Column:
    """Return the first day of the month after ``day``."""
    return date_add(F.last_day(day), 1)


def month_number(day: str | Column) -> Column:
    """Return a month index for ``day`` that is consecutive across years."""
    return F.year(day) * 12 + month(day)


def month_starts(first_day: str | Column, last_day: str | Column) -> Column:
    """Return an array of month start dates from ``first_day`` to ``last_day`` inclusive, or null if there are none."""
    start = next_month_start(date_sub(first_day, 1))
    max_offset = month_number(last_day) - month_number(start)
    # Use integer offsets: a date sequence depends on the session time zone and shifts where DST skips midnight.
    return when(
        max_offset >= 0,
        transform(sequence(lit(0), max_offset), lambda i: add_months(start, i)),
    )


def quarter_label(month_start: str | Column) -> Column:
    """Return a label such as ``Mar 2020`` for March, June, September and December, otherwise an empty string."""
    return when(
        month(month_start) % 3 == 0, date_format(month_start, "MMM yyyy")
    ).otherwise("")
