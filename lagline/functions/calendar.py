"""Column expressions for the Swedish calendar. They work for any year and need no lookup table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagline.functions.basic import flag

# Weekday numbers start at Monday = 0.
FRIDAY, SATURDAY, SUNDAY = 4, 5, 6
# Weekday labels used in reports, starting with Monday.
DAY_NAMES = ("Lun", "Mar", "Mer", "Jeu", "Ven", "Sam", "Dim")

# Fixed-date public holidays. Dates are encoded as month * 100 + day.
FIXED_HOLIDAYS = (101, 106, 501, 606, 1224, 1225, 1226, 1231)
# Day offsets from Easter Sunday: Good Friday, Easter Monday, Ascension Day.
EASTER_HOLIDAYS = (-2, 1, 39)
# (weekday, start date, end date) for Midsummer Eve, Midsummer Day and All Saints' Day.
FLOATING_HOLIDAYS = ((FRIDAY, 619, 625), (SATURDAY, 620, 626), (SATURDAY, 1031, 1106))

# School breaks: ISO weeks for winter, spring, summer and autumn, and a date range for Christmas.
SCHOOL_BREAK_WEEKS = (9, 15, *range(24, 34), 44)
CHRISTMAS_BREAK = (1221, 108)

CALENDAR_FLAGS = ("est_weekend", "est_jour_ferie", "vacances_scolaires")


def _month_day(date: Column) -> Column:
    return F.month(date) * 100 + F.dayofmonth(date)


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter, the Sunday after the paschal full moon, using the Gauss-Lichtenberg algorithm."""
    century = F.floor(year / 100)
    metonic_year = year % 19
    lunar_correction = (
        F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25) + 15
    )
    full_moon_offset = (19 * metonic_year + lunar_correction) % 30
    days_after_equinox = full_moon_offset - F.floor(
        (full_moon_offset + F.floor(metonic_year / 11)) / 29
    )
    equinox = F.make_date(year, F.lit(3), F.lit(21))
    return F.next_day(F.date_add(equinox, days_after_equinox.cast("int")), "Sunday")


def is_weekend(day_of_week: Column) -> Column:
    """Return whether the weekday number is Saturday or Sunday."""
    return day_of_week.isin(SATURDAY, SUNDAY)


def is_public_holiday(date: Column) -> Column:
    """Return whether the date is a public holiday. Under Swedish law this includes every Sunday."""
    weekday = F.weekday(date)
    month_day = _month_day(date)
    is_holiday = (weekday == SUNDAY) | month_day.isin(*FIXED_HOLIDAYS)
    for holiday_weekday, start, end in FLOATING_HOLIDAYS:
        is_holiday |= (weekday == holiday_weekday) & month_day.between(start, end)
    return is_holiday | F.datediff(date, easter_sunday(F.year(date))).isin(
        *EASTER_HOLIDAYS
    )


def is_school_break(date: Column) -> Column:
    """Return whether the date falls in a school break."""
    start, end = CHRISTMAS_BREAK
    month_day = _month_day(date)
    return (
        F.weekofyear(date).isin(*SCHOOL_BREAK_WEEKS)
        | (month_day >= start)
        | (month_day <= end)
    )


def date_parts(date: Column) -> dict[str, Column]:
    """Return year, month, day and weekday (Monday = 0) expressions for `withColumns`."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.weekday(date),
    }


def calendar_flags(
    date: Column, day_of_week: Column | None = None
) -> dict[str, Column]:
    """Return 0/1 flags for weekend, public holiday and school break.

    If `day_of_week` is provided, the weekend flag is derived from it instead of `date`.
    """
    weekday = F.weekday(date) if day_of_week is None else day_of_week
    conditions = is_weekend(weekday), is_public_holiday(date), is_school_break(date)
    return dict(zip(CALENDAR_FLAGS, map(flag, conditions)))
