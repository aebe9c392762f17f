"""Calendar expressions: parts, names, seasons and US federal holidays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolstat.presets import DAY_NAMES, SEASONS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_index(c) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(_col(c))


def day_name(c) -> Column:
    """Full English day name, built from the weekday index so it never
    depends on the JVM locale."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    idx = weekday_index(c)
    return F.when(idx.isNotNull(), F.element_at(names, idx + 1))


def month_name(c) -> Column:
    """Full English month name."""
    names = F.array(*[F.lit(n) for n in (
        "January", "February", "March", "April", "May", "June", "July",
        "August", "September", "October", "November", "December")])
    m = F.month(_col(c))
    return F.when(m.isNotNull(), F.element_at(names, m))


def season_of_month(m, labels=SEASONS) -> Column:
    """Winter (Dec-Feb), Spring (Mar-May), Summer (Jun-Aug), Fall (Sep-Nov)."""
    m = _col(m)
    winter, spring, summer, fall = labels
    return (F.when(m.isin(12, 1, 2), F.lit(winter))
            .when(m.isin(3, 4, 5), F.lit(spring))
            .when(m.isin(6, 7, 8), F.lit(summer))
            .when(m.isin(9, 10, 11), F.lit(fall)))


def calendar_columns(ts="ts", season_labels=SEASONS) -> dict[str, Column]:
    """Calendar attributes of a timestamp; a NULL time gives NULL in all."""
    t = _col(ts)
    dow = weekday_index(t)
    return {
        "year": F.year(t),
        "quarter": F.quarter(t),
        "month": F.month(t),
        "month_name": month_name(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "day_of_week": dow,
        "day_name": day_name(t),
        "is_weekend": dow >= 5,
        "season": season_of_month(F.month(t), season_labels),
    }


def _fixed_holiday(d: Column, juneteenth_from: int) -> Column:
    m, day = F.month(d), F.dayofmonth(d)
    return (((m == 1) & (day == 1))
            | ((m == 6) & (day == 19) & (F.year(d) >= juneteenth_from))
            | ((m == 7) & (day == 4))
            | ((m == 11) & (day == 11))
            | ((m == 12) & (day == 25)))


def holiday_expr(c, juneteenth_from: int = 2021) -> Column:
    """True on a US federal holiday, actual or observed; NULL for a NULL date.

    Fixed-date holidays on a Saturday are observed the Friday before and on a
    Sunday the Monday after; the others are the n-th or last weekday of a
    month. Pure date arithmetic, so no holiday calendar has to be joined.
    """
    d = F.to_date(_col(c))
    dow = F.weekday(d)
    m, day = F.month(d), F.dayofmonth(d)
    monday, thursday, friday = dow == 0, dow == 3, dow == 4
    observed = ((friday & _fixed_holiday(F.date_add(d, 1), juneteenth_from))
                | (monday & _fixed_holiday(F.date_sub(d, 1), juneteenth_from)))
    floating = ((monday & m.isin(1, 2) & day.between(15, 21))
                | (monday & (m == 5) & (day >= 25))
                | (monday & (m == 9) & (day <= 7))
                | (monday & (m == 10) & day.between(8, 14))
                | (thursday & (m == 11) & day.between(22, 28)))
    return F.when(d.isNotNull(), _fixed_holiday(d, juneteenth_from) | observed | floating)
