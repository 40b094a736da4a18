"""Calendar attributes of a date, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_on_or_before(d: Column) -> Column:
    """The Sunday that starts the week of ``d`` (``date_trunc('week')`` would give Monday)."""
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def day_of_week_from_sunday(d: Column) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(d) - F.lit(1)).cast("int")


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year of ``d``."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def calendar_attributes(d: Column) -> dict[str, Column]:
    """Calendar columns of the time dimension for date ``d``.

    The calendar year is paired with the ISO week, so 2024-12-30 is year 2024,
    week 1. The month name is English, right-padded with blanks to 9.
    """
    start = sunday_on_or_before(d)
    return {
        "ano": F.year(d).cast("int"),
        "trimestre": F.quarter(d).cast("int"),
        "mes": F.month(d).cast("int"),
        "mes_nome": F.rpad(F.date_format(d, "MMMM"), 9, " "),
        "semana_numero": F.weekofyear(d).cast("int"),
        "dia_inicio_semana": start,
        "dia_fim_semana": F.date_add(start, 6),
    }


def iso_year_week(d: Column) -> dict[str, Column]:
    """ISO year and ISO week, as stored on ledger rows."""
    return {"ano": iso_year(d), "semana_numero": F.weekofyear(d).cast("int")}
