"""SQL expressions for UTC calendar units, independent of the session time zone."""

from __future__ import annotations

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def period_number(timestamp: str, period_micros: int) -> str:
    """Return SQL for the number of periods since the Unix epoch, floored even if negative."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {period_micros}L)) DIV {period_micros}L)"


def utc_hour(timestamp: str) -> str:
    """Return SQL that truncates `timestamp` to the UTC hour."""
    return f"timestamp_micros({period_number(timestamp, HOUR_MICROS)} * {HOUR_MICROS}L)"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of `timestamp`."""
    return f"date_from_unix_date(int({period_number(timestamp, DAY_MICROS)}))"


def utc_month(timestamp: str) -> str:
    """Return SQL for the first day of the UTC month of `timestamp`."""
    return f"trunc({utc_date(timestamp)}, 'MONTH')"
