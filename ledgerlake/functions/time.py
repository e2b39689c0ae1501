"""Parsing of the feed's ISO date and time text.

``timestamp_ntz`` keeps the written wall time and ignores a trailing zone such
as ``Z`` or ``+02:00``. Text that does not parse fails the job instead of
silently becoming null, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_cast(col: Column, type_name: str, what: str) -> Column:
    """``col`` cast to ``type_name``; a non-null value that does not convert raises an error."""
    converted = col.try_cast(type_name)
    return F.when(
        col.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what}: "), col.cast("string"))),
    ).otherwise(converted)


def iso_date(col: Column) -> Column:
    return strict_cast(col, "date", "date")


def iso_timestamp(col: Column) -> Column:
    """ISO timestamp text ('T' or space, optional fraction and zone) as wall time."""
    return strict_cast(col, "timestamp_ntz", "timestamp")


def week_start(col: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col).cast("date")


def iso_text(col: Column) -> Column:
    """A timestamp without time zone as ``yyyy-mm-ddThh:mm:ss``, with six digits of fraction unless that is zero."""
    text = col.cast("string")
    fraction = F.when(F.length(text) > 19, F.concat(F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))).otherwise("")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), fraction)
