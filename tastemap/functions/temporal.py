"""Time features measured against an explicit as-of instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemap.settings import as_of_literal

_MICROS_PER_DAY = 86_400_000_000


def age_days(ts: Column, as_of: str) -> Column:
    """Whole days from ``ts`` to ``as_of``, floored; negative for future rows."""
    micros = F.timestamp_diff("MICROSECOND", ts, as_of_literal(as_of))
    return F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("int")


def decay_weight(age: Column, decay: float, floor: float) -> Column:
    """``max(exp(-decay * age), floor)``; NULL when the age is unknown.

    ``greatest`` would skip a NULL age and return the floor, hence the guard.
    """
    return F.when(age.isNotNull(), F.greatest(F.exp(F.lit(-decay) * age), F.lit(floor)))


def slot_of_hour(hour: Column) -> Column:
    """Morning (6-11) is 0, afternoon (12-17) is 1, anything else is 2."""
    return (
        F.when((hour >= 6) & (hour < 12), F.lit(0))
        .when((hour >= 12) & (hour < 18), F.lit(1))
        .otherwise(F.lit(2))
    )


def time_slot(ts: Column) -> Column:
    """Time-of-day slot of a timestamp; a missing timestamp counts as night."""
    return slot_of_hour(F.hour(ts))


def as_of_slot(as_of: str) -> Column:
    return time_slot(as_of_literal(as_of))


def context_weight(slot: Column, as_of: str, boost: float) -> Column:
    """``boost`` when the interaction's slot equals the current slot, else 1."""
    return F.when(slot == as_of_slot(as_of), F.lit(boost)).otherwise(F.lit(1.0))
