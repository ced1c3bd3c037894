"""Column expressions for the mart's business formulas.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
``F.round`` rounds half up (``bround`` would round half to even).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the routing risk score: utilisation and quoted transit days.
RISK_UTILIZATION_WEIGHT = 0.6
RISK_TRANSIT_WEIGHT = 0.4

# Utilisation tier bounds: below 50 is LOW, below 80 is MEDIUM, else HIGH.
TIER_LOW_BELOW = 50
TIER_MEDIUM_BELOW = 80


def utilization_pct(order_count: Column | str, capacity: Column | str) -> Column:
    """round(count / capacity * 100, 2); null when capacity is null or 0, no cap."""
    return F.round(F.try_divide(F.col(order_count) if isinstance(order_count, str) else order_count,
                                F.col(capacity) if isinstance(capacity, str) else capacity) * 100, 2)


def risk_score(
    utilization: Column | str,
    transit_days: Column | str,
    utilization_weight: float = RISK_UTILIZATION_WEIGHT,
    transit_weight: float = RISK_TRANSIT_WEIGHT,
) -> Column:
    """round(utilisation * 0.6 + transit days * 0.4, 2); null if either is null."""
    u = F.col(utilization) if isinstance(utilization, str) else utilization
    t = F.col(transit_days) if isinstance(transit_days, str) else transit_days
    return F.round(u * F.lit(float(utilization_weight)) + t * F.lit(float(transit_weight)), 2)


def utilization_tier(utilization: Column | str) -> Column:
    """LOW below 50, MEDIUM below 80, HIGH otherwise; a null utilisation is HIGH."""
    u = F.col(utilization) if isinstance(utilization, str) else utilization
    return (
        F.when(u < TIER_LOW_BELOW, F.lit("LOW"))
        .when(u < TIER_MEDIUM_BELOW, F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def share_pct(part: Column | str, total: Column | str | int) -> Column:
    """Percentage share to one decimal, half up."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else (F.lit(total) if isinstance(total, int) else total)
    return F.round(F.try_divide(p, t) * 100, 1)


def report_date_col(report_date: dt.date | None) -> Column:
    """The report stamp: a fixed date when given, else the run's current date."""
    return F.lit(report_date).cast("date") if report_date is not None else F.current_date()
