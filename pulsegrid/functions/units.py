"""Meter arithmetic as Column expressions.

A meter gives 3,200 pulses per kWh, so one pulse is 0.3125 Wh (1,125 J).
With ``n`` pulses over ``s`` seconds, power is ``1125 * n / s`` watts and the
energy rate is ``0.3125 * n / s`` Wh per second.  Spans are stored in
nanoseconds.  A reading with no pulses has undefined power (NULL) but a zero
energy rate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default meter resolution, pulses per kWh.
PULSES_PER_KWH = 3200
#: Default tariff used by the history page, per kWh.
PRICE_PER_KWH = 0.254701
#: Tariff used by the dashboard cost panel, per kWh.
DASHBOARD_PRICE_PER_KWH = 0.2547
NS_PER_SECOND = 1e9


def joules_per_pulse(pulses_per_kwh: int = PULSES_PER_KWH) -> float:
    """Energy of one pulse in joules."""
    return 3_600_000.0 / pulses_per_kwh


def wh_per_pulse(pulses_per_kwh: int = PULSES_PER_KWH) -> float:
    """Energy of one pulse in watt-hours."""
    return 1000.0 / pulses_per_kwh


def span_seconds(span_ns: Column) -> Column:
    """A nanosecond span in seconds."""
    return span_ns / F.lit(NS_PER_SECOND)


def reading_watts(pulse_count: Column, span_ns: Column,
                  pulses_per_kwh: int = PULSES_PER_KWH) -> Column:
    """Power of one reading; NULL when it holds no pulses."""
    return F.when(pulse_count != 0,
                  F.try_divide(F.lit(joules_per_pulse(pulses_per_kwh)) * pulse_count, span_seconds(span_ns)))


def energy_rate_ws(pulse_count: Column, span_ns: Column,
                   pulses_per_kwh: int = PULSES_PER_KWH) -> Column:
    """Energy rate of one reading in Wh per second; 0 for no pulses."""
    return F.when(pulse_count == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.lit(wh_per_pulse(pulses_per_kwh)) * pulse_count, span_seconds(span_ns)))


def mean_watts(pulse_sum: Column, span_ns_sum: Column,
               pulses_per_kwh: int = PULSES_PER_KWH) -> Column:
    """Duration-weighted mean power of a bucket from its pulse and span sums.

    ``span_ns_sum`` is an exact integer sum, divided once.
    """
    return F.when(pulse_sum != 0,
                  F.try_divide(F.lit(joules_per_pulse(pulses_per_kwh)) * pulse_sum, span_seconds(span_ns_sum)))


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even (banker's rounding) to ``digits`` decimals."""
    return F.bround(col, digits)


def cost(energy_wh: Column, price: float | Column = PRICE_PER_KWH) -> Column:
    """Price of an energy amount in Wh at ``price`` per kWh."""
    price_col = price if isinstance(price, Column) else F.lit(price)
    return energy_wh / F.lit(1000.0) * price_col


def bucket_start(ts: Column, grain: str) -> Column:
    """Start of the time bucket holding ``ts``, for grains 1min (per second
    label), 10min, hourly and daily, computed in the session zone (UTC)."""
    if grain == "1min":
        return F.date_trunc("second", ts)
    if grain == "10min":
        return F.window(ts, "10 minutes").start
    if grain == "hourly":
        return F.date_trunc("hour", ts)
    if grain == "daily":
        return F.date_trunc("day", ts)
    raise ValueError(f"unknown grain {grain!r}; use 1min, 10min, hourly or daily")
