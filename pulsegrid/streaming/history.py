"""The live power view over the changelog of a stream of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import units as U


def live_view(changes: DataFrame, pulses_per_kwh: int = U.PULSES_PER_KWH) -> DataFrame:
    """``meter_id, kind, bucket_start, watts`` (2 decimals) from the latest rows that
    :func:`pulsegrid.streaming.stateful.live_history_stream` gave per key."""
    watts = U.round_half_even(U.mean_watts(F.col("pulses"), F.col("span_ns"), pulses_per_kwh), 2)
    return changes.select("meter_id", "kind", "bucket_start", watts.alias("watts"))
