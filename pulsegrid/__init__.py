"""pulsegrid: device-telemetry analytics on Spark DataFrames.

Electricity-meter pulses become power, energy and cost at several time grains;
host counters and media-server polls become rates and counts; JSON envelopes
are decoded, validated, de-duplicated and stored in a partitioned time-series
store with retention.  Every operator is a ``DataFrame -> DataFrame`` function
that works the same on a laptop and on a cluster; the jobs in
:mod:`pulsegrid.plans` wire them to tables on disk.
"""

__version__ = "0.1.0"
