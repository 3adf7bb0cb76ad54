"""Declared schemas of every input table and of the telemetry store.

Reading with a declared schema means no inference pass over the data and a
stable result type whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _TS, _D, _L, _I = T.StringType(), T.TimestampType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SESSION = _struct(
    ("DeviceId", _S), ("ServerId", _S), ("LastActivityDate", _S),
    ("NowPlayingItem", T.MapType(_S, _S)),
    ("PlayState", _struct(("IsPaused", T.BooleanType()))),
    ("TranscodingInfo", _struct(("IsVideoDirect", T.BooleanType()),
                                ("IsAudioDirect", T.BooleanType()))),
)

TABLES: dict[str, T.StructType] = {
    "messages": _struct(("message_id", _L), ("received_at", _TS), ("body", _S)),
    "telemetry": _struct(("table_name", _S), ("event_date", _TS), ("data_type", _S),
                         ("data", _S), ("event_day", T.DateType())),
    "pulse_log": _struct(("meter_id", _S), ("ts", _TS), ("pulse_count", _L), ("time_span", _L)),
    "edges": _struct(("meter_id", _S), ("edge_ns", _L), ("level", _I)),
    "climate_samples": _struct(("sensor_id", _S), ("sampled_at", _TS),
                               ("temperature", _D), ("humidity", _D)),
    "host_counters": _struct(("host", _S), ("sampled_at", _TS), ("cpu_pct", _D), ("mem_pct", _D),
                             ("bytes_sent", _L), ("bytes_recv", _L),
                             ("read_bytes", _L), ("write_bytes", _L)),
    "perf_samples": _struct(("host", _S), ("sampled_at", _TS), ("c", _D), ("am", _D),
                            ("pfs", _D), ("dr", _D), ("dw", _D)),
    "nic_samples": _struct(("host", _S), ("sampled_at", _TS), ("nic", _S),
                           ("bytes_in_s", _D), ("bytes_out_s", _D)),
    "gpu_samples": _struct(("host", _S), ("sampled_at", _TS), ("instance", _S), ("utilisation", _D)),
    "session_polls": _struct(("host", _S), ("sampled_at", _TS), ("sessions", T.ArrayType(SESSION))),
    "log_lines": _struct(("ts", _TS), ("labels", T.MapType(_S, _S)), ("line", _S)),
    "retention_policy": _struct(("table_name", _S), ("keep_days", _I)),
}

#: Decoded telemetry rows as the store keeps them: raw JSON payload plus the
#: map of its numeric top-level values.
STORED_TELEMETRY = _struct(("table_name", _S), ("event_date", _TS), ("data_type", _S),
                           ("data", _S), ("metrics", T.MapType(_S, _D)),
                           ("event_day", T.DateType()))

#: Readings in the legacy pulse-log layout.
PULSE_LOG = TABLES["pulse_log"]
