"""Per-device state for streams whose late rows correct earlier results.

Devices send backlogs, so a row may arrive after any number of later ones.
Instead of waiting for late rows, or dropping them, the streams here answer at
once and answer again when a late row changes something.  A device's rows are
kept in the state store in chunks of time; a micro-batch loads the chunks that
got new rows and those that their results reach into, and nothing else.

Outputs are changes: the latest row per key is the result (see
:func:`pulsegrid.streaming.sinks.read_changelog`).  It depends neither on the
order of arrival nor on micro-batches or restarts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from pulsegrid.functions.sequence import chain_members, next_index

ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_in_files(spark: SparkSession) -> None:
    """Use the state store that holds maps per key, which the streams here need."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKS)


class _Chunks:
    """Arrays of 64-bit integers per chunk of one device, and which chunks it has."""

    def __init__(self, handle: StatefulProcessorHandle, width: int) -> None:
        self._map = handle.getMapState("chunks", "chunk long", f"{', '.join(f'a{i} binary' for i in range(width))}")
        self._list = handle.getValueState("numbers", "numbers binary")
        self._width = width

    def open(self) -> None:
        """Begin with a device: nothing is loaded yet."""
        self.numbers = np.frombuffer(self._list.get()[0], np.int64) if self._list.exists() else np.zeros(0, np.int64)
        self._held: dict[int, list[np.ndarray]] = {}
        self._changed: set[int] = set()

    def __getitem__(self, number: int) -> list[np.ndarray]:
        if number not in self._held:
            at = np.searchsorted(self.numbers, number)
            known = at < len(self.numbers) and self.numbers[at] == number
            self._held[number] = ([np.frombuffer(part, np.int64) for part in self._map.getValue((number,))] if known
                                  else [np.zeros(0, np.int64)] * self._width)
        return self._held[number]

    def __setitem__(self, number: int, arrays: list[np.ndarray]) -> None:
        self._held[number] = arrays
        self._changed.add(number)

    def beside(self, number: int, step: int) -> int | None:
        """The nearest chunk with rows before (``step`` -1) or after (1) ``number``."""
        at = np.searchsorted(self.numbers, number, side="left" if step < 0 else "right") - (step < 0)
        return int(self.numbers[at]) if 0 <= at < len(self.numbers) else None

    def add(self, numbers: Sequence[int]) -> None:
        """Make chunks known, before their rows are set."""
        for number in numbers:
            self[number]
        self.numbers = np.union1d(self.numbers, np.asarray(numbers, np.int64))

    def close(self) -> None:
        """Store what changed."""
        for number in self._changed:
            self._map.updateValue((number,), tuple(part.astype(np.int64).tobytes() for part in self._held[number]))
        self._list.update((self.numbers.tobytes(),))


def _rows(frames: Iterator[pd.DataFrame], columns: Sequence[str]) -> np.ndarray:
    """The columns of all frames as one integer matrix; fractions are kept bit by bit."""
    parts = []
    for frame in frames:
        arrays = [frame[name].to_numpy() for name in columns]
        parts.append(np.column_stack([a.view(np.int64) if a.dtype.kind == "f" else a.astype(np.int64) for a in arrays]))
    return np.concatenate(parts)


def rows_by_chunk(rows: np.ndarray, chunk_width: int) -> dict[int, np.ndarray]:
    """The rows of each chunk, in order of chunks; the first column is the time."""
    numbers = rows[:, 0] // chunk_width
    order = np.argsort(numbers, kind="stable")
    found, first = np.unique(numbers[order], return_index=True)
    return dict(zip(found.tolist(), np.split(rows[order], first[1:])))


class _Neighbours(StatefulProcessor):
    """Each distinct row with the one before it, again whenever that one changes."""

    def __init__(self, columns: Sequence[tuple[str, str]], chunk_width: int) -> None:
        self._columns, self._chunk_width = list(columns), chunk_width

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._chunks = _Chunks(handle, 1)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        chunks, width = self._chunks, len(self._columns)
        chunks.open()
        new = rows_by_chunk(_rows(rows, [name for name, _ in self._columns]), self._chunk_width)
        chunks.add(list(new))
        none = np.zeros(0, np.int64)
        changed: dict[int, np.ndarray] = {}
        for number, added_rows in new.items():
            old = chunks[number][0].reshape(-1, width)
            merged, first = np.unique(np.concatenate([old, added_rows]), axis=0, return_index=True)
            added = first >= len(old)
            if added.any():
                chunks[number] = [merged.reshape(-1)]
                changed[number] = np.union1d(changed.get(number, none), np.flatnonzero(added | np.r_[False, added[:-1]]))
                if added[-1] and (after := chunks.beside(number, 1)) is not None:
                    changed[after] = np.union1d(changed.get(after, none), [0]).astype(np.int64)
        yield from self._linked(key, changed)
        chunks.close()

    def _linked(self, key: tuple, changed: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
        width = len(self._columns)
        for number, at in changed.items():
            held = self._chunks[number][0].reshape(-1, width)
            before = self._chunks.beside(number, -1)
            first = self._chunks[before][0].reshape(-1, width)[-1:] if before is not None else np.zeros((1, width), np.int64)
            previous = np.concatenate([first, held[:-1]])[at]
            none = (at == 0) & (before is None)
            frame = pd.DataFrame({"key": [key[0]] * len(at)})
            for name, rows, missing in (("", held[at], None), ("prev_", previous, none)):
                for i, (column, kind) in enumerate(self._columns):
                    values = np.ascontiguousarray(rows[:, i])
                    if kind == "double":
                        values = values.view(np.float64)
                        frame[name + column] = values if missing is None else np.where(missing, np.nan, values)
                    else:
                        frame[name + column] = values if missing is None else pd.arrays.IntegerArray(values, missing.copy())
            yield frame

    def close(self) -> None:
        pass


def with_neighbour_stream(rows: DataFrame, key: str, columns: Sequence[str], chunk_width: int) -> DataFrame:
    """Distinct rows of a stream with the one before them, as ``prev_`` columns.

    ``columns`` are integers or doubles, in the order that sorts a device's
    rows; the first is a time, cut into chunks of ``chunk_width``.  A row comes
    again when a late row moves in before it; the key of a change is all of its
    own columns.  Rows without a key or time are left out.
    """
    keep_state_in_files(rows.sparkSession)
    kinds = [(name, "double" if rows.schema[name].dataType == T.DoubleType() else "long") for name in columns]
    schema = ", ".join([f"key {rows.schema[key].dataType.simpleString()}",
                        *(f"{prefix}{name} {kind}" for prefix in ("", "prev_") for name, kind in kinds)])
    return (rows.select(key, *columns).dropna(subset=[key, columns[0]]).groupBy(key)
            .transformWithStateInPandas(_Neighbours(kinds, chunk_width), schema, "Update", "None")
            .withColumnRenamed("key", key))


class _Readings(StatefulProcessor):
    """Readings closed by a meter's pulses, with the changes that late edges make.

    Per chunk: its edges and their levels, the readings closed in it, and where
    the chain of accepted edges and windows stands at its end.  The chain runs
    again from the first changed chunk until it stands where it did before.
    """

    def __init__(self, debounce: int, min_span: int, chunk_width: int) -> None:
        self._debounce, self._min_span, self._chunk_width = debounce, min_span, chunk_width

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._chunks = _Chunks(handle, 4)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        chunks = self._chunks
        chunks.open()
        new = rows_by_chunk(_rows(rows, ["edge_ns", "level"]), self._chunk_width)
        chunks.add(list(new))
        waiting = []
        for number, edges in new.items():
            times, levels, readings, end = chunks[number]
            merged = np.concatenate([np.column_stack([times, levels]), edges])
            merged = merged[np.lexsort((merged[:, 1], merged[:, 0]))]
            merged = merged[np.r_[True, merged[1:, 0] != merged[:-1, 0]]]
            if not (np.array_equal(merged[:, 0], times) and np.array_equal(merged[:, 1], levels)):
                chunks[number] = [merged[:, 0], merged[:, 1], readings, end]
                waiting.append(number)
        waiting.reverse()  # the earliest chunk is taken first, from the end
        closed, gone = [], []
        while waiting:
            number = waiting.pop()
            before = chunks.beside(number, -1)
            times, levels, old, old_end = chunks[number]
            readings, end = self.close_windows(times, levels, chunks[before][3] if before is not None else old[:0])
            chunks[number] = [times, levels, readings.reshape(-1), end]
            if not np.array_equal(end, old_end) and (after := chunks.beside(number, 1)) is not None:
                if waiting[-1:] != [after]:
                    waiting.append(after)
            old = old.reshape(-1, 3)
            closed.append(readings[~_among(readings, old)])
            gone.append(old[~np.isin(old[:, 0], readings[:, 0])])
        chunks.close()
        for some, removed in ((gone, True), (closed, False)):
            some = np.concatenate(some) if some else np.zeros((0, 3), np.int64)
            if len(some):
                yield pd.DataFrame({"meter_id": [key[0]] * len(some), "close_ns": some[:, 0], "pulse_count": some[:, 1],
                                    "time_span": some[:, 2], "removed": removed})

    def close_windows(self, times: np.ndarray, levels: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Readings (closing time, count, span) of one chunk, and where the chain stands after it.

        ``entry`` is where it stood before: the last accepted edge and, once a
        window is open, its start and count; empty at a meter's first edge.
        """
        gap = self._debounce - 1
        start = int(np.searchsorted(times, entry[0] + gap, side="right")) if len(entry) else 0
        accepted = chain_members(next_index(times, gap), start, len(times))
        if not len(accepted):
            return np.zeros((0, 3), np.int64), entry
        last, pulses = times[accepted[-1]], times[accepted][levels[accepted] == 0]
        if not len(pulses):
            return np.zeros((0, 3), np.int64), np.r_[last, entry[1:]]
        if len(entry) > 1:  # a window is open: the pulse that closes it opens the next
            opened, count = entry[1], entry[2]
            first = int(np.searchsorted(pulses, opened + self._min_span, side="right"))
        else:
            opened, count, first = None, 2, 0
        opens = chain_members(next_index(pulses, self._min_span), first, len(pulses))
        if not len(opens):
            return np.zeros((0, 3), np.int64), np.array([last, opened, count + len(pulses)])
        spans, counts = np.diff(pulses[opens]), np.diff(opens) - 1
        if opened is None:
            counts[:1] += 2
        else:
            spans, counts = np.r_[pulses[first] - opened, spans], np.r_[count + first, counts]
        closing = pulses[opens[-len(spans):]] if len(spans) else pulses[:0]
        inside = len(pulses) - 1 - opens[-1] + (2 if opened is None and len(opens) == 1 else 0)
        return np.column_stack([closing, counts, spans]), np.array([last, pulses[opens[-1]], inside])

    def close(self) -> None:
        pass


def _among(rows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``rows`` are also in ``known``; the first column is unique in both and sorted."""
    if not len(known):
        return np.zeros(len(rows), bool)
    at = np.minimum(np.searchsorted(known[:, 0], rows[:, 0]), len(known) - 1)
    return (known[at] == rows).all(axis=1)


def closed_windows_stream(edges: DataFrame, debounce_ns: int, min_span_ns: int, chunk_ns: int) -> DataFrame:
    """Changes of the readings closed by each meter's pulses; the key is ``meter_id, close_ns``.

    ``removed`` marks a reading that late edges have undone.
    """
    keep_state_in_files(edges.sparkSession)
    return edges.select("meter_id", "edge_ns", "level").dropna().groupBy("meter_id").transformWithStateInPandas(
        _Readings(debounce_ns, min_span_ns, chunk_ns),
        "meter_id string, close_ns long, pulse_count long, time_span long, removed boolean", "Update", "None")
