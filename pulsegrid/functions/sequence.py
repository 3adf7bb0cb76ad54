"""Per-series ordered logic that never puts a whole series in one task.

A window ``partitionBy(series).orderBy(time)`` sends every row of a series to
one task, which fails when one device holds a large share of the data.  The
helpers here split each series into time chunks, run the ordered work per
``(series, chunk)`` and carry only a one-row summary per chunk across chunk
boundaries.  The summaries grow with the time range, not the data volume.

* :func:`with_neighbour` -- the previous (or next) row's values, like
  ``lag``/``lead`` over the whole series.
* :func:`threshold_chain` -- the chain that starts at a series' first element
  and repeatedly jumps to the first element more than ``gap`` later; this is
  both the 20 ms debounce and the 60 s reading window of a pulse meter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
NANOS_PER_HOUR = 3_600_000_000_000
#: Rows that a chain's Python steps give back at once, up to one chunk more.
ROWS_AT_ONCE = 10_000


def chunk_of_timestamp(ts: Column, width_micros: int = MICROS_PER_DAY) -> Column:
    """Chunk number of a timestamp column (default one UTC day)."""
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("long")


def chunk_of_long(value: Column, width: int) -> Column:
    """Chunk number of an integer time column, such as nanoseconds."""
    return F.floor(value / F.lit(width)).cast("long")


def _as_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   chunk: str, values: Sequence[str], prefix: str = "prev_",
                   direction: str = "prev", distinct: bool = False) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the previous (``direction='prev'``)
    or next (``'next'``) row of the same series in ``order``.

    ``order`` must be a total order within a series (ties broken), and
    ``chunk`` a column that never decreases along it.  Rows are ordered
    within ``(keys, chunk)``; the first row of a chunk takes the last row of
    the nearest earlier chunk that has rows (symmetrically for ``'next'``).
    ``distinct`` drops exact repeated rows first.

    The rows are clustered by ``(keys, chunk)`` once.  Each chunk's border
    row comes from a ``max_by``/``min_by`` aggregate over the input, which
    combines before its shuffle, so only one row per chunk and task moves.
    """
    keys = list(keys)
    order_cols = _as_cols(order)
    forward = direction == "prev"
    if not forward and direction != "next":
        raise ValueError("direction must be 'prev' or 'next'")
    # Repeats are dropped before clustering: the partial aggregate removes
    # copies on the map side, so a large group of copies never reaches one task.
    rows = (df.dropDuplicates() if distinct else df).repartition(*keys, chunk)
    within = Window.partitionBy(*keys, chunk).orderBy(*order_cols)
    step = F.lag if forward else F.lead
    head = (F.row_number().over(within) == 1) if forward else F.lead(F.lit(1)).over(within).isNull()
    tagged = rows.select(
        "*",
        *[step(F.col(v)).over(within).alias(f"__n_{v}") for v in values],
        head.alias("__first_in_chunk"))
    # One summary row per chunk: the row that borders the next (or previous) chunk.
    pick = F.max_by if forward else F.min_by
    border = (df.groupBy(*keys, F.col(chunk).alias("__chunk"))
              .agg(pick(F.struct(*[F.col(v) for v in values]), F.struct(*order_cols)).alias("__border")))
    across = Window.partitionBy(*keys).orderBy("__chunk")
    carry = border.select(*keys, F.col("__chunk").alias(chunk),
                          (F.lag if forward else F.lead)("__border").over(across).alias("__carry"))
    joined = tagged.join(carry, on=[*keys, chunk], how="left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("__first_in_chunk"), F.col(f"__carry.{v}"))
          .otherwise(F.col(f"__n_{v}")).alias(prefix + v) for v in values])


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: str,
                     value: str, name: str) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` of the series up to each row.

    ``order`` and ``chunk`` are as for :func:`with_neighbour`; only the largest
    value of each chunk crosses chunk boundaries.
    """
    keys = list(keys)
    so_far = Window.partitionBy(*keys, chunk).orderBy(*_as_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = (df.groupBy(*keys, chunk).agg(F.max(value).alias("__top"))
             .select(*keys, chunk, F.max("__top").over(earlier).alias("__carry")))
    return (df.withColumn("__so_far", F.max(value).over(so_far)).join(carry, on=[*keys, chunk], how="left")
            .select(*df.columns, F.greatest("__so_far", "__carry").alias(name)))


# ---------------------------------------------------------------------------
# Threshold chains
# ---------------------------------------------------------------------------
#
# For sorted times t of one series and a gap g, next(i) is the first index j
# with t[j] > t[i] + g.  The chain starts at the series' first element.  A
# chunk's part of the chain depends only on the last chain element before the
# chunk, and that element can only select one of the chunk's first few
# elements (those within g of the chunk start).  Pass 1 works out, for each
# such candidate entry, where the chain leaves the chunk.  Pass 2 walks the
# chunks of each series over that small summary to find the real entry.
# Pass 3 walks each chunk from its real entry and emits the chain elements.


def next_index(t: np.ndarray, gap: int) -> np.ndarray:
    return np.searchsorted(t, t + gap, side="right")


def _exit_index(nxt: np.ndarray) -> np.ndarray:
    """Last chain element inside the array for a chain entered at each index
    (pointer doubling, O(n log n) vectorised)."""
    n = len(nxt)
    f = np.where(nxt < n, nxt, np.arange(n))
    for _ in range(max(1, math.ceil(math.log2(max(n, 2)))) + 1):
        f = f[f]
    return f


def chain_members(nxt: np.ndarray, start: int, n: int) -> np.ndarray:
    """Indexes of the chain entered at ``start``.

    Where consecutive elements each jump to the very next one, the whole run
    is taken at once, so the Python loop runs once per run, not per element.
    """
    steps_to_next = nxt[:-1] == np.arange(1, n) if n > 1 else np.zeros(0, dtype=bool)
    breaks = np.flatnonzero(~steps_to_next)  # i with nxt[i] != i + 1
    parts = []
    i = start
    while i < n:
        # First index j >= i that does not step to j + 1 (or the last index).
        k = int(np.searchsorted(breaks, i))
        j = int(breaks[k]) if k < len(breaks) else n - 1
        parts.append(np.arange(i, j + 1))
        i = int(nxt[j])
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def whole_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each chunk as one batch, from ordered rows whose ``__at`` is 0 where a chunk begins.

    Memory holds one chunk and one incoming batch, however many chunks follow.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        start = 0
        for begin in np.flatnonzero(batch.column("__at").to_numpy() == 0).tolist():
            if begin > start:
                held.append(batch.slice(start, begin - start))
            if held:
                yield pa.concat_batches(held)
            held, start = [], begin
        if batch.num_rows > start:
            held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def joined_batches(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches put together until they hold :data:`ROWS_AT_ONCE` rows."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += part.num_rows
        if rows >= ROWS_AT_ONCE:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if held:
        yield pa.concat_batches(held)


def _summary_schema(keys: Sequence[str], key_types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, key_types[k]) for k in keys] +
        [T.StructField("__chunk", T.LongType()), T.StructField("cand_idx", T.LongType()),
         T.StructField("cand_t", T.LongType()), T.StructField("exit_idx", T.LongType()),
         T.StructField("exit_t", T.LongType()), T.StructField("n", T.LongType())])


def _entry_schema(keys: Sequence[str], key_types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, key_types[k]) for k in keys] +
        [T.StructField("__chunk", T.LongType()), T.StructField("has_entry", T.BooleanType()),
         T.StructField("entry_t", T.LongType()), T.StructField("entry_rank", T.LongType()),
         T.StructField("offset", T.LongType())])


def threshold_chain(df: DataFrame, keys: Sequence[str], time_col: str, gap: int,
                    strict: bool = True, chunk_width: int = NANOS_PER_HOUR,
                    payload: Sequence[str] = (), keep_lowest: str | None = None) -> DataFrame:
    """Elements of each series' threshold chain.

    ``df`` holds rows of ``(keys, time_col, payload)``; repeated rows count
    once, and when ``keep_lowest`` names a payload column, rows with equal
    times count once with the lowest value of that column.  ``time_col`` is
    an integer time.  The chain starts at the first element; from element
    ``s`` it moves to the first element ``p`` with ``p - s > gap`` (or
    ``>= gap`` when ``strict`` is false).  Returns one row per chain element:
    the keys, ``time_col``, ``payload`` columns, ``rank`` (zero-based
    position of the element among all distinct times of its series), and
    ``prev_t``/``prev_rank`` of the chain element before it (NULL for the
    first element of the series).

    Each (series, chunk) is gathered into one row with ``collect_set``: the
    aggregate combines on the map side, so repeated rows collapse before the
    shuffle, and a chunk's size is bounded by its time width.  Passes 1 and
    3 get the elements as ordered rows and hold one chunk at a time.
    """
    keys = list(keys)
    payload = list(payload)
    # In integer time, "p - s >= gap" is "p - s > gap - 1".  A gap below 1
    # accepts every distinct time, which a strict gap of 0 also does.
    eff_gap = max(int(gap) if strict else int(gap) - 1, 0)
    width = int(chunk_width)
    key_types = {f.name: f.dataType for f in df.schema.fields}
    t_type = key_types[time_col]
    group_cols = [*keys, "__chunk"]
    # Elements sort by time, then by keep_lowest, so the first of equal
    # times is the one to keep.
    fields = ["__t"] + ([keep_lowest] if keep_lowest else []) + [p for p in payload if p != keep_lowest]

    present = F.col(time_col).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    t = F.col(time_col).cast("long")
    chunks = (df.filter(present)
              .groupBy(*keys, chunk_of_long(t, width).alias("__chunk"))
              .agg(F.array_sort(F.collect_set(F.struct(t.alias("__t"), *[F.col(c) for c in fields[1:]])))
                   .alias("__rows")))

    def elements(held: DataFrame, *more: str) -> DataFrame:
        return (held.select(*group_cols, *more, F.posexplode("__rows").alias("__at", "__row"))
                .select(*group_cols, *more, "__at", *[F.col("__row")[c].alias(f"__a_{c}") for c in fields]))

    def distinct_times(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The distinct times of a chunk, and the row of each."""
        tt = chunk.column("__a___t").to_numpy()
        first = np.flatnonzero(np.r_[True, tt[1:] != tt[:-1]])
        return tt[first], first

    def with_keys(chunk: pa.RecordBatch, columns: dict[str, pa.Array | np.ndarray], rows: int) -> pa.RecordBatch:
        """``columns`` of ``rows`` rows beside the keys of ``chunk``."""
        return pa.RecordBatch.from_pydict({k: pa.repeat(chunk.column(k)[0], rows) for k in keys} | columns)

    summary_schema = _summary_schema(keys, key_types)

    # Pass 1: per chunk, where does the chain leave the chunk for each entry?
    def exits_of(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tt, _ = distinct_times(chunk)
        n = len(tt)
        number = chunk.column("__chunk")[0].as_py()
        exits = _exit_index(next_index(tt, eff_gap))
        # Any earlier chain element lies before the chunk start, so
        # only elements up to the first one past (chunk start - 1 +
        # gap) can be the first chain element inside this chunk.
        last_cand = min(int(np.searchsorted(tt, number * width - 1 + eff_gap, side="right")), n - 1)
        idx = np.arange(last_cand + 1)
        ex = exits[idx]
        # Chains entered at neighbouring candidates usually merge;
        # keep one row per run of equal exits, keyed by the run's
        # last candidate time (pass 2 finds the first run that passes).
        last_of_run = np.append(ex[1:] != ex[:-1], True)
        idx, ex = idx[last_of_run], ex[last_of_run]
        return with_keys(chunk, {"__chunk": np.full(len(idx), number), "cand_idx": idx, "cand_t": tt[idx],
                                 "exit_idx": ex, "exit_t": tt[ex], "n": np.full(len(idx), n)}, len(idx))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from joined_batches(map(exits_of, whole_chunks(batches)))

    summary = elements(chunks).drop(*[f"__a_{c}" for c in fields[1:]]).mapInArrow(summarise, summary_schema)

    # Pass 2: walk each series' chunks in order over the small summary.
    def resolve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["__chunk", "cand_idx"], kind="stable")
        rows = []
        has, s, s_rank, offset = False, 0, 0, 0
        for chunk, grp in pdf.groupby("__chunk", sort=True):
            cand_t = grp["cand_t"].to_numpy(dtype=np.int64)
            exit_idx = grp["exit_idx"].to_numpy(dtype=np.int64)
            exit_t = grp["exit_t"].to_numpy(dtype=np.int64)
            n = int(grp["n"].iloc[0])
            rows.append((chunk, has, s if has else None, s_rank if has else None, offset))
            pos = 0 if not has else int(np.searchsorted(cand_t, s + eff_gap, side="right"))
            if pos < len(cand_t):
                s, s_rank, has = int(exit_t[pos]), offset + int(exit_idx[pos]), True
            offset += n
        # No NULLs in these integer columns: Arrow hands pandas an integer
        # column with NULLs as float64, which would lose nanoseconds.
        # ``has_entry`` says whether ``entry_t``/``entry_rank`` hold a value.
        out = pd.DataFrame({
            "__chunk": np.array([r[0] for r in rows], dtype=np.int64),
            "has_entry": np.array([r[1] for r in rows], dtype=bool),
            "entry_t": np.array([r[2] if r[1] else 0 for r in rows], dtype=np.int64),
            "entry_rank": np.array([r[3] if r[1] else 0 for r in rows], dtype=np.int64),
            "offset": np.array([r[4] for r in rows], dtype=np.int64)})
        for k in reversed(keys):
            out.insert(0, k, pdf[k].iloc[0])
        return out

    entries = summary.groupBy(*keys).applyInPandas(resolve, _entry_schema(keys, key_types))

    # Pass 3: emit the chain elements of each chunk from its real entry.
    out_schema = T.StructType(
        [T.StructField(k, key_types[k]) for k in keys] +
        [T.StructField(time_col, T.LongType())] +
        [T.StructField(p, key_types[p]) for p in payload] +
        [T.StructField("rank", T.LongType()), T.StructField("prev_t", T.LongType()),
         T.StructField("prev_rank", T.LongType())])

    def members_of(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tt, first = distinct_times(chunk)
        entered, prev_t, prev_rank, offset = (
            chunk.column(c)[0].as_py() for c in ("has_entry", "entry_t", "entry_rank", "offset"))
        start = int(np.searchsorted(tt, prev_t + eff_gap, side="right")) if entered else 0
        picked = chain_members(next_index(tt, eff_gap), start, len(tt))
        times, ranks = tt[picked], picked + offset
        missing = np.zeros(len(picked), dtype=bool)
        missing[:1] = not entered
        rows = pa.array(first[picked])
        return with_keys(chunk, {
            time_col: times, **{p: chunk.column(f"__a_{p}").take(rows) for p in payload}, "rank": ranks,
            "prev_t": pa.array(np.r_[prev_t, times][:len(picked)], mask=missing),
            "prev_rank": pa.array(np.r_[prev_rank, ranks][:len(picked)], mask=missing)}, len(picked))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from joined_batches(map(members_of, whole_chunks(batches)))

    joined = chunks.join(entries, on=group_cols, how="inner")
    return (elements(joined, "has_entry", "entry_t", "entry_rank", "offset").mapInArrow(walk, out_schema)
            .withColumn(time_col, F.col(time_col).cast(t_type)))
