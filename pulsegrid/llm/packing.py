"""Packing documents into training sequences of a fixed number of tokens.

Shortest-pack-first over the histogram of piece lengths: lengths are placed
longest first, each into the packs that are least full so far, and only the
number of packs with each pattern is updated, never single pieces.  A pattern
of ``n`` packs is a run of ``n`` sequence numbers, so a piece finds its place
from its rank among the pieces of its length.  The plan is made from at most
``sequence_tokens`` counts, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.blocks import buffer_of, column_of, text_blocks
from pulsegrid.llm.encoding import distinct_words, encode_words, join_words, tokenizer_path
from pulsegrid.llm.stages import read_corpus, written

SEQUENCE_TOKENS = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.json"


def token_pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode whole texts and cut them into pieces of at most ``sequence_tokens`` ids.

    Returns per piece ``key``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` (ids of the document, the closing ``end_id``
    included) and ``ids`` (little-endian unsigned 32-bit integers).  A null or
    empty text is one piece that holds the closing id alone.  Rows with the same
    or a null key stay separate documents.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            words, codes, sizes = distinct_words(column_of(block, text))
            ends, ids = buffer_of(join_words(encode_words(words, vocabulary), codes, sizes))
            ids = np.insert(ids[:ends[-1]].view("<u4"), np.asarray(ends[1:]) // 4, end_id)
            tokens = np.diff(ends) // 4 + 1
            counts = -(-tokens // sequence_tokens)
            owner = np.repeat(np.arange(len(tokens)), counts)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * sequence_tokens
            length = np.minimum(tokens[owner] - start, sequence_tokens)
            cuts = np.r_[0, np.cumsum(length)].astype(np.int64) * 4
            binary = pa.Array.from_buffers(pa.large_binary(), len(length),
                                           [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [column_of(block, key).take(pa.array(owner)), pa.array(start), pa.array(length),
                 pa.array(tokens[owner]), binary.cast(pa.binary())],
                names=[key, "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        pieces, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary")


def plan_packs(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Place all lengths; returns rows of (length, rank, sequence, offset).

    Pieces of a length from ``rank`` on, up to the next row's rank, go to the
    sequences from ``sequence`` on, one each, at ``offset``.
    """
    packs: dict[int, list[tuple[int, int]]] = {}
    room: list[int] = []
    rows, new = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            while room and not packs[-room[0]]:
                del packs[-heapq.heappop(room)]
            free = -room[0] if room and -room[0] >= length else capacity
            if free < capacity or packs.get(free):
                first, count = packs[free].pop()
            else:
                first, count = new, left
                new += left
            used = min(count, left)
            if used < count:
                packs[free].append((first + used, count - used))
            rows.append((length, rank, first, capacity - free))
            if free > length:
                if free - length not in packs:
                    packs[free - length] = []
                    heapq.heappush(room, length - free)
                packs[free - length].append((first, used))
            left, rank = left - used, rank + used
    return np.array(rows, np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``length`` (1 to ``sequence_tokens``) is the only column that is read; all
    others are carried along.  Offsets in a sequence are gapless from 0.  An
    empty table stays empty.
    """

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(sequence_tokens + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=len(seen))
            place = np.empty(len(lengths), np.int64)
            place[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
            place += seen[lengths]
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(place)],
                names=[*batch.schema.names, "_task", "_place"])

    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = written(pieces.mapInArrow(number, schema + ", _task int, _place long"), "packing")
    counts = numbered.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_count"))
    histogram = dict(counts.groupBy("length").agg(F.sum("_count")).collect())
    plan = plan_packs(histogram, sequence_tokens)
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    plan = plan[order]
    first_rank = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = pc.add(batch.column("_before"), batch.column("_place")).to_numpy()
            row = np.searchsorted(first_rank, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            sequence = plan[row, 2] + rank - plan[row, 1]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, names), pa.array(sequence), pa.array(plan[row, 3])],
                names=[*names, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_task", "length",
                           F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(before, ["_task", "length"]).mapInArrow(
        place, schema + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; one row per piece.

    ``ids_crc32`` is the checksum of the piece's ids.
    """
    pieces = token_pieces(read_corpus(spark, sf_dir, "documents"), tokenizer_path(VOCABULARY))
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
