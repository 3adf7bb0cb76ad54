"""Looking up every word of a corpus in a table that the corpus itself defines.

Some steps need one answer per distinct word of all documents: its token ids,
or how often it occurs.  Joining each occurrence with its answer would shuffle
every word.  Here each task numbers the distinct words of a block of texts and
sends each of them once; a word's answer is found once, in the task that its
hash names, and goes back to the blocks that asked.  Word positions travel as
numbers.  No word is hot, since a block asks for it once however common it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pulsegrid.llm.blocks import hash_words, text_blocks

#: Words, the texts as word numbers, words per text, and columns to send along with the words.
Split = tuple[pa.Array, np.ndarray, np.ndarray, list[pa.Array]]

_ROWS = "block binary, bucket int, payload binary, facts array<long>"


def pack(arrays: list[pa.Array]) -> bytes:
    """Serialise arrays of one length, compressed."""
    batch = pa.RecordBatch.from_arrays(arrays, names=[str(i) for i in range(len(arrays))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> list[pa.Array]:
    """The arrays given to :func:`pack`."""
    return pa.ipc.open_stream(payload).read_next_batch().columns


def named_blocks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[bytes, pa.Table]]:
    """Blocks of texts, each with a name made from its content."""
    for table in text_blocks(batches, text):
        table = table.combine_chunks()
        yield xxhash.xxh3_128_digest(memoryview(table.to_batches()[0].serialize())), table


def _blocks(batches: Iterable[pa.RecordBatch], text: str, keys: list[str], split: Callable[[pa.Table], Split],
            buckets: int, bodies: bool) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, named by their content: as word numbers, or the words to ask for."""
    for name, table in named_blocks(batches, text):
        words, codes, sizes, along = split(table)
        bucket = (hash_words(words) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        if bodies:
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            numbers = pa.LargeListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)]), pa.array(place[codes]))
            rows = [(-1, pack([*(table.column(k).combine_chunks() for k in keys), numbers]))]
        else:
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(b, pack([column.take(pa.array(order[ends[b]:ends[b + 1]])) for column in (words, *along)]))
                    for b in range(buckets) if not b or ends[b] < ends[b + 1]]
        for b, payload in rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([name], pa.binary()), pa.array([b], pa.int32()), pa.array([payload], pa.binary()),
                 pa.array([None], pa.list_(pa.int64()))], names=["block", "bucket", "payload", "facts"])


def word_answers(docs: DataFrame, keys: list[str], text: str, split: Callable[[pa.Table], Split],
                 answer: Callable[[pa.Array, np.ndarray, list], pa.Array],
                 facts: Callable[[pa.Array], list[int]] = lambda answers: []) -> DataFrame:
    """Answers for the words of every block of ``docs``, for :func:`with_answers`.

    ``split`` cuts a block into words.  ``answer`` gets distinct words, the word
    number of each request and the columns sent along, and returns one value per
    distinct word.  ``facts`` are numbers about those values; they stand in one
    row per bucket.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def reply(asked: pa.Table) -> pa.Table:
        payloads = [unpack(payload) for payload in asked.column("payload").to_pylist()]
        words = pa.concat_arrays([columns[0] for columns in payloads]).dictionary_encode()
        along = [pa.concat_arrays(column) for column in list(zip(*payloads))[1:]]
        values = answer(words.dictionary, words.indices.to_numpy(), along)
        ends = np.cumsum([0, *(len(columns[0]) for columns in payloads)]).tolist()
        answers = [pack([values.take(words.indices.slice(a, b - a))]) for a, b in zip(ends[:-1], ends[1:])]
        return pa.table([asked.column("block"), asked.column("bucket"), pa.array(answers, pa.binary()),
                         pa.array([facts(values)] + [None] * (len(answers) - 1), pa.list_(pa.int64()))],
                        names=["block", "bucket", "payload", "facts"])

    return (docs.select(*dict.fromkeys([*keys, text]))
            .mapInArrow(lambda batches: _blocks(batches, text, keys, split, buckets, False), _ROWS)
            .groupBy("bucket").applyInArrow(reply, _ROWS))


def with_answers(docs: DataFrame, answers: DataFrame, keys: list[str], text: str,
                 split: Callable[[pa.Table], Split],
                 finish: Callable[..., list[pa.Array]],
                 schema: str) -> DataFrame:
    """Give ``finish`` each block of texts together with the answers for its words.

    It gets the ``keys`` columns, the texts as word numbers, words per text and
    the answers by word number, and returns the columns of ``schema``.  Answers
    in buckets after those of the words follow as one more argument.  ``docs``
    is read again and must hold the same rows as before, as files do; a block
    whose answers are missing is an error.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [part.split()[0].strip("`") for part in schema.split(",")]

    def complete(block: pa.Table) -> pa.Table:
        rows = sorted(zip(block.column("bucket").to_pylist(), block.column("payload").to_pylist()), key=lambda r: r[0])
        found = {b: payload for b, payload in rows if b >= 0}
        if not found or rows[0][0] >= 0:
            raise RuntimeError("the documents changed between two reads of them")
        known = [pa.concat_arrays(part) for part in (
            [unpack(payload)[0] for b, payload in found.items() if (b < buckets) == of_words] for of_words in (True, False)) if part]
        done = []
        for b, payload in rows:
            if b < 0:
                *columns, numbers = unpack(payload)
                sizes = np.diff(numbers.offsets.to_numpy())
                done.append(pa.Table.from_arrays(finish(columns, numbers.flatten().to_numpy(), sizes, *known), names=names))
        return pa.concat_tables(done)

    bodies = docs.select(*dict.fromkeys([*keys, text])).mapInArrow(
        lambda batches: _blocks(batches, text, keys, split, buckets, True), _ROWS)
    return bodies.unionByName(answers).groupBy("block").applyInArrow(complete, schema)
