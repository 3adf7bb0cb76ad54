"""Scoring texts with word-pair counts held in a log-frequency Bloom filter.

A pair seen ``c`` times is stored with the levels 1 to ``1 + log2(c)``; its
quantised count is read back by probing one level after the other until one is
missing.  The filter grows with the corpus, so no worker holds all of it: pairs
are cut into segments by their keys, and the task of a segment counts its pairs,
stores them and answers for every block of texts that asked.  A block sends each
of its pairs once, for counting and asking alike.  Each segment is as large as its
pairs need for a fixed rate of false positives; the model takes the expected share
of false counts off every pair's probability.

Each token's probability mixes that of the pair with the smoothed frequency of
the word.  How far pairs are trusted depends on how many of the pairs just before
were known, and several such habits compete for every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.blocks import column_of, hash_words, mix, text_blocks, visible_words
from pulsegrid.llm.lookup import named_blocks, pack, unpack, with_answers, word_answers
from pulsegrid.llm.stages import read_corpus, written

#: Bytes of text for each segment of the filter.
SEGMENT_BYTES = 64 << 20
#: Bits of a pair's key.  Fewer are sent faster; keys that fall together are far rarer than false positives.
KEY_BITS = 48
#: Bits set for each level of a pair.
PROBES = 4
#: How often a level that is not stored seems to be.
FALSE_RATE = 0.01
#: Weight of the pair's probability after 0, 1, 2, 3 or more known pairs, for each habit.
HABITS = ((0.0, 0.0, 0.0, 0.0), (0.02, 0.3, 0.8, 0.97), (0.3, 0.3, 0.3, 0.3), (0.05, 0.1, 0.2, 0.9))

_END = np.uint64(0x5851F42D4C957F2D)


def pair_keys(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of each token with the one before it, and where the ends stand.

    Every text is followed by one end, which also stands before its first word.
    """
    ends = np.cumsum(sizes + 1) - 1
    tokens = np.insert(hashes, np.cumsum(sizes), _END)
    before = np.r_[_END, tokens[:-1]][:len(tokens)]
    return mix(mix(before) + tokens) >> np.uint64(64 - KEY_BITS), ends


def _bits(keys: np.ndarray, level: int, span: int) -> Iterator[np.ndarray]:
    """The bits of a level in a filter of ``span`` bits."""
    value = mix(keys + np.uint64(level * 2654435761))
    for _ in range(PROBES):
        value = mix(value + _END)
        yield (value % np.uint64(span)).astype(np.int64)


def count_filter(keys: np.ndarray, counts: np.ndarray, false_rate: float = FALSE_RATE) -> tuple[np.ndarray, int]:
    """A filter of the summed counts of ``keys``, and the highest level in it."""
    keys, place = np.unique(keys[counts > 0], return_inverse=True)
    levels = 1 + np.log2(np.bincount(place, counts[counts > 0], len(keys))).astype(np.int64)
    size = int(np.ceil(levels.sum() * PROBES / -np.log1p(-false_rate ** (1 / PROBES)) / 8))
    bits, top = np.zeros(size * 8, bool), int(levels.max(initial=0))
    for level in range(1, top + 1):
        for at in _bits(keys[levels >= level], level, len(bits)):
            bits[at] = True
    return np.packbits(bits), top


def pair_levels(keys: np.ndarray, found: np.ndarray, top: int) -> np.ndarray:
    """The highest level that the filter ``found`` holds of each key; 0 if there is none."""
    levels, rows = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, top + 1):
        stored = np.ones(len(rows), bool)
        for at in _bits(keys[rows], level, len(found) * 8):
            stored &= (found[at >> 3] << (at & 7).astype(np.uint8)) & 0x80 > 0
        rows = rows[stored]
        levels[rows] = level
    return levels


def _packed_pairs(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and their counts.  The steps between keys go byte by byte, as equal places compress well."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pack([pa.array(counts), *(pa.array(np.ascontiguousarray(place)) for place in steps.T)])


def _unpacked_pairs(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts, *steps = (column.to_numpy() for column in unpack(payload))
    return np.cumsum(np.stack(steps, axis=1).view(np.uint64)[:, 0], dtype=np.uint64), counts


def pair_answers(docs: DataFrame, training: str, segments: int, keys: list[str], text: str,
                 false_rate: float = FALSE_RATE) -> DataFrame:
    """Levels of the distinct pairs of every block of ``docs``, in the order of their keys.

    Only rows where ``training`` is true are counted.  ``segments`` is a power of
    two.  The rows go to :func:`with_answers` together with the answers for words.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = np.arange(segments, dtype=np.uint64) << np.uint64(KEY_BITS + 1 - segments.bit_length())

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, block in named_blocks(batches, text):
            words, sizes = visible_words(column_of(block, text), lower=True)
            pairs, place = np.unique(pair_keys(hash_words(words), sizes)[0], return_inverse=True)
            used = np.repeat(column_of(block, training).fill_null(False).to_numpy(zero_copy_only=False), sizes + 1)
            counts = np.bincount(place[used], minlength=len(pairs)).astype(np.uint32)
            ends = np.r_[np.searchsorted(pairs, starts), len(pairs)]
            filled = np.flatnonzero(np.diff(ends))
            payloads = [_packed_pairs(pairs[ends[n]:ends[n + 1]], counts[ends[n]:ends[n + 1]]) for n in filled]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(filled), pa.binary()), pa.array(filled, pa.int32()),
                                              pa.array(payloads, pa.binary())], names=["block", "segment", "payload"])

    def reply(asked: pa.Table) -> pa.Table:
        pairs, counts = zip(*map(_unpacked_pairs, asked.column("payload").to_pylist()))
        held = count_filter(np.concatenate(pairs), np.concatenate(counts), false_rate)
        answers = [pack([pa.array(pair_levels(part, *held))]) for part in pairs]
        numbers = [buckets + number for number in asked.column("segment").to_pylist()]
        return pa.table({"block": asked.column("block"), "bucket": pa.array(numbers, pa.int32()),
                         "payload": pa.array(answers, pa.binary()), "facts": pa.nulls(len(answers), pa.list_(pa.int64()))})

    asked = docs.select(*dict.fromkeys([*keys, text])).mapInArrow(ask, "block binary, segment int, payload binary")
    return asked.groupBy("segment").applyInArrow(reply, "block binary, bucket int, payload binary, facts array<long>")


def score_texts(docs: DataFrame, training: str, text: str = "text", key: str = "doc_id",
                false_rate: float = FALSE_RATE) -> DataFrame:
    """Score every whole text with a model of the rows where ``training`` is true.

    Returns ``key``, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training rows), ``train_tokens``, ``base_score`` (by
    smoothed word frequencies alone) and ``score``, both log10 probabilities of
    the text.  A null or empty text is its end alone.  A row whose ``training``
    is null is scored only.  ``false_rate`` is the share of unseen pairs that
    the filter takes for known ones.
    """
    keys = [key, training]
    n_ends, size = docs.agg(F.count_if(training), F.sum(F.octet_length(text))).first()
    segments = 1 << max(6, ((size or 0) // SEGMENT_BYTES).bit_length())

    def split(block: pa.Table):
        words, sizes = visible_words(column_of(block, text), lower=True)
        words = words.dictionary_encode()
        codes = words.indices.to_numpy()
        used = np.repeat(column_of(block, training).fill_null(False).to_numpy(zero_copy_only=False), sizes)
        counts = np.bincount(codes[used], minlength=len(words.dictionary))
        return words.dictionary, codes.astype(np.uint32), sizes, [pa.array(counts)]

    def answer(words: pa.Array, numbers: np.ndarray, along: list) -> pa.Array:
        counts = np.bincount(numbers, along[0].to_numpy(), len(words)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(hash_words(words))], ["count", "hash"])

    def facts(answers: pa.Array) -> list[int]:
        counts = answers.field("count").to_numpy()
        return [int((counts > 0).sum()), int(counts.sum())]

    answers = written(word_answers(docs, keys, text, split, answer, facts), "word-counts")
    distinct, n_words = answers.filter("facts IS NOT NULL").agg(
        F.sum(F.col("facts")[0]), F.sum(F.col("facts")[1])).first()
    vocabulary, train_tokens = (distinct or 0) + (n_ends > 0), (n_words or 0) + n_ends
    answers = answers.unionByName(pair_answers(docs, training, segments, keys, text, false_rate))
    more = (1 - false_rate) / (1 - 2 * false_rate)  # by what counts grow, as each false level doubles them

    def score(columns: list[pa.Array], codes: np.ndarray, sizes: np.ndarray, known: pa.Array,
              answered: pa.Array) -> list[pa.Array]:
        pairs, ends = pair_keys(known.field("hash").to_numpy()[codes], sizes)
        counts = np.insert(known.field("count").to_numpy()[codes], np.cumsum(sizes), n_ends)
        word = (counts + 1) / (train_tokens + vocabulary + 1)
        levels = answered.to_numpy()[np.unique(pairs, return_inverse=True)[1]]
        seen = np.where(levels > 0, 2.0 ** (levels.astype(np.int64) - 1.0), 0.0)
        before = np.r_[n_ends, counts[:-1]][:len(counts)]
        pair = np.minimum(seen / np.maximum(more * (before + vocabulary * false_rate), 1), 1.0)
        starts = ends - sizes
        place = np.arange(len(counts)) - np.repeat(starts, sizes + 1)
        run, state = np.ones(len(counts), bool), np.zeros(len(counts), np.int64)
        for back in range(1, 4):
            run &= (place >= back) & (np.r_[np.zeros(back), seen[:-back]][:len(seen)] > 0)
            state += run
        totals = []
        for habit in HABITS:
            trust = np.array(habit)[state]
            totals.append(np.add.reduceat(np.log10(trust * pair + (1 - trust) * word), starts))
        best = np.max(totals, axis=0)
        total = best + np.log10(np.mean(10.0 ** (np.array(totals) - best), axis=0))
        return [*columns, pa.array(sizes + 1), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                pa.array(np.full(len(sizes), train_tokens)), pa.array(totals[0]), pa.array(total)]

    kind = docs.schema[key].dataType.simpleString()
    return with_answers(docs, answers, keys, text, split, score,
                        f"`{key}` {kind}, `{training}` boolean, n_tokens long, n_known long, train_tokens long, "
                        "base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    docs = read_corpus(spark, sf_dir, "documents").withColumn(
        "training", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(True)))
    return score_texts(docs, "training").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
