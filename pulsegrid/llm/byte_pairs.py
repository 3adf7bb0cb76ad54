"""Byte-level BPE over a whole corpus, each distinct word encoded once.

Texts are cut into words with their positions, the distinct words meet in a
shuffle and are encoded there, and the ids are put back by position.  Decoding
looks every id up in the table of token bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.blocks import buffer_of, column_of
from pulsegrid.llm.encoding import distinct_words, encode_words, join_words, read_ranks, tokenizer_path
from pulsegrid.llm.lookup import with_answers, word_answers
from pulsegrid.llm.stages import read_corpus

VOCABULARY = "byte_bpe_50k.tiktoken"


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids`` of every whole text, as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded by itself; strings of special
    tokens are plain text.  A null or empty text has no ids.  Every row of
    ``docs`` gives one row, also with a null or repeated key.
    """
    kind = docs.schema[key].dataType.simpleString()

    def split(block: pa.Table):
        return *distinct_words(column_of(block, text)), []

    ids = word_answers(docs, [key], text, split, lambda words, numbers, along: encode_words(words, vocabulary))
    return with_answers(
        docs, ids, [key], text, split,
        lambda keys, numbers, sizes, known: [*keys, join_words(known, numbers, sizes).cast(pa.binary())],
        f"`{key}` {kind}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to every row."""
    names = encoded.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(vocabulary)
        table = np.full(max(ranks.values()) + 1, b"", object)
        table[list(ranks.values())] = list(ranks)
        table = pa.array(table, pa.large_binary())
        for batch in batches:
            ends, data = buffer_of(batch.column(ids).fill_null(b""))
            numbers = data[ends[0]:ends[-1]].view("<u4")
            decoded = join_words(table, numbers, np.diff(ends) // 4).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*names, "decoded"])

    return encoded.mapInArrow(decode, schema + ", decoded binary")


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; token count and digests of ids and bytes."""
    vocabulary = tokenizer_path(VOCABULARY)
    encoded = encode_documents(read_corpus(spark, sf_dir, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
