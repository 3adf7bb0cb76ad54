"""Ranked search of texts by the words they share with each query.

The documents are indexed in blocks: per block, the postings of every term with
its number of occurrences.  Each block then answers all queries term by term,
rarest first.  A document gets an accumulator when a term first finds it; once
the terms that are left cannot lift a new document to the score that the k-th
accumulator already has, no more are created, and long lists of common terms
only update the ones that exist.  The best of each block make the final ranking,
so results are exact.

A document's score sums, over the terms of the query, the term's weight times a
saturating function of its occurrences and the document's length (BM25 in whole
numbers).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.blocks import buffer_of, column_of, hash_words, text_blocks, visible_words
from pulsegrid.llm.lookup import pack, unpack
from pulsegrid.llm.stages import read_corpus, written

#: Documents returned for each query.
BEST = 10
#: Bytes of query texts that every task gets at once; more queries take more passes over the index.
QUERY_BYTES = 8 << 20

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z become a-z.
_SHOWN = np.full(256, ord(" "), np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _SHOWN[_first:_last + 1] = np.arange(_first, _last + 1)
_SHOWN[0x41:0x5B] = np.arange(0x61, 0x7B)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term of all texts in order, and the number of terms of each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets, data = buffer_of(texts)
    shown = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_SHOWN[data]))
    words, sizes = visible_words(shown)
    return hash_words(words), sizes


def counted(groups: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term, group) pairs in that order, and how often each occurs."""
    order = np.lexsort((groups, terms))
    groups, terms = groups[order], terms[order]
    first = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (terms[1:] != terms[:-1])][:len(terms)])
    return groups[first], terms[first], np.diff(np.r_[first, len(terms)])


def index_blocks(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per block of documents: its keys with their term counts, and its postings by term.

    ``n_docs`` counts the documents that have a term, ``n_terms`` all terms.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            block = block.take(pc.sort_indices(block.column("key"), null_placement="at_end"))
            terms, sizes = term_hashes(column_of(block, "text"))
            docs, terms, times = counted(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), terms)
            lists = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
            yield pa.RecordBatch.from_arrays([
                pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]),
                pa.array([pack([column_of(block, "key"), pa.array(sizes)])], pa.binary()),
                pa.array([pack([pa.array(terms[lists]), pa.array(np.diff(np.r_[lists, len(terms)]).astype(np.int32))])], pa.binary()),
                pa.array([pack([pa.array(docs), pa.array(times.astype(np.int32))])], pa.binary()),
            ], names=["n_docs", "n_terms", "documents", "terms", "postings"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        index, "n_docs long, n_terms long, documents binary, terms binary, postings binary")


def document_frequencies(index: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted hashes ``wanted`` occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for payload in batch.column("terms").to_pylist():
                terms, sizes = (column.to_numpy() for column in unpack(payload))
                _, here, there = np.intersect1d(terms, wanted, assume_unique=True, return_indices=True)
                total[there] += sizes[here]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "df"])

    counts = index.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    frequencies = np.zeros(len(wanted), np.int64)
    frequencies[counts.column("term").to_numpy()] = counts.column("df").to_numpy()
    return frequencies


def best_of_block(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` documents of a block for one query and their scores.

    ``lists`` has the documents and the scores that each term of the query adds
    to them, rarest term first.  Equal scores go to the lower document number.
    """
    left = np.cumsum([scores.max() for _, scores in lists][::-1])[::-1]
    total = np.zeros(documents, np.int64)
    open_ = True
    for number, (found, scores) in enumerate(lists):
        if open_ and number and np.count_nonzero(total) >= best:
            open_ = left[number] >= np.partition(total, -best)[-best]
            if not open_:
                holders = np.flatnonzero(total)
        if open_:
            total[found] += scores
        elif len(holders) * 16 < len(found):
            at = np.minimum(np.searchsorted(found, holders), len(found) - 1)
            hit = found[at] == holders
            total[holders[hit]] += scores[at[hit]]
        else:
            total[found] += np.where(total[found] > 0, scores, 0)
    found = np.flatnonzero(total)
    if len(found) > best:
        found = found[total[found] >= np.partition(total[found], -best)[-best]]
    found = found[np.argsort(-total[found], kind="stable")][:best]
    return found, total[found]


def search_block(keys: pa.Array, sizes: np.ndarray, terms: list[np.ndarray], postings: list[np.ndarray],
                 queries: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray, weights: np.ndarray, order: np.ndarray,
                 n_docs: int, n_terms: int, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, document number and score of the best documents of one block for each query."""
    slow = 100 - 75 + (75 * sizes * n_docs) // n_terms
    ends = np.cumsum(terms[1], dtype=np.int64)
    _, here, there = np.intersect1d(terms[0], wanted, assume_unique=True, return_indices=True)
    lists = {}
    for place, term in zip(here.tolist(), there.tolist()):
        docs, times = (column[ends[place] - terms[1][place]:ends[place]] for column in postings)
        times = times.astype(np.int64)
        if weights[term]:
            lists[term] = docs, weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * slow[docs]))
    rows = []
    for query, (of_query, repeats) in enumerate(queries):
        some = sorted(((order[t], t, r) for t, r in zip(of_query.tolist(), repeats.tolist()) if t in lists))
        if some:
            found, scores = best_of_block([(lists[t][0], lists[t][1] * r) for _, t, r in some], len(keys), best)
            rows.append((np.full(len(found), query), found, scores))
    return tuple(np.concatenate(part) if rows else np.zeros(0, np.int64) for part in (zip(*rows) if rows else ((), (), ())))


def search(queries: DataFrame, index: DataFrame, key_type: str, best: int = BEST,
           text: str = "text", item: str = "item_id") -> DataFrame:
    """The ``best`` documents of a written ``index`` for each query: ``item``, ``rank``, ``key`` and ``score``.

    Equal scores rank by ascending key, nulls last.  Documents with score 0 are
    left out, and so are queries without a term or a match.  Repeated rows of a
    query count once; two texts under one ``item`` are searched as one text.
    Every row of the index is a document of its own, repeated ones too.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    texts = (queries.select(F.col(item).alias("item"), F.col(text).alias("text")).filter("text IS NOT NULL").distinct()
             .groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")))
    passes = 1 + (texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // QUERY_BYTES)
    item_type = texts.schema["item"].dataType.simpleString()
    found = spark.createDataFrame([], f"item {item_type}, key {key_type}, score long")
    for number in range(passes if n_terms else 0):
        block = texts.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow()
        if block.num_rows:
            found = found.unionByName(_search_once(block, index, key_type, item_type, best, n_docs, n_terms))
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= best)
            .select(F.col("item").alias(item), "rank", "key", "score"))


def _search_once(block: pa.Table, index: DataFrame, key_type: str, item_type: str, best: int,
                 n_docs: int, n_terms: int) -> DataFrame:
    """Send one block of queries to all blocks of documents."""
    hashes, sizes = term_hashes(column_of(block, "text"))
    wanted, numbers = np.unique(hashes, return_inverse=True)
    frequencies = document_frequencies(index, wanted)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)
    order = np.argsort(np.argsort(frequencies, kind="stable"))
    bounds = np.cumsum(sizes)[:-1]
    terms = [np.unique(part, return_counts=True) for part in np.split(numbers, bounds)]
    items = column_of(block, "item")

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, lengths = unpack(row["documents"])
                query, found, scores = search_block(
                    keys, lengths.to_numpy(), [c.to_numpy() for c in unpack(row["terms"])],
                    [c.to_numpy() for c in unpack(row["postings"])], terms, wanted, weights, order, n_docs, n_terms, best)
                yield pa.RecordBatch.from_arrays([items.take(pa.array(query)), keys.take(pa.array(found)), pa.array(scores)],
                                                 names=["item", "key", "score"])

    return index.select("documents", "terms", "postings").mapInArrow(answer, f"item {item_type}, key {key_type}, score long")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    docs = read_corpus(spark, sf_dir, "documents")
    index = written(index_blocks(docs), "search-index")
    return search(read_corpus(spark, sf_dir, "benchmark"), index, docs.schema["doc_id"].dataType.simpleString()).select(
        "item_id", "rank", F.col("key").alias("doc_id"), "score")
