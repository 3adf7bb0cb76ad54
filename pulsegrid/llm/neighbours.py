"""Exact search for the largest inner products with the threshold algorithm.

The candidates are dealt into shards of bounded size.  A shard keeps, for each
dimension, its vectors in the order of that component.  A query reads the lists
from the end that adds most, scores each vector it meets in full, and stops when
no unseen vector can reach its k-th best score.  The best of all shards are then
merged per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.stages import read_corpus, written

#: Candidates in a shard and queries in a block, at most about twice as many.
SHARD_ROWS = 8192
QUERY_ROWS = 2048
#: Share of each list that is read before the bound is tested again.
STEP = 1 / 16


def usable_vectors(table: DataFrame, vector: str = "embedding", key: str = "vec_id", scale: int = 256) -> DataFrame:
    """``key`` and ``units``, each component times ``scale`` rounded down.

    Rows with a null key or vector, or with a null, NaN or infinite component,
    are left out.
    """
    numbers = F.col(vector).cast("array<double>")
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.col(key).isNotNull() & fine).select(
        F.col(key).alias("key"), F.transform(numbers, lambda x: F.floor(x * scale)).alias("units"))


def threshold_search(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, keys: np.ndarray,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the keys and scores of its ``k`` best vectors, best first.

    Ties go to the smaller key; a vector with the query's own key is no answer.
    """
    lists = np.argsort(vectors, axis=0, kind="stable")
    ordered = np.take_along_axis(vectors, lists, axis=0)
    rows, step = len(keys), max(1, int(len(keys) * STEP))
    rising, falling = (queries > 0), (queries < 0)
    for query, name, up, down in zip(queries, names, rising, falling):
        seen = keys == name
        best_rows, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth = 0
        while depth < rows:
            deeper = min(depth + step, rows)
            met = np.zeros(rows, bool)
            met[lists[rows - deeper:rows - depth, up]] = True
            met[lists[depth:deeper, down]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            found = np.r_[best_rows, new]
            scores = np.r_[best, vectors[new] @ query]
            order = np.lexsort((keys[found], -scores))[:k]
            best_rows, best, depth = found[order], scores[order], deeper
            bound = query[up] @ ordered[rows - depth, up] + query[down] @ ordered[depth - 1, down]
            if len(best) == k and best[-1] > bound:
                break
        if len(best) < k or not (up.any() or down.any()):
            new = np.flatnonzero(~seen)
            found, scores = np.r_[best_rows, new], np.r_[best, vectors[new] @ query]
            order = np.lexsort((keys[found], -scores))[:k]
            best_rows, best = found[order], scores[order]
        yield keys[best_rows], best


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best.

    Both tables have ``key`` and ``units``.  All are returned if there are fewer
    than ``k``; queries or candidates that are empty give an empty result.
    """

    def dealt(rows: DataFrame, size: int, name: str) -> DataFrame:
        parts = max(1, -(-rows.count() // size))
        return rows.withColumn(name, F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int"))

    asked = (dealt(queries, QUERY_ROWS, "block").groupBy("block")
             .agg(F.collect_list("key").alias("query_keys"), F.flatten(F.collect_list("units")).alias("query_units")))
    shards = (dealt(candidates, SHARD_ROWS, "shard").groupBy("shard")
              .agg(F.collect_list("key").alias("keys"), F.flatten(F.collect_list("units")).alias("units")))
    pairs = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(
        max(0, -(-queries.count() // QUERY_ROWS) - 1))))).join(asked, "block").repartition("shard", "block")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, asked_units, keys, units = (
                    batch.column(c)[row].values.to_numpy() for c in ("query_keys", "query_units", "keys", "units"))
                found = list(threshold_search(asked_units.reshape(len(names), -1), names,
                                              units.reshape(len(keys), -1), keys, k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names, [len(f[0]) for f in found])),
                     pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("query_keys", "query_units", "keys", "units")
            .mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    vectors = written(usable_vectors(read_corpus(spark, sf_dir, "embeddings")), "vectors")
    return nearest(vectors.filter(F.col("key") % 50 == 0), vectors, k=5)
