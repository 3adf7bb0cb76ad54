"""Exact Jaccard join of documents on their word shingles, and its groups.

The global order of shingles is cut into fragments.  Each fragment task gets
the shingles of all documents that fall into its range and keeps those that at
least two different texts share; most text is unique and ends there.  Only
documents whose sets are shared widely enough to be in any link go on.  They
meet in the lists of their rarest shared shingles, overlaps are counted per
fragment, and the counts are summed per pair.

Identical sets are one set from the start.  Which pairs on a list are compared
is decided in :mod:`pulsegrid.llm.linking`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.blocks import column_of, hash_words, mix, text_blocks, visible_words
from pulsegrid.llm.linking import SKETCH_WORDS, linked_groups, named_groups, parity_words
from pulsegrid.llm.lookup import pack, unpack
from pulsegrid.llm.stages import read_corpus, unused_name, written

SHINGLE_WORDS = 5
#: Two sets link when their intersection is at least this percentage of their union.
MIN_PERCENT = 80
#: Parts of the shingle order in which the overlap of a pair is counted separately.
OVERLAP_PARTS = 4


def shingles(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every distinct shingle of ``length`` words, ordered by hash.

    A text of fewer words has its whole sequence as one shingle.
    """
    words, sizes = visible_words(texts, lower=True)
    hashes = hash_words(words)
    starts = np.cumsum(sizes) - sizes
    found, owners = [], []
    for width in range(1, length + 1):
        chosen = np.flatnonzero(sizes == width if width < length else sizes >= width)
        counts = sizes[chosen] - width + 1
        at = np.arange(counts.sum()) + np.repeat(starts[chosen] - np.cumsum(counts) + counts, counts)
        value = np.full(len(at), width, np.uint64)
        for step in range(width):
            value = mix(value ^ hashes[at + step]) + np.uint64(step)
        found.append(value)
        owners.append(np.repeat(chosen, counts))
    hashes, owner = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    order = np.lexsort((owner, hashes)) if len(hashes) and (np.diff(hashes) == 0).any() else slice(None)
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)]
    return hashes[new], owner[new]


def set_names(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit name of each text's set, equal for equal sets, and its size."""
    sizes = np.bincount(owner, minlength=texts)
    by_text = np.argsort(owner, kind="stable")
    names = np.zeros(texts, np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        names[full] = np.add.reduceat(mix(hashes[by_text]), (np.cumsum(sizes) - sizes)[full])
    return mix(names + sizes.astype(np.uint64)).view(np.int64), sizes


def document_sets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, the name of the shingle set and ``n_shingles`` of each document."""

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            names, sizes = set_names(*shingles(column_of(block, text)), block.num_rows)
            yield pa.RecordBatch.from_arrays([column_of(block, key), pa.array(names), pa.array(sizes)],
                                             names=[key, "set", "n_shingles"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(name, f"`{key}` {kind}, set long, n_shingles long")


def range_ends(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of 64-bit values begins in ordered ``hashes``, and where the last one ends."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))


def shared_shingles(docs: DataFrame, text: str = "text") -> DataFrame:
    """The shingles that other sets hold too, of each set that shares enough of them to link.

    A set has up to :data:`OVERLAP_PARTS` rows, one per part of the shingle order;
    ``n_shared`` counts the shared shingles in all of them, ``holders`` the sets
    that hold each shingle.  What the fragments find out about a set meets in one
    task, packed with that of other sets, so more fragments make no more rows of it.
    """
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            hashes, owner = shingles(column_of(block, text))
            names, sizes = set_names(hashes, owner, block.num_rows)
            ends = range_ends(hashes, fragments)
            payloads = []
            for start, end in zip(ends[:-1], ends[1:]):
                present, place = np.unique(owner[start:end], return_inverse=True)
                steps = np.diff(hashes[start:end], prepend=np.uint64(0))
                payloads.append(pack([pa.array([x]) for x in (steps, place.astype(np.uint32), names[present],
                                                              sizes[present])]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(fragments, dtype=np.int32)),
                                              pa.array(payloads, pa.binary())], names=["fragment", "payload"])

    def share(rows: pa.Table) -> pa.Table:
        parts = [[column[0].values.to_numpy() for column in unpack(p)] for p in rows.column("payload").to_pylist()]
        hashes = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts])
        names = np.concatenate([p[2][p[1]] for p in parts]).view(np.uint64)
        sizes = np.concatenate([p[3][p[1]] for p in parts])
        order = np.lexsort((names, hashes))
        hashes, names, sizes = hashes[order], names[order], sizes[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (names[1:] != names[:-1])][:len(hashes)]
        hashes, names, sizes = hashes[new], names[new], sizes[new]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
        counts = np.diff(np.r_[first, len(hashes)])
        holders = np.repeat(counts, counts)
        order = np.flatnonzero(holders > 1)
        order = order[np.argsort(names[order], kind="stable")]
        hashes, names, sizes, holders = (x[order] for x in (hashes, names, sizes, holders))
        first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]][:len(names)])
        counts = np.diff(np.r_[first, len(names)])
        names, sizes = names[first], sizes[first]
        ends = range_ends(names, fragments)
        homes = np.flatnonzero(np.diff(ends))
        payloads = []
        for start, end in zip(ends[homes], ends[homes + 1]):
            held = slice(first[start], first[end - 1] + counts[end - 1])
            payloads.append(pack([pa.array([x]) for x in (names[start:end], sizes[start:end], counts[start:end],
                                                          hashes[held], holders[held])]))
        return pa.table({"home": homes.astype(np.int32), "payload": pa.array(payloads, pa.binary())})

    def gather(rows: pa.Table) -> pa.Table:
        parts = [[column[0].values.to_numpy() for column in unpack(p)] for p in rows.column("payload").to_pylist()]
        names, sizes, counts, hashes, holders = (np.concatenate(column) for column in zip(*parts))
        names, first, place = np.unique(names, return_index=True, return_inverse=True)
        sizes, owner = sizes[first], np.repeat(place, counts)
        n_shared = np.bincount(owner, minlength=len(names))
        order = np.flatnonzero((100 * n_shared >= MIN_PERCENT * sizes)[owner])
        order = order[np.lexsort((hashes[order], owner[order]))]
        hashes, owner, holders = hashes[order], owner[order], holders[order]
        part = ((hashes >> np.uint64(32)) * np.uint64(OVERLAP_PARTS) >> np.uint64(32)).astype(np.int32)
        first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])][:len(owner)])
        ends, owner = pa.array(np.r_[first, len(owner)].astype(np.int32)), owner[first]
        return pa.table({"set": names[owner].view(np.int64), "n_shingles": sizes[owner], "n_shared": n_shared[owner],
                         "part": part[first], "shared": pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64))),
                         "holders": pa.ListArray.from_arrays(ends, pa.array(holders))})

    return (docs.select(text).mapInArrow(cut, "fragment int, payload binary")
            .groupBy("fragment").applyInArrow(share, "home int, payload binary")
            .groupBy("home").applyInArrow(gather, "set long, n_shingles long, n_shared long, part int, "
                                                  "shared array<long>, holders array<long>"))


def linked_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``member`` and ``label`` of every shingle set that links to another one."""
    needed = F.ceil(F.col("n_shingles") * MIN_PERCENT / 100)
    parts = written(shared_shingles(docs, text), "linkable-sets")
    members = (parts.groupBy("set", "n_shingles", "n_shared").agg(
        F.sort_array(F.flatten(F.collect_list(F.arrays_zip("holders", "shared")))).alias("order"),
        (F.sum(F.aggregate("holders", F.lit(0).cast("long"), lambda a, b: a + b)) / F.col("n_shingles")).alias("typical"))
        .select("set", F.col("n_shingles").alias("n"), "typical", "n_shared", F.posexplode(F.slice(
            "order", F.lit(1), (F.col("n_shared") - needed + 1).cast("int"))["shared"]).alias("at", "list"))
        .withColumn("early", F.col("at") <= F.col("n_shared") - F.ceil(
            F.col("n") * (2 * MIN_PERCENT) / (100 + MIN_PERCENT))).drop("at", "n_shared"))
    members = written(members, "rare-shingles")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, n_a, n_b) whose summed overlaps reach the threshold."""
        left = parts.select(F.col("set").alias("a"), "part", F.col("shared").alias("of_a"))
        right = parts.select(F.col("set").alias("b"), "part", F.col("shared").alias("of_b"))
        return (pairs.join(left, "a").join(right, ["b", "part"]).groupBy("a", "b", "n_a", "n_b")
                .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("both"))
                .filter(100 * F.col("both") >= MIN_PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both")))
                .select("a", "b"))

    return linked_groups(members, written(shared_sketches(parts), "sketches"), links, MIN_PERCENT)


def shared_sketches(parts: DataFrame) -> DataFrame:
    """The parity sketch of each set, made from the shingles it shares."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("shared")
            words = parity_words(shared.flatten().to_numpy().view(np.uint64),
                                 pc.list_parent_indices(shared).to_numpy(), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set"), batch.column("alone"), *(pa.array(np.ascontiguousarray(w)) for w in words.T)],
                names=["set", "alone", *names])

    names = [f"w{i}" for i in range(SKETCH_WORDS)]
    return (parts.select("set", (F.col("n_shingles") - F.col("n_shared")).alias("alone"), "shared")
            .mapInArrow(sketch, "set long, alone long, " + ", ".join(f"{name} long" for name in names))
            .groupBy("set", "alone").agg(*(F.bit_xor(name).alias(name) for name in names))
            .select("set", F.struct("alone", *names).alias("sketch")))


def near_copy_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest key reachable by
    links.  Documents without words link with nothing.  Every row gives one row;
    a null key never names a group that has another key.
    """
    sets = written(document_sets(docs, text, key), "document-sets")
    return named_groups(sets, linked_sets(docs, text), key)


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by near copies of their texts."""
    return near_copy_groups(read_corpus(spark, sf_dir, "documents"))


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of near copies, columns unchanged.

    The one with the smallest key stays; documents without words all stay, but
    of rows with equal key and text only one does.
    """
    row = unused_name(docs, "row")
    named = docs.withColumn(row, F.named_struct(F.lit("key"), F.col(key), F.lit("digest"), F.md5(text)))
    groups = near_copy_groups(named, text, row)
    kept = groups.filter(F.col(row).eqNullSafe(F.col("component_id"))).select(row).distinct()
    return named.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)
