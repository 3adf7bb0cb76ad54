"""Near copies by SuperMinHash signatures, banding and exact comparison.

A signature has :data:`PLACES` places.  Each element of a set visits all places
in a random order of its own and leaves a rank there: the number of its visit
plus a random fraction; a place keeps the lowest rank.  Since one element ranks
differently at every place, signatures vary less than independent ones do, and
once every place holds a rank of an earlier visit no later visit can lower one,
so a long text needs few visits of each element.

Sets that agree on all places of a band meet on a list.  Of sets that share
80 % of their union, three in a million meet on none; all found are compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.blocks import column_of, mix, text_blocks
from pulsegrid.llm.linking import SKETCH_TYPE, linked_groups, named_groups, parity_words, sketch_array
from pulsegrid.llm.near_copies import set_names, shingles
from pulsegrid.llm.stages import read_corpus, written

SHINGLE_WORDS = 2
#: Two sets link when their intersection is at least this percentage of their union.
MIN_PERCENT = 80
BANDS = 32
BAND_PLACES = 5
PLACES = BANDS * BAND_PLACES
#: Added to an element to draw its next visit.
SEEDS = mix(np.arange(1, PLACES + 1, dtype=np.uint64))
#: Elements that visit their places at the same time; each needs PLACES bytes.
ELEMENTS = 1 << 18
#: Base-2 logarithm of the bits in the filter that picks texts for exact comparison (16 MB).
FILTER_BITS = 27


def signatures(hashes: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """The lowest rank at each place, one row per set; ``owner`` numbers the set of each element."""
    ranks = np.full((sets, PLACES), PLACES << 32, np.uint64)
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    for start in range(0, len(hashes), ELEMENTS):
        element, of = hashes[start:start + ELEMENTS], owner[start:start + ELEMENTS]
        first = of[0]
        held = ranks[first:of[-1] + 1]
        places = np.tile(np.arange(PLACES, dtype=np.uint8), (len(element), 1))
        moving = np.arange(len(element))
        for visit in range(PLACES):
            draw = mix(element[moving] + SEEDS[visit])
            chosen = visit + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES - visit) >> np.uint64(32)).astype(np.int64)
            place = places[moving, chosen]
            places[moving, chosen] = places[moving, visit]
            np.minimum.at(held.reshape(-1), (of[moving] - first) * PLACES + place,
                          np.uint64(visit << 32) | (draw >> np.uint64(32)))
            unsettled = held.max(axis=1) >= np.uint64((visit + 1) << 32)
            moving = moving[unsettled[of[moving] - first]]
            if not len(moving):
                break
    return ranks


def band_names(ranks: np.ndarray) -> np.ndarray:
    """A 64-bit name of each band's number and content, one row per set."""
    bands = ranks.reshape(len(ranks), BANDS, BAND_PLACES)
    names = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(ranks), BANDS))
    for place in range(BAND_PLACES):
        names = mix(names ^ bands[:, :, place]) + np.uint64(place)
    return names.view(np.int64)


def signed_documents(docs: DataFrame, text: str, key: str) -> DataFrame:
    """The shingle set of each document by name, with size, bands and parity sketch."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            hashes, owner = shingles(column_of(block, "text"), SHINGLE_WORDS)
            names, sizes = set_names(hashes, owner, block.num_rows)
            bands = band_names(signatures(hashes, owner, block.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(block.num_rows + 1, dtype=np.int32) * BANDS),
                                             pa.array(bands.reshape(-1)))
            sketch = sketch_array(parity_words(hashes, owner, block.num_rows), np.zeros(block.num_rows))
            yield pa.RecordBatch.from_arrays(
                [column_of(block, "key"), column_of(block, "digest"), pa.array(names), pa.array(sizes), lists, sketch],
                names=["key", "digest", "set", "n_shingles", "bands", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
            .mapInArrow(sign, f"key {kind}, digest long, set long, n_shingles long, bands array<long>, sketch {SKETCH_TYPE}"))


def marked_bits(digests: DataFrame) -> np.ndarray:
    """One bit for every value that the low :data:`FILTER_BITS` bits of a digest take, in 64-bit words."""
    slot = F.col("digest").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    marks = (digests.groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(digest & 63 AS int))")).alias("bits")).toArrow())
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[marks.column("word").to_numpy()] = marks.column("bits").to_numpy()
    return words.view(np.uint64)


def full_sets(docs: DataFrame, text: str, digests: DataFrame) -> DataFrame:
    """``set`` and ``shingles`` of the texts named by ``digests``, and of few others.

    Texts are picked by a filter of fixed size where they are read, so that they
    need no shuffle.
    """
    marks = marked_bits(digests)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(picked(batches), "text"):
            hashes, owner = shingles(column_of(block, "text"), SHINGLE_WORDS)
            names, sizes = set_names(hashes, owner, block.num_rows)
            order = np.argsort(owner, kind="stable")
            whole = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)),
                                             pa.array(hashes[order].view(np.int64)))
            _, one_each = np.unique(names, return_index=True)
            for start in range(0, len(one_each), 1000):
                some = pa.array(one_each[start:start + 1000])
                yield pa.RecordBatch.from_arrays([pa.array(names).take(some), whole.take(some)], names=["set", "shingles"])

    def picked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("digest").to_numpy().view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
            yield batch.filter(pa.array((marks[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1))

    return (docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
            .mapInArrow(cut, "set long, shingles array<long>").dropDuplicates(["set"]))


def near_copy_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents link when their sets of two-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest key reachable by
    links, and the document that has it is kept.  Null, empty and blank texts
    have no shingles, link with nothing and are kept.  Every row gives one row;
    repeated rows share their group, and a null key never names a group that has
    another key.  Other columns are ignored.
    """
    signed = written(signed_documents(docs, text, key), "signatures")
    sets = (signed.filter("n_shingles > 0").groupBy("set", F.col("n_shingles").alias("n"))
            .agg(F.min_by(F.struct("bands", "digest", "sketch"), "digest").alias("one")).select("set", "n", "one.*"))
    on_lists = sets.select("set", "n", "digest", F.explode("bands").alias("list"))
    shared = on_lists.groupBy("list").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    on_lists = written(on_lists.join(shared, "list"), "shared-bands")
    linkable = written(on_lists.groupBy("set", "digest").agg(F.sum("holders").alias("typical")), "linkable-sets")
    members = on_lists.join(linkable.select("set", "typical"), "set").select(
        "list", "set", "n", "typical", F.lit(True).alias("early"))
    whole = written(full_sets(docs, text, linkable), "full-sets")
    sketches = signed.select("set", "sketch").join(linkable, "set", "left_semi").dropDuplicates(["set"])

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, n_a, n_b) whose full sets overlap enough."""
        both = F.size(F.array_intersect("of_a", "of_b"))
        return (pairs.join(whole.select(F.col("set").alias("a"), F.col("shingles").alias("of_a")), "a")
                .join(whole.select(F.col("set").alias("b"), F.col("shingles").alias("of_b")), "b")
                .filter((100 + MIN_PERCENT) * both >= MIN_PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b"))

    groups = linked_groups(written(members, "members"), written(sketches, "sketches"), links, MIN_PERCENT)
    return named_groups(signed, groups, "key").select(
        F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by near copies of their texts and mark the one of each group to keep."""
    return near_copy_groups(read_corpus(spark, sf_dir, "documents"))
