"""Groups of similar sets, found from lists of sets that may be similar.

Whoever looks for near copies first puts sets on lists: by a rare shingle, by a
band of a signature.  Two sets that are similar enough share a list.  Here the
lists are turned into groups without comparing all pairs on them: the members
of a list are compared with its most typical one, then those left over with one
member of the list's main group; pairs that by then belong to one group need no
comparison, all others get one.

Before two sets are compared in full, their parity sketches are.  Each element
of a set flips one of 1,024 bits, so two sketches differ in no more bits than
the sets differ in elements; pairs ruled out by that cannot be similar enough.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.stages import written

#: Rounds in which a set outside its lists' usual group is compared with one member in each list.
TRIALS = 2
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 16
#: Parts into which the documents of one group are dealt when they get its name.
SALTS = 16

#: Type of a sketch: ``alone`` counts elements known to be in no other set, which flip no bit.
SKETCH_TYPE = "struct<alone:long," + ",".join(f"w{i}:long" for i in range(SKETCH_WORDS)) + ">"


def parity_words(hashes: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """One row of :data:`SKETCH_WORDS` words per set; ``owner`` numbers the set of each element."""
    words = np.zeros((sets, SKETCH_WORDS), np.int64)
    bits = SKETCH_WORDS * 64
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    for start in range(0, sets, 1024):
        stop = min(start + 1024, sets)
        low, high = np.searchsorted(owner, (start, stop))
        flips = np.bincount((owner[low:high] - start) * bits + (hashes[low:high] % np.uint64(bits)).astype(np.int64),
                            minlength=(stop - start) * bits)
        words[start:stop] = np.packbits((flips & 1).astype(np.uint8).reshape(-1, bits), axis=1).view(np.int64)
    return words


def sketch_array(words: np.ndarray, alone: np.ndarray) -> pa.Array:
    """Sketches as an Arrow array of :data:`SKETCH_TYPE`."""
    return pa.StructArray.from_arrays(
        [pa.array(alone.astype(np.int64)), *(pa.array(np.ascontiguousarray(words[:, i])) for i in range(SKETCH_WORDS))],
        names=["alone", *(f"w{i}" for i in range(SKETCH_WORDS))])


def _may_link(percent: int) -> Column:
    """False only for pairs whose sets differ too much to share ``percent`` of their union."""
    apart = F.col("sketch_a.alone") + F.col("sketch_b.alone")
    for i in range(SKETCH_WORDS):
        apart = apart + F.bit_count(F.col(f"sketch_a.w{i}").bitwiseXOR(F.col(f"sketch_b.w{i}")))
    return (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def connected(links: DataFrame, job: str) -> DataFrame:
    """``member`` and ``label`` (smallest member reachable) of all ends of ``links`` (a, b).

    Each round points every member at the smallest one it knows, then passes
    that on to its larger neighbours; rounds end when nothing changes.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a > b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("m").alias("b")).distinct())
        after = written(small, job)
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    labels = edges.select(F.col("a").alias("member"), F.col("b").alias("label"))
    return labels.unionByName(labels.select(F.col("label").alias("member"), "label").distinct())


def linked_groups(members: DataFrame, sketches: DataFrame, links: Callable[[DataFrame], DataFrame],
                  percent: int) -> DataFrame:
    """``member`` and ``label`` of every set that links to another one.

    ``members`` has a row for each set on each list: ``list``, ``set``, its size
    ``n``, ``typical`` (how well it stands for others) and ``early``: of two
    similar sets the smaller one is early on a list they share.  ``sketches``
    has the ``sketch`` of every ``set``.  ``links`` compares pairs (a, b, n_a,
    n_b) in full and returns those that share ``percent`` of their union.
    """
    close = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    of = lambda end: sketches.select(F.col("set").alias(end), F.col("sketch").alias(f"sketch_{end}"))

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter((F.col("a") != F.col("b")) & close).select("a", "b", "n_a", "n_b").distinct()
        return links(pairs.join(of("a"), "a").join(of("b"), "b").filter(_may_link(percent)).select("a", "b", "n_a", "n_b"))

    one = members.select("list", F.col("set").alias("a"), F.col("n").alias("n_a"))
    other = F.struct(F.col("set").alias("b"), F.col("n").alias("n_b"))
    typical = members.groupBy("list").agg(F.max_by(other, F.struct("typical", "set")).alias("t"))
    known = written(compared(one.join(typical.select("list", "t.*"), "list")), "links")

    def open_lists() -> DataFrame:
        """Lists whose members are not all in one group yet, with their usual group."""
        groups = connected(known, "groups")
        labelled = members.join(groups, members["set"] == groups["member"], "left").select(
            "list", "set", "n", "early", F.coalesce("label", "set").alias("label"))
        usual = (labelled.groupBy("list", "label").agg(F.count(F.lit(1)).alias("sets"))
                 .groupBy("list").agg(F.max_by("label", F.struct("sets", "label")).alias("usual"),
                                      F.count(F.lit(1)).alias("labels")).filter("labels > 1").drop("labels"))
        return written(labelled.join(usual, "list"), "open-lists")

    outside = F.col("label") != F.col("usual")
    for seed in range(TRIALS):
        lists = open_lists()
        trial = lists.filter(~outside).groupBy("list").agg(F.min_by(other, F.xxhash64("list", "set", F.lit(seed))).alias("t"))
        known = written(known.unionByName(compared(
            lists.filter(outside).select("list", F.col("set").alias("a"), F.col("n").alias("n_a"))
            .join(trial.select("list", "t.*"), "list"))), "links")

    lists = written(open_lists().join(sketches, "set"), "open-lists")
    side = lambda end: [F.col(c).alias(f"{c}_{end}") for c in ("set", "n", "early", "label", "sketch")]
    smaller = F.struct("n_a", "set_a") < F.struct("n_b", "set_b")
    rest = (lists.select("list", *side("b")).join(lists.filter(outside).select("list", *side("a")), "list")
            .filter((F.col("label_a") != F.col("label_b")) & close & _may_link(percent)
                    & F.when(smaller, F.col("early_a")).otherwise(F.col("early_b")))
            .select(F.when(smaller, F.struct(F.col("set_a").alias("a"), F.col("set_b").alias("b"), "n_a", "n_b"))
                    .otherwise(F.struct(F.col("set_b").alias("a"), F.col("set_a").alias("b"), F.col("n_b").alias("n_a"),
                                        F.col("n_a").alias("n_b"))).alias("pair")).distinct().select("pair.*"))
    return connected(known.unionByName(links(rest)), "groups")


def named_groups(sets: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each document in ``sets``.

    ``component_id`` is the smallest key of the document's group.  Documents
    with an empty set are groups of their own.  A group may hold a third of all
    documents, so its members get their name in :data:`SALTS` parts.
    """
    labelled = (sets.filter("n_shingles > 0").join(groups, sets["set"] == groups["member"], "left")
                .select(key, "n_shingles", F.coalesce("label", "set").alias("label"),
                        F.pmod(F.xxhash64(key, "set"), F.lit(SALTS)).alias("salt")))
    names = labelled.groupBy("label").agg(F.min(key).alias("component_id")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return labelled.join(names, ["label", "salt"]).select(key, "n_shingles", "component_id").unionByName(
        sets.filter("n_shingles = 0").select(key, "n_shingles", F.col(key).alias("component_id")))
