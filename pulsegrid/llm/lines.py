"""Removing boilerplate lines that are spread over many sites.

Each line's spread is a HyperLogLog sketch of the sites that show it, merged by
aggregation, so a line seen a billion times costs one small sketch per task.
Where the estimate lies near the threshold the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.stages import read_corpus, unused_name, written

#: Distinct sites from which on a line counts as boilerplate.
MIN_SITES = 5
#: Base-2 logarithm of the sketch size; the relative standard error is 1.04 / sqrt(2 ** 8).
SKETCH_BITS = 8
#: Estimates within this share of the threshold (three standard errors) are counted exactly.
NEAR = 0.2


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text",
                      site: str = "source", key: str = "doc_id") -> DataFrame:
    """``line`` (hash) and ``first_doc`` of every line on ``min_sites`` sites or more.

    Blank lines do not count, nor do rows without a site.
    """
    lines = (docs.select(F.col(key).alias("first_doc"), F.col(site).alias("site"),
                         F.explode(F.split(text, "\n")).alias("line"))
             .filter(F.trim("line") != "").select("first_doc", "site", _line_hash(F.col("line")).alias("line")))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
        F.count("site").alias("seen"), F.min("first_doc").alias("first_doc"))
    spread = written(spread.filter((F.col("seen") >= min_sites) & (F.col("sites") >= min_sites * (1 - NEAR))),
                     "line-spread")
    near = F.col("sites") <= min_sites * (1 + NEAR)
    exact = (lines.join(spread.filter(near).select("line"), "line", "left_semi")
             .groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("site").alias("exact"))
             .filter(F.col("exact") >= min_sites).select("line"))
    sure = spread.filter(~near).select("line", "first_doc")
    return sure.unionByName(spread.filter(near).join(exact, "line", "left_semi").select("line", "first_doc"))


def drop_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text",
                     site: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``removed_lines``.

    The document with the smallest key keeps its copy of the line, so that no
    text vanishes from the corpus.  All rows stay; a null text stays null, and a
    text of boilerplate alone becomes empty.  Rows with equal key and text get
    equal results.  A column ``removed_lines`` of ``docs`` is overwritten.
    """
    found = boilerplate_lines(docs, min_sites, text, site, key)
    name = F.named_struct(F.lit("key"), F.col(key), F.lit("digest"), F.md5(text))
    row, drop = unused_name(docs, "row"), unused_name(docs, "drop")
    marks = (docs.select(name.alias("_row"), F.posexplode(F.split(text, "\n")).alias("_at", "_line"))
             .withColumn("line", _line_hash(F.col("_line"))).drop("_line")
             .join(found, "line").filter(~F.col("_row")["key"].eqNullSafe(F.col("first_doc")))
             .groupBy(F.col("_row").alias(row)).agg(F.sort_array(F.collect_set("_at")).alias(drop)))
    kept = F.when(F.col(drop).isNull(), F.col(text)).otherwise(
        F.array_join(_without_positions(F.split(text, "\n"), F.col(drop)), "\n"))
    return (docs.withColumn(row, name).join(marks, row, "left")
            .withColumns({text: kept, "removed_lines": F.coalesce(F.size(drop), F.lit(0))})
            .select(*(c for c in docs.columns if c != "removed_lines"), "removed_lines"))


def _without_positions(lines: Column, drop: Column) -> Column:
    """``lines`` without those at the sorted positions ``drop``, as runs between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(drop, lambda at: at + 1))
    ends = F.concat(drop, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return drop_boilerplate(read_corpus(spark, sf_dir, "documents")).select(
        "doc_id", "source", "removed_lines", "text")
