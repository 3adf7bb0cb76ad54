"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before it kept, reread from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import lines, near_copies, packing, quality, surrogates
from pulsegrid.llm.encoding import tokenizer_path
from pulsegrid.llm.stages import read_corpus, written


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sites share out of all documents but the first.

    Documents that this empties are left out; their lines stay in the first
    document that has them.
    """
    left = lines.drop_boilerplate(docs).filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return _as_documents(left, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return _as_documents(surrogates.replace_personal_data(docs, secret="pulsegrid"), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_path(packing.VOCABULARY)))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
