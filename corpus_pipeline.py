"""From crawled documents to packed training sequences.

Each stage takes the documents that the one before it left and returns those that it leaves, in the same
columns; the last one returns the packed pieces. Between stages the documents are written to the shared
folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.common import stored
from mapweave.llm.language import UNKNOWN, held_out, identified, trained_network
from mapweave.llm.near_duplicates import near_duplicates
from mapweave.llm.packing import packed
from mapweave.llm.quality import judged_documents
from mapweave.llm.repeated_lines import drop_repeated_lines
from mapweave.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; rows without an id stay."""
    ids = rejected.select(F.col("doc_id").alias("rejected_id"))
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or look unlike good ones."""
    judged = judged_documents(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, judged.where(~F.col("kept")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language prevails.

    Without any labelled text no language can be told, so all documents with a letter stay.
    """
    network = trained_network(docs.where(~held_out()))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identified(docs, network)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.35)).select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that five documents or more share from all but the newest of them."""
    left = drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through the stages; one row for each packed piece."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
